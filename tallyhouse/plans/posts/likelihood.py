"""The variational lower bound on a topic model's log likelihood (Hoffman, Blei and Bach, 2010).

Spark's ``logLikelihood`` computes the same bound, but iterates over the full vocabulary for every
post. Here the cost per post is proportional to the number of terms it contains.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans.posts.dirichlet import kl_divergences, dirichlet_expectation
from tallyhouse.session import distribute_package


def compute_likelihood_bound(
    posts: DataFrame, topics: np.ndarray, share_prior: np.ndarray, term_prior: float
) -> float:
    """Compute the ELBO of ``posts`` from their ``term_indexes``, ``term_counts`` and ``shares``.

    ``topics`` has one row of Dirichlet parameters per topic, bounded by the vocabulary size.
    """
    distribute_package(posts.sparkSession)
    exp_elog_beta = np.exp(dirichlet_expectation(topics)).T

    def compute_post_bounds(
        indexes: pa.Array, counts: pa.Array, mixtures: pa.Array
    ) -> pa.Array:
        post_idx = np.repeat(np.arange(len(counts)), counts.value_lengths().to_numpy())
        term_idx = indexes.flatten().to_numpy()
        term_counts = counts.flatten().to_numpy()
        # Recover gamma: each mixture sums to 1, while gamma sums to the prior plus the token count.
        gamma_sums = share_prior.sum() + np.bincount(post_idx, term_counts)
        gamma = (
            mixtures.flatten().to_numpy().reshape(len(mixtures), -1)
            * gamma_sums[:, None]
        )
        phi_norm = np.einsum(
            "ij,ij->i",
            np.exp(dirichlet_expectation(gamma))[post_idx],
            exp_elog_beta[term_idx],
        )
        token_log_likelihood = np.bincount(post_idx, term_counts * np.log(phi_norm))
        return pa.array(token_log_likelihood - kl_divergences(gamma, share_prior))

    bound = F.arrow_udf(compute_post_bounds, "double")(
        "term_indexes", "term_counts", "shares"
    )
    (corpus_bound,) = posts.where("size(term_indexes) > 0").select(F.sum(bound)).first()
    topics_bound = -kl_divergences(topics, np.full(topics.shape[1], term_prior)).sum()
    return float((corpus_bound or 0.0) + topics_bound)

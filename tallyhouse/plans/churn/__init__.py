"""Subscriber churn: hyperparameter search over five model families, and voting ensembles."""

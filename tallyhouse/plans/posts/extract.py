"""Extract posts from raw JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.documents import with_json_object
from tallyhouse.operators.ranking import first_per_key
from tallyhouse.sources.files import read_lines

POST_FIELDS = "id: bigint, full_text: string, user: struct<screen_name: string>"


def extract_posts(lines: DataFrame, json_column: str, order_by: str) -> DataFrame:
    """Parse each post's ID, author and text, keeping the first line per ID by ``order_by``.

    Lines that are not a single JSON object with an integer ID, such as notices, are dropped.
    """
    posts = with_json_object(lines, json_column, POST_FIELDS, "post").selectExpr(
        "post.id AS post_id",
        "post.user.screen_name AS screen_name",
        "post.full_text AS post_text",
        f"{order_by} AS _order",
    )
    return first_per_key(
        posts.where("post_id IS NOT NULL"), ["post_id"], ["_order"]
    ).drop("_order")


def read_posts(spark: SparkSession, pattern: str) -> DataFrame:
    """Read posts from all text files matching ``pattern``, deduplicating in file name order."""
    return extract_posts(read_lines(spark, pattern), "line", "position")

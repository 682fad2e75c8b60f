"""Strict, fault-tolerant parsing of JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import literal

STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"


def parse_json(json_expr: str, schema: str) -> str:
    """Return SQL that parses standard JSON with ``schema``. Type mismatches become null."""
    return f"from_json({json_expr}, {literal(schema)}, {STRICT_JSON})"


def with_json_object(
    df: DataFrame, json_expr: str, fields: str, output_col: str
) -> DataFrame:
    """Parse ``fields`` into the struct ``output_col``, or null unless the input is one JSON object.

    Spark stops parsing after the first value and cannot distinguish ``{}`` from malformed JSON.
    The input is therefore wrapped in an array ending in a sentinel that holds the input's hash.
    The sentinel is the second element only if the input is a single complete object. The struct
    is produced by a generator, so downstream filters don't parse the JSON again.
    """
    wrapped_json = (
        f"""concat('[', {json_expr}, ',{{"_seal":', hash({json_expr}), '}}]')"""
    )
    entries = parse_json(wrapped_json, f"array<struct<{fields}, _seal: int>>")
    first_if_valid = (
        f"list -> if(get(list, 1)._seal = hash({json_expr}), list[0], NULL)"
    )
    document = f"explode(transform(array({entries}), {first_if_valid}))"
    return df.withColumn(output_col, F.expr(document)).withColumn(
        output_col, F.col(output_col).dropFields("_seal")
    )

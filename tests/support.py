"""Test helpers for comparing results with DuckDB or expected rows and writing streaming input."""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow.parquet as pq
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.warehouse import Warehouse

DUCKDB_TO_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB with a view per table in ``data_dir`` and Spark's stop words."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source_path = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source_path}'")
    words = StopWordsRemover.loadDefaultStopWords("english")
    connection.execute("CREATE TABLE stop_words AS SELECT unnest(?) AS word", [words])
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(data_dir).sql(sql).fetchall()


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame's schema and rows match the DuckDB query over the same tables."""
    expected = connect_duckdb(data_dir).sql(sql)
    expected_types = [
        DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
        for dtype in expected.types
    ]
    assert actual_df.dtypes == list(zip(expected.columns, expected_types, strict=True))
    assert_rows(actual_df, expected.fetchall())


def assert_rows(actual_df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the DataFrame has exactly these rows, in any order, within float tolerance."""
    tolerances = [1e-6 if dtype == "float" else 1e-9 for _, dtype in actual_df.dtypes]
    is_float = [dtype in ("float", "double") for _, dtype in actual_df.dtypes]

    def sort_key(row: Sequence) -> list:
        cells = sorted(zip(is_float, range(len(is_float)), row, strict=True))
        return [
            (value is not None, 0 if value is None else value) for *_, value in cells
        ]

    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=sort_key)
        for rows in (actual_df.collect(), expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}: {actual_rows[:20]}"
    for left, right in zip(actual_rows, expected_rows, strict=True):
        assert all(
            map(_values_match, left, right, tolerances)
        ), f"{left} is not {right}"


def column(df: DataFrame, name: str, order: str) -> list:
    """Collect the values of column ``name``, sorted by column ``order``."""
    return [row[name] for row in df.orderBy(order).collect()]


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.rpartition("+- == Initial Plan ==")[0] or plan


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Call ``action`` and return the number of Spark jobs it triggers."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def write_parquet_batch(folder: Path, df: DataFrame) -> None:
    """Write the DataFrame to ``folder`` as one Parquet file, newer than any existing file."""
    pq.write_table(df.toArrow(), _next_file_path(folder, "parquet"))


def write_text_batch(folder: Path, lines: Sequence[str], suffix: str = "csv") -> None:
    """Write the lines to ``folder`` as one text file, newer than any existing file."""
    _next_file_path(folder, suffix).write_text(
        "\n".join(lines) + "\n", encoding="utf-8"
    )


def delete_last_commits(warehouse: Warehouse) -> None:
    """Make each stream replay its last batch, simulating a crash before the checkpoint commit."""
    checkpoint_root = Path(warehouse.progress_path("").removeprefix("file:"))
    commit_dirs = list(checkpoint_root.glob("*/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(
            int(path.name) for path in commit_dir.iterdir() if path.name.isdigit()
        )
        (commit_dir / str(last_batch_id)).unlink()
        (commit_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def _next_file_path(folder: Path, suffix: str) -> Path:
    folder.mkdir(parents=True, exist_ok=True)
    existing_files = sorted(folder.iterdir())
    # Streaming file sources order files by modification time at millisecond resolution.
    time.sleep(0.02 if existing_files else 0)
    return folder / f"{len(existing_files):04d}.{suffix}"


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and right is not None:
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-9)
    return left == right

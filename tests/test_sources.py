"""Tests for file sources, warehouse tables, and tables updated while being read."""

import pytest
from pyspark.errors import AnalysisException

from tallyhouse.operators.ranking import first_per_key
from tallyhouse.sources.files import read_csv, read_lines, write_csv
from tallyhouse.sources.scratch import ScratchSpace
from tallyhouse.sources.versioned import VersionedTable
from tallyhouse.streaming.append import AppendTable
from tests.support import assert_rows, column, write_text_batch

SCHEMA = "key int, value string, month string"
INITIAL_ROWS = [(1, "a", "2021-01"), (2, "b", "2021/02"), (3, "c", None)]


def inject_task_failure(df):
    return df.selectExpr("key", "string(raise_error('lost task')) AS value", "month")


@pytest.fixture(params=[None, "month"])
def table(request, warehouse, frame):
    table = VersionedTable(warehouse, "facts")
    table.create(frame(INITIAL_ROWS, SCHEMA), ["key"], partition_by=request.param)
    return table


def test_csv_round_trip_preserves_strings(spark, frame, tmp_path):
    names = [
        "a,b",
        'say "hi"',
        "back\\slash\\",
        '\\"',
        " padded ",
        "two\nlines",
        "a\r\nb",
        "Ünï 🛒",
    ]
    names += ["x" * 5000, "null"]
    rows = list(enumerate([*names, "#", "\ttab\t", "a\rb\r", " ", "", None]))
    write_csv(
        frame(rows, "id int, name string"), str(tmp_path / "names"), rows_per_file=2
    )
    result_df = read_csv(
        spark, str(tmp_path / "names"), "id int, name string", line_breaks=True
    )
    assert_rows(result_df, rows)
    assert (
        max(n for _, n in result_df.groupBy("_metadata.file_name").count().collect())
        == 2
    )


def test_read_lines_position_follows_file_and_line_order(spark, tmp_path):
    write_text_batch(tmp_path, ["z", "y"], "txt")
    write_text_batch(tmp_path, ["x", "a much longer file"], "txt")
    write_text_batch(tmp_path, ["not matched"], "log")
    lines = read_lines(spark, f"{tmp_path}/*.txt")
    assert column(lines, "line", order="position") == [
        "z",
        "y",
        "x",
        "a much longer file",
    ]


def test_replace_table_overwrites_schema(warehouse, frame):
    warehouse.replace_table("facts", frame(INITIAL_ROWS, SCHEMA), ["month"])
    saved_df = warehouse.replace_table("facts", frame([(1.5,)], "price double"))
    assert saved_df.columns == ["price"]
    assert_rows(saved_df, [(1.5,)])
    assert (
        warehouse.spark.catalog.getTable(warehouse.qualified("facts")).tableType
        == "EXTERNAL"
    )


def test_saved_table_is_readable_after_catalog_entry_is_dropped(warehouse, frame):
    warehouse.replace_table("facts", frame(INITIAL_ROWS, SCHEMA))
    warehouse.spark.sql(f"DROP TABLE {warehouse.qualified('facts')}")
    assert_rows(warehouse.table("facts"), INITIAL_ROWS)
    with pytest.raises(AnalysisException, match="never_saved"):
        warehouse.table("never_saved")


@pytest.mark.parametrize("name", ["", "..", "a/b"])
def test_warehouse_rejects_unsafe_table_names(warehouse, name):
    with pytest.raises(ValueError, match="table name"):
        warehouse.folder(name)


def test_upsert_inserts_and_updates_idempotently(warehouse, table, frame):
    snapshot_df = table.read()
    for _ in range(2):
        table.upsert(frame([(2, "B", "2021/02"), (4, "d", None)], SCHEMA))
    expected = [
        (1, "a", "2021-01"),
        (2, "B", "2021/02"),
        (3, "c", None),
        (4, "d", None),
    ]
    assert_rows(table.read(), expected)
    assert_rows(warehouse.table("facts"), expected)
    assert_rows(snapshot_df, INITIAL_ROWS)


def test_upsert_conflict_resolver_can_keep_existing_row(table, frame):
    rows = [(1, "z", "2021-01"), (1, "y", "2021-01"), (3, "a", None)]
    table.upsert(
        frame(rows, SCHEMA), lambda df: first_per_key(df, ["key"], ["value DESC"])
    )
    assert column(table.read(), "value", order="key") == ["z", "b", "c"]


def test_upsert_does_not_rewrite_unaffected_partitions(warehouse, frame):
    table = VersionedTable(warehouse, "facts")
    table.create(frame(INITIAL_ROWS, SCHEMA), ["key"], partition_by="month")
    january_files = table.read(["2021-01"]).inputFiles()
    table.upsert(frame([(2, "B", "2021/02")], SCHEMA))
    assert len(january_files) == 1
    assert table.read(["2021-01"]).inputFiles() == january_files


def test_upsert_rejects_schema_mismatch(table, frame):
    with pytest.raises(ValueError, match="has columns"):
        table.upsert(frame([(1, 2, "2021-01")], "key int, value int, month string"))


def test_failed_write_leaves_table_unchanged(warehouse, table):
    folders = warehouse.folder("facts").names()
    for write in (table.upsert, table.replace):
        with pytest.raises(Exception, match="lost task"):
            write(inject_task_failure(table.read()))
    assert_rows(warehouse.table("facts"), INITIAL_ROWS)
    assert warehouse.folder("facts").names() == folders


def test_reopened_table_skips_committed_batch(warehouse, table, frame):
    table.replace(frame(INITIAL_ROWS[:2], SCHEMA), batch_id=4)
    reopened_table = VersionedTable(warehouse, "facts")
    reopened_table.replace(frame([], SCHEMA), batch_id=4)
    assert_rows(reopened_table.read(), INITIAL_ROWS[:2])
    reopened_table.replace(frame(INITIAL_ROWS[1:], SCHEMA), batch_id=5)
    assert_rows(warehouse.table("facts"), INITIAL_ROWS[1:])
    assert_rows(table.read(), INITIAL_ROWS[1:])


def test_create_if_missing_recovers_table_without_catalog_entry(warehouse, table):
    warehouse.spark.sql(f"DROP TABLE {warehouse.qualified('facts')}")
    VersionedTable(warehouse, "facts").create_if_missing(SCHEMA, ["key"])
    assert_rows(warehouse.table("facts"), INITIAL_ROWS)


def test_writer_removes_only_its_own_old_versions(warehouse, frame):
    VersionedTable(warehouse, "facts").create(frame(INITIAL_ROWS, SCHEMA), ["key"])
    table = VersionedTable(warehouse, "facts", kept_versions=2)
    for _ in range(4):
        table.replace(table.read())
    assert [name[:2] for name in warehouse.folder("facts").names()] == [
        "v0",
        "v3",
        "v4",
    ]


def test_batch_append_is_idempotent_and_atomic(warehouse, frame):
    table = AppendTable(warehouse, "facts", SCHEMA)
    assert_rows(warehouse.table("facts"), [])
    for group, batch_id in [("x", 0), ("x", 0), ("y", 0), ("x", 1)]:
        table.append(frame(INITIAL_ROWS, SCHEMA), group, batch_id)
    with pytest.raises(Exception, match="lost task"):
        table.append(inject_task_failure(table.read()), "x", 2)
    assert_rows(warehouse.table("facts"), INITIAL_ROWS * 3)
    assert_rows(table.read(["y"]), INITIAL_ROWS)


def test_scratch_space_returns_counts_and_cleans_up_on_exit(spark, frame):
    with ScratchSpace(spark, "test") as scratch:
        saved_df, count = scratch.save_counted(
            frame(INITIAL_ROWS, SCHEMA), "count(month)"
        )
        assert_rows(saved_df, INITIAL_ROWS)
        assert (count, scratch.save_counted(frame([], SCHEMA))[1]) == (2, 0)
    assert not scratch.folder.exists()

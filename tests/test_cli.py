"""Tests for the command-line interface."""

from datetime import date, datetime

import pytest

from tallyhouse.cli import build_parser, main
from tallyhouse.functions.time import TimeRange
from tallyhouse.plans.shelf import expected_sql
from tests.support import assert_matches_sql, write_text_batch


def parse(command_line):
    return build_parser().parse_args(command_line.split())


def test_options_are_converted_to_parameter_types():
    window_args = parse(
        "shelf forecast-recent-window --data-dir d --report-date 2021-03-01"
    )
    assert window_args.report_date == date(2021, 3, 1)
    holdout_args = parse(
        "taxi fare-model-date-holdout --data-dir d --train ..2016-01-15"
    )
    assert holdout_args.train == TimeRange(end=datetime(2016, 1, 15))
    assert parse("sales customer-monthly-stats --data-dir d --months 1 2").months == [
        1,
        2,
    ]
    assert parse("pos follow-ledger --warehouse w").every == "15 minutes"
    assert parse("pos follow-ledger --warehouse w --every=").every is None


def test_streaming_command_requires_warehouse(capsys):
    with pytest.raises(SystemExit):
        parse("pos ingest-counts --folder f")
    assert "--warehouse" in capsys.readouterr().err


def test_query_saves_table_and_writes_output(spark, tables, tmp_path):
    path_args = [
        "--warehouse",
        str(tmp_path / "tables"),
        "--output",
        str(tmp_path / "result"),
    ]
    main(["shelf", "forecast-table", "--data-dir", tables, *path_args])
    assert (tmp_path / "tables" / "inventory_forecast").is_dir()
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert_matches_sql(result_df, tables, expected_sql.SALES_FORECAST)


def test_feed_prints_result(spark, tmp_path, capsys):
    header = "row_no,item_id,employee_id,store_id,date_time,quantity,arrived_at"
    write_text_batch(
        tmp_path / "in",
        [header, "1,3,5,8,2021-01-07 10:00:00,4711,2021-01-07 11:00:00"],
    )
    main(
        [
            "pos",
            "ingest-counts",
            f"--warehouse={tmp_path}/tables",
            f"--folder={tmp_path}/in",
        ]
    )
    assert "4711" in capsys.readouterr().out

"""Tests for POS messages, stock counts and current inventory in batch and streaming modes."""

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest

from tallyhouse.plans.pos import (
    counts,
    expected_sql,
    feeds,
    inventory,
    lists,
    messages,
    queries,
)
from tallyhouse.plans.pos.ledger import LEDGER_SCHEMA, ChangeLedger
from tallyhouse.plans.pos.live import RunningInventory
from tallyhouse.plans.pos.reconciliation import reconcile_counts
from tallyhouse.sources.tables import load_table
from tests.support import (
    assert_matches_sql,
    assert_rows,
    delete_last_commits,
    write_parquet_batch,
    write_text_batch,
)

COUNT_HEADER = "row_no,item_id,employee_id,store_id,date_time,quantity,arrived_at"
STORES = [(0, "online"), (1, "Corner shop"), (2, None), (3, "Online")]


def at(minutes: float) -> datetime:
    return datetime(2021, 1, 7, 12) + timedelta(minutes=minutes)


def to_epoch_seconds(minutes: float) -> int:
    return int(at(minutes).replace(tzinfo=timezone.utc).timestamp())


def make_event_body(
    trans_id="t", minutes=0, quantities=((3, -1),), **overrides
) -> bytes:
    document = {
        "date_time": f"{at(minutes).isoformat()}.000Z",
        "trans_id": trans_id,
        "store_id": 1,
        "change_type_id": 1,
        "items": [
            {"item_id": item_id, "quantity": quantity}
            for item_id, quantity in quantities
        ],
    }
    return json.dumps(document | overrides).encode()


def make_count_csv_line(
    item_id, minutes, quantity, arrived=0, row_no=1, store=1
) -> str:
    values = (row_no, item_id, 9, store, at(minutes), quantity, at(arrived))
    return ",".join("" if value is None else str(value) for value in values)


@pytest.fixture
def sent(frame):
    """Return a factory that builds a messages DataFrame from (arrival minute, body) pairs."""

    def build_messages(*events):
        rows = [
            (i, "till", at(minutes), body) for i, (minutes, body) in enumerate(events)
        ]
        return frame(rows, messages.MESSAGE_SCHEMA)

    return build_messages


@pytest.fixture
def inbox(tmp_path) -> Path:
    for name in ("messages", "counts"):
        (tmp_path / name).mkdir()
    return tmp_path


@pytest.fixture
def with_stores(warehouse, frame):
    lists.save_stock_lookup_tables(
        warehouse, frame(STORES, lists.LOOKUP_SCHEMAS[lists.STORE_TABLE])
    )
    return warehouse


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.current_inventory, expected_sql.CURRENT_INVENTORY),
        (queries.below_safety_stock, expected_sql.BELOW_SAFETY_STOCK),
        (queries.lowest_stock, expected_sql.LOWEST_STOCK),
        (queries.transaction_documents, expected_sql.TRANSACTION_DOCUMENTS),
        (queries.message_audit, expected_sql.MESSAGE_AUDIT),
        (queries.count_reconciliation, expected_sql.COUNT_RECONCILIATION),
    ],
)
def test_query_matches_sql(spark, tables, query, sql):
    assert_matches_sql(query(spark, tables), tables, sql)


def test_change_lines_and_latest_counts_match_sql(spark, tables):
    lines_df = messages.extract_change_lines(load_table(spark, tables, "pos_messages"))
    assert_matches_sql(lines_df, tables, expected_sql.CHANGE_LINES)
    latest_df = counts.get_latest_counts(load_table(spark, tables, "stock_counts"))
    assert_matches_sql(latest_df, tables, expected_sql.LATEST_COUNTS)


def test_audit_assigns_first_matching_outcome(sent):
    # The malformed messages are synthetic.
    bodies_by_outcome = {
        "unreadable": [
            None,
            b"",
            make_event_body()[:-9],
            make_event_body() + b"x",
            b"[" + make_event_body() + b"]",
            b"\xff\x00",
        ],
        "incomplete": [
            b"{}",
            make_event_body(None),
            make_event_body(date_time="soon"),
            make_event_body(date_time=None, items=[]),
        ],
        "no_items": [
            make_event_body(items=[]),
            make_event_body(items=None),
            make_event_body(items={"item_id": 3}),
            make_event_body(items=""),
        ],
        "late": [make_event_body("old", minutes=-61)],
        "accepted": [
            make_event_body("t"),
            make_event_body("T"),
            make_event_body("old", minutes=-60),
        ],
        "repeat": [make_event_body("t", quantities=[(4, 1)])],
    }
    events = [(0, body) for bodies in bodies_by_outcome.values() for body in bodies]
    expected = [
        ("till", outcome, len(bodies)) for outcome, bodies in bodies_by_outcome.items()
    ]
    assert_rows(messages.audit_messages(sent(*events)), expected)


def test_malformed_fields_and_items_do_not_invalidate_message(sent):
    edge_case_items = [
        {"item_id": 3, "quantity": 1.5},
        {"item_id": "4"},
        {"item_id": 3, "quantity": 2},
    ]
    events = [
        (
            0,
            make_event_body(
                "a",
                items=[
                    *edge_case_items,
                    {"item_id": 2**40, "quantity": -2, "note": {}},
                ],
                store_id="1",
            ),
        ),
        (
            0,
            make_event_body(
                "b", items=[7, None, [1], "x", {"item_id": 5}], change_type_id=None
            ),
        ),
    ]
    assert_rows(
        messages.extract_change_lines(sent(*events)),
        [
            ("a", None, at(0), 1, 3, None),
            ("a", None, at(0), 1, 2**40, -2),
            ("b", 1, at(0), None, 5, None),
        ],
    )


def test_documents_normalize_braced_ids_and_omit_nulls(frame):
    lines = [("{a}", None, at(0), 2, 5, None), ("a", None, at(0), 1, 3, -1)]
    lines += [("{", 1, at(0), 1, 3, 1)]
    documents_df = messages.build_transaction_documents(frame(lines, LEDGER_SCHEMA))
    documents_by_id = dict(documents_df.select("trans_id", "document").collect())
    assert sorted(documents_by_id) == ["a", "{"]
    assert documents_by_id["a"] == (
        '{"date_time":"2021-01-07T12:00:00.000Z","trans_id":"a","change_type_id":1,'
        '"items":[{"item_id":3,"quantity":-1},{"item_id":5}]}'
    )


def test_converts_kafka_records_to_messages(frame):
    timestamp = at(0).replace(tzinfo=timezone.utc)
    kafka_df = frame(
        [
            (b"till", make_event_body(), 0, 1, timestamp),
            (b"web", None, 1, 0, timestamp),
        ],
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    actual_df = messages.from_kafka_records(kafka_df)
    assert actual_df.dtypes == frame([], messages.MESSAGE_SCHEMA).dtypes
    assert_rows(
        actual_df, [(65_536, "till", at(0), make_event_body()), (1, "web", at(0), None)]
    )


def test_pickups_apply_only_to_named_physical_stores(spark, frame):
    count_rows = [(store, 3, at(0), 10) for store in (0, 1, 2, 3, 99)] + [
        (1, 4, at(0), None)
    ]
    pickups = [("p", store, at(5), 4, 3, -1) for store in (0, 1, 2, 3, 99)]
    other_changes = [("early", 1, at(-1), 1, 3, -5), ("same time", 1, at(0), 2, 3, 20)]
    other_changes += [
        ("unknown type", 1, at(9), 9, 3, -5),
        ("uncounted", 1, at(9), 1, 5, -5),
    ]
    stock_df = inventory.compute_current_stock(
        frame(
            count_rows,
            "store_id bigint, item_id bigint, date_time timestamp_ntz, quantity int",
        ),
        frame([*pickups, *other_changes], LEDGER_SCHEMA),
        frame(STORES, "store_id bigint, store_name string"),
        lists.build_change_types(spark),
    )
    unchanged = [(store, 3, 10, 0, 10, at(0)) for store in (0, 2, 99)]
    changed = [(1, 3, 10, 19, 29, at(5)), (3, 3, 10, -1, 9, at(5))]
    assert_rows(stock_df, [*unchanged, *changed, (1, 4, None, 0, None, at(0))])


def test_lookup_tables_load_from_csv_and_overwrite_on_rerun(warehouse, tmp_path):
    write_text_batch(
        tmp_path / "stores", ["id,name", '1," Shop, ""No. 1"" "', "2,", '3,""']
    )
    write_text_batch(
        tmp_path / "items", ["id,name,supplier,safety", '3,"two\nlines",,5']
    )
    write_text_batch(tmp_path / "types", ["id,name", "1,sale"])
    paths = [str(tmp_path / name) for name in ("stores", "items", "types")]
    feeds.load_lists(warehouse, *paths)
    assert_rows(
        feeds.load_lists(warehouse, *paths),
        [
            ("store", 1, ' Shop, "No. 1" ', None, None),
            ("store", 2, None, None, None),
            ("store", 3, None, None, None),
            ("item", 3, "two\nlines", None, 5),
            ("change_type", 1, "sale", None, None),
        ],
    )


def test_redelivery_and_batch_replay_do_not_duplicate_lines(warehouse, sent, inbox):
    input_dir = inbox / "messages"
    write_parquet_batch(
        input_dir,
        sent((59, make_event_body("a", 59)), (59, make_event_body("a", 59, [(3, -7)]))),
    )
    write_parquet_batch(input_dir, sent((60, b"")))
    write_parquet_batch(input_dir, sent((61, make_event_body("b", 61))))
    feeds.ingest_messages(warehouse, str(input_dir), files_per_batch=1)
    delete_last_commits(warehouse)
    write_parquet_batch(
        input_dir, sent((119, make_event_body("a", 119, [(3, -9), (4, -2)])))
    )
    feeds.ingest_messages(warehouse, str(input_dir), files_per_batch=1)
    assert_rows(
        warehouse.table("inventory_change").select("trans_id", "item_id", "quantity"),
        [("a", 3, -1), ("b", 3, -1), ("a", 4, -2)],
    )


def test_deduplication_lookback_scans_only_recent_batches(warehouse, sent):
    ledger = ChangeLedger(warehouse)
    for batch_id, minutes in enumerate([0, 600]):
        ledger.add_messages(
            sent((minutes, make_event_body(f"t{batch_id}", minutes))), batch_id
        )
    recent_df = ledger.changes_since(to_epoch_seconds(500))
    assert [row.trans_id for row in recent_df.collect()] == ["t1"]
    assert set(recent_df.inputFiles()) < set(ledger.read().inputFiles())


def test_count_history_ingests_each_row_exactly_once(warehouse, inbox):
    input_dir = inbox / "counts"
    write_text_batch(
        input_dir,
        [COUNT_HEADER, *[make_count_csv_line(3, 0.01, -4)] * 2, f"3,,,,,,{at(0)}"],
    )
    feeds.ingest_counts(warehouse, str(input_dir))
    delete_last_commits(warehouse)
    write_text_batch(input_dir, [COUNT_HEADER, make_count_csv_line(3, 0, -4)])
    history_df = feeds.ingest_counts(warehouse, str(input_dir))
    assert_rows(history_df, [*[(3, 9, 1, at(0), -4)] * 3, (None,) * 5])


def test_keeps_latest_count_regardless_of_arrival_order(warehouse, inbox):
    input_dir = inbox / "counts"
    first_batch = [
        make_count_csv_line(item_id, 0, 10) for item_id in (3, 4, 5, None)
    ] + [make_count_csv_line(3, 0, 1, store=2)]
    write_text_batch(input_dir, [COUNT_HEADER, *first_batch])
    feeds.keep_latest_counts(warehouse, str(input_dir), store_groups=16)
    delete_last_commits(warehouse)
    older = make_count_csv_line(3, -5, 99, arrived=9)
    newer = make_count_csv_line(4, 5, None, arrived=9)
    recounts = [
        make_count_csv_line(5, 0, 7, arrived=9, row_no=2),
        make_count_csv_line(5, 0, 8, arrived=9),
    ]
    write_text_batch(input_dir, [COUNT_HEADER, older, newer, *recounts])
    latest_df = feeds.keep_latest_counts(warehouse, str(input_dir))
    expected = [(1, 3, 10), (1, 4, None), (1, 5, 7), (2, 3, 1)]
    assert_rows(latest_df.select("store_id", "item_id", "quantity"), expected)


def test_count_times_normalizes_timestamp_formats_across_exports(warehouse, tmp_path):
    write_text_batch(
        tmp_path / "utc",
        [COUNT_HEADER, "1,3,9,1,2021-01-31 08:05:00,5,", "2,3,9,1,,5,"],
    )
    local_time = "2021-01-31 09:05:00.700+01:00"
    write_text_batch(
        tmp_path / "local",
        [COUNT_HEADER, f"1,3,9,1,{local_time},5,", f"2,,9,1,{local_time},5,"],
    )
    assert_rows(
        feeds.count_times(warehouse, [str(tmp_path / "utc"), str(tmp_path / "local")]),
        [(1, datetime(2021, 1, 31, 8, 5), "2021-01-31 08:05:00", 3, 1)],
    )


def test_new_count_resets_live_stock_baseline(with_stores, sent, inbox):
    def refresh_stock():
        feeds.refresh_inventory(
            with_stores, str(inbox / "messages"), str(inbox / "counts")
        )
        stock_df = with_stores.table("inventory_current")
        return dict(stock_df.select("item_id", "current_quantity").collect())

    assert refresh_stock() == {}
    sales = [
        (10, make_event_body("a", 10, [(3, -1), (4, -2)])),
        (30, make_event_body("b", 30, [(3, -4)])),
    ]
    write_parquet_batch(inbox / "messages", sent(*sales))
    write_text_batch(inbox / "counts", [COUNT_HEADER, make_count_csv_line(3, 0, 100)])
    assert refresh_stock() == {3: 95}
    delete_last_commits(with_stores)
    second_batch = [
        make_count_csv_line(3, 20, 50),
        make_count_csv_line(3, -60, 7),
        make_count_csv_line(4, 0, 10),
    ]
    write_text_batch(inbox / "counts", [COUNT_HEADER, *second_batch])
    assert refresh_stock() == {3: 46, 4: 8}
    write_parquet_batch(
        inbox / "messages",
        sent((40, make_event_body("before the count", 15, [(3, -9), (4, -1)]))),
    )
    write_text_batch(
        inbox / "counts", [COUNT_HEADER, make_count_csv_line(4, 0, 12, arrived=40)]
    )
    assert refresh_stock() == {3: 46, 4: 9}


def test_recovers_from_crash_between_ledger_and_stock_writes(with_stores, sent, inbox):
    input_dirs = str(inbox / "messages"), str(inbox / "counts")
    write_text_batch(inbox / "counts", [COUNT_HEADER, make_count_csv_line(3, 0, 100)])
    feeds.refresh_inventory(with_stores, *input_dirs)
    sale_df = sent((10, make_event_body("a", 10, [(3, -1), (4, -2)])))
    write_parquet_batch(inbox / "messages", sale_df)
    write_text_batch(inbox / "counts", [COUNT_HEADER, make_count_csv_line(4, 0, 10)])
    ChangeLedger(with_stores).add_messages(sale_df, batch_id=0)
    stock_df = feeds.refresh_inventory(with_stores, *input_dirs)
    assert_rows(stock_df.select("item_id", "current_quantity"), [(3, 99), (4, 8)])


def test_running_inventory_applies_each_change_exactly_once(with_stores, sent, inbox):
    input_dirs = str(inbox / "messages"), str(inbox / "counts")

    def run_pipeline():
        ledger_df = feeds.fill_ledger(with_stores, *input_dirs)
        feeds.keep_latest_counts(with_stores, input_dirs[1])
        totals_df = feeds.follow_ledger(with_stores, every=None, files_per_batch=2)
        marker_count = ledger_df.where("change_type_id = -1").count()
        return marker_count, dict(
            totals_df.select("item_id", "current_quantity").collect()
        )

    write_text_batch(
        inbox / "counts",
        [
            COUNT_HEADER,
            make_count_csv_line(3, 0, 100),
            *[make_count_csv_line(4, 0, 5)] * 2,
        ],
    )
    write_parquet_batch(inbox / "messages", sent((10, make_event_body("a", 10))))
    assert run_pipeline() == (3, {3: 99, 4: 5})
    write_parquet_batch(inbox / "messages", sent((30, make_event_body("b", 30))))
    assert run_pipeline() == (3, {3: 98, 4: 5})
    delete_last_commits(with_stores)
    assert run_pipeline() == (3, {3: 98, 4: 5})
    write_text_batch(inbox / "counts", [COUNT_HEADER, make_count_csv_line(3, 20, 50)])
    assert run_pipeline() == (4, {3: 49, 4: 5})


def test_running_inventory_refreshes_on_processing_time_trigger(
    with_stores, sent, inbox
):
    write_text_batch(inbox / "counts", [COUNT_HEADER, make_count_csv_line(3, 0, 100)])
    feeds.keep_latest_counts(with_stores, str(inbox / "counts"))
    ledger = ChangeLedger(with_stores)
    running_inventory = RunningInventory(with_stores)
    query = running_inventory.start(ledger.stream(), every="200 milliseconds")
    try:
        ledger.add_messages(sent((10, make_event_body("a", 10))), batch_id=0)
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_rows(running_inventory.read(), [(1, 3, 100, -1, 99, at(10))])


def test_accepts_iso_timestamp_variants_and_rejects_string_items_and_invalid_utf8(sent):
    # Synthetic edge-case and malformed messages.
    item_json = json.dumps({"item_id": 8})
    bodies = [
        make_event_body("compact", date_time="20210107T120000Z"),
        make_event_body("comma", date_time="2021-01-07T12:00:30,0Z"),
        make_event_body("text", items=[item_json, {"item_id": 3, "note": 'a "b" \\'}]),
        make_event_body("escaped", items=[item_json]).replace(b'\\"', b"\\u0022"),
        make_event_body("bytes").replace(b"bytes", b"by\xfftes"),
    ]
    lines_df = messages.extract_change_lines(sent(*((0, body) for body in bodies)))
    expected = [("compact", at(0), 3), ("comma", at(0.5), 3), ("text", at(0), 3)]
    assert_rows(lines_df.select("trans_id", "date_time", "item_id"), expected)


def test_far_future_timestamp_does_not_stop_stream_or_widen_lookback(
    warehouse, sent, inbox
):
    future_body = make_event_body("ahead", date_time="9999-12-31T23:59:59-05:00")
    write_parquet_batch(
        inbox / "messages", sent((0, make_event_body("early", 0)), (0, future_body))
    )
    write_parquet_batch(
        inbox / "messages",
        sent((600, make_event_body("late", 600)), (600, future_body)),
    )
    for _ in range(2):
        lines_df = feeds.ingest_messages(
            warehouse, str(inbox / "messages"), files_per_batch=1
        )
        assert_rows(lines_df.select("trans_id"), [("early",), ("ahead",), ("late",)])
        delete_last_commits(warehouse)
    epoch_hour = to_epoch_seconds(600) // 3600
    assert_rows(
        ChangeLedger(warehouse)
        .lines_near([(epoch_hour, epoch_hour)])
        .select("trans_id"),
        [("late",)],
    )


def test_small_batch_does_not_rewrite_most_files(warehouse, frame, sent, inbox):
    lists.save_stock_lookup_tables(
        warehouse,
        frame(
            [(n, "shop") for n in range(600)], lists.LOOKUP_SCHEMAS[lists.STORE_TABLE]
        ),
    )

    def refresh_and_list_files():
        feeds.refresh_inventory(
            warehouse, str(inbox / "messages"), str(inbox / "counts")
        )
        tables = map(warehouse.table, (counts.LATEST_TABLE, "inventory_current"))
        return [
            set(table.selectExpr("input_file_name()").distinct().collect())
            for table in tables
        ]

    write_text_batch(
        inbox / "counts",
        [COUNT_HEADER, *(make_count_csv_line(3, 0, 9, store=n) for n in range(600))],
    )
    files_before = refresh_and_list_files()
    write_text_batch(
        inbox / "counts",
        [COUNT_HEADER, *(make_count_csv_line(3, 5, 7, store=n) for n in range(30))],
    )
    write_parquet_batch(
        inbox / "messages",
        sent(*((9, make_event_body(f"t{n}", 9, store_id=n)) for n in range(30))),
    )
    files_after = refresh_and_list_files()
    assert all(
        len(old) / 2 < len(old & new) < len(old)
        for old, new in zip(files_before, files_after, strict=True)
    )
    assert refresh_and_list_files() == files_after
    totals_df = warehouse.table("inventory_current").groupBy("current_quantity").count()
    assert_rows(totals_df, [(6, 30), (9, 570)])


def test_reconciliation_assigns_changes_to_start_inclusive_intervals(frame):
    day = 24 * 60
    stock_counts = [
        (0, 10, 0),
        (30, 99, 0),
        (30, 8, 1),
        (2 * day, None, 0),
        (3 * day, 5, 0),
    ]
    changes = [
        (-1, -50),
        (0, -1),
        (29, None),
        (30, -2),
        (day, -4),
        (2 * day, 7),
        (3 * day, -50),
    ]
    key_schema = "store_id bigint, item_id bigint, date_time timestamp_ntz"
    actual_df = reconcile_counts(
        frame(
            [
                (1, 3, at(minutes), quantity, at(arrived), 1)
                for minutes, quantity, arrived in stock_counts
            ],
            f"{key_schema}, quantity int, arrived_at timestamp_ntz, row_no int",
        ),
        frame(
            [(1, 3, at(minutes), quantity) for minutes, quantity in changes],
            f"{key_schema}, change_quantity bigint",
        ),
    )
    assert_rows(
        actual_df.drop("store_id", "item_id"),
        [
            (at(30), 8, at(0), 10, -1, 9, 1),
            (at(2 * day), None, at(30), 8, -6, 2, None),
            (at(3 * day), 5, at(2 * day), None, 7, None, None),
        ],
    )

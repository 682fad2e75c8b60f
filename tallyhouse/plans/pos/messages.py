"""Parse POS messages: one JSON document per transaction, listing the items whose stock changed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.sql import exprs, literal, aliased_columns
from tallyhouse.functions.time import from_epoch_micros, parse_iso_time
from tallyhouse.operators.documents import parse_json, with_json_object
from tallyhouse.operators.ranking import first_per_key
from tallyhouse.streaming.sources import FILES_PER_BATCH, read_parquet_stream

MESSAGE_SCHEMA = (
    "message_id bigint, device_id string, enqueued_time timestamp_ntz, body binary"
)
ITEM_TYPE = "struct<item_id: bigint, quantity: int>"
BODY_FIELDS = f"""
    trans_id: string, store_id: bigint, date_time: string,
    change_type_id: int, items: array<{ITEM_TYPE}>"""
LINE_KEY = ("trans_id", "item_id")
LINE_COLUMNS = (
    "trans_id",
    "store_id",
    "date_time",
    "change_type_id",
    "item_id",
    "quantity",
)
MAX_KAFKA_PARTITIONS = 65_536
ESCAPED_QUOTE_OR_BACKSLASH = r'\\(["\\]|u0022)'

# Maximum allowed lateness between a transaction's event time and its message's arrival.
MAX_DELAY = timedelta(hours=1)


def stream_messages(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream messages from a folder of Parquet files written by the message bus."""
    return read_parquet_stream(spark, folder, MESSAGE_SCHEMA, files_per_batch)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records, keyed by device and timestamped on arrival, to the message schema."""
    return records.select(
        *aliased_columns(
            message_id=f"offset * {MAX_KAFKA_PARTITIONS} + partition",
            device_id="string(key)",
            enqueued_time=from_epoch_micros("unix_micros(timestamp)"),
            body="value",
        )
    )


def parse_messages(messages: DataFrame, max_delay: timedelta = MAX_DELAY) -> DataFrame:
    """Parse each message body and record its first validation failure, if any, in ``fault``.

    Lateness compares the message's event time with its enqueue time instead of using a watermark,
    so the result does not depend on micro-batch boundaries.
    """
    # A single non-object element makes the whole array null, so fall back to per-element parsing.
    # Replacing escaped quotes prevents a string element from being parsed as an object.
    sanitized_body = (
        f"regexp_replace(string(body), {literal(ESCAPED_QUOTE_OR_BACKSLASH)}, '_')"
    )
    raw_items = parse_json(sanitized_body, "items array<string>") + ".items"
    fallback_items = (
        f"transform({raw_items}, entry -> {parse_json('entry', ITEM_TYPE)})"
    )
    items_expr = f"coalesce(document.items, {fallback_items})"
    event_time_expr = parse_iso_time("document.date_time")
    fault_expr = f"""CASE
        WHEN unreadable THEN 'unreadable'
        WHEN trans_id IS NULL OR date_time IS NULL THEN 'incomplete'
        WHEN items IS NULL OR size(items) = 0 THEN 'no_items'
        WHEN enqueued_time > date_time + {literal(max_delay)} THEN 'late'
    END"""
    return (
        with_json_object(
            messages, "try_validate_utf8(string(body))", BODY_FIELDS, "document"
        )
        .selectExpr(
            "message_id",
            "device_id",
            "enqueued_time",
            "document IS NULL AS unreadable",
            "document.trans_id",
            "document.store_id",
            "document.change_type_id",
            # The generator stops predicate pushdown from re-evaluating these two expressions.
            f"inline(array(struct({event_time_expr}, {items_expr}))) AS (date_time, items)",
        )
        .withColumns(exprs(fault=fault_expr))
        .drop("unreadable")
    )


def extract_change_lines(
    messages: DataFrame, max_delay: timedelta = MAX_DELAY
) -> DataFrame:
    """Explode valid messages into one line per transaction and item, keeping the first arrival."""
    line_items = (
        parse_messages(messages, max_delay)
        .where("fault IS NULL")
        .selectExpr("* EXCEPT (items)", "posexplode(items) AS (position, entry)")
        .selectExpr("* EXCEPT (entry)", "entry.*")
        .where("item_id IS NOT NULL")
    )
    deduplicated = first_per_key(
        line_items, LINE_KEY, ["enqueued_time", "message_id", "position"]
    )
    return deduplicated.select(*LINE_COLUMNS)


def audit_messages(messages: DataFrame, max_delay: timedelta = MAX_DELAY) -> DataFrame:
    """Count accepted, duplicate and invalid messages per device.

    To avoid skew, messages are pre-aggregated by transaction and device, so a heavily duplicated
    transaction reaches the window as one row per device. Invalid messages get a null transaction
    ID and are partitioned by device, so they don't all land in one window partition either.
    """
    is_first = (
        "row_number() OVER (PARTITION BY trans_id, faulty_sender ORDER BY arrival) = 1"
    )
    outcomes = (
        "stack(2, 'accepted', accepted, coalesce(fault, 'repeat'), sent - accepted)"
    )
    return (
        parse_messages(messages, max_delay)
        .groupBy(
            "device_id",
            "fault",
            *aliased_columns(trans_id="if(fault IS NULL, trans_id, NULL)"),
        )
        .agg(
            *aliased_columns(
                sent="count(*)", arrival="min(struct(enqueued_time, message_id))"
            )
        )
        .withColumns(exprs(faulty_sender="if(fault IS NULL, NULL, device_id)"))
        .withColumns(exprs(accepted=f"bigint(fault IS NULL AND {is_first})"))
        .selectExpr("device_id", f"{outcomes} AS (outcome, messages)")
        .where("messages > 0")
        .groupBy("device_id", "outcome")
        .agg(*aliased_columns(messages="sum(messages)"))
    )


def build_transaction_documents(lines: DataFrame) -> DataFrame:
    """Aggregate change lines into one JSON document per transaction for downstream consumers.

    Enclosing braces are stripped from IDs. Lines are unique per ID and item, so a document lists
    each item once per ID variant, no matter how many times the transaction was sent.
    """
    normalized_id = "if(trans_id LIKE '{%}', substring(trans_id, 2, length(trans_id) - 2), trans_id)"
    header_columns = ("date_time", "trans_id", "store_id", "change_type_id")
    json_options = {
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
        "ignoreNullFields": "true",
    }
    return (
        lines.groupBy("date_time", *aliased_columns(trans_id=normalized_id))
        .agg(
            *aliased_columns(
                store_id="min(store_id)",
                change_type_id="min(change_type_id)",
                item_count="count(*)",
                items="sort_array(collect_list(struct(item_id, quantity)))",
            )
        )
        .withColumn(
            "document", F.to_json(F.struct(*header_columns, "items"), json_options)
        )
        .drop("items")
    )

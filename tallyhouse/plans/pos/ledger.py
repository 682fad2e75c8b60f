"""The change ledger: deduplicated stock changes plus a marker row for each counted item."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.sql import literal, aliased_columns
from tallyhouse.functions.time import floor_epoch, from_epoch
from tallyhouse.plans.pos.lists import MARKER_TYPE_ID
from tallyhouse.plans.pos.messages import LINE_KEY, MAX_DELAY, extract_change_lines
from tallyhouse.session import cached
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.append import AppendTable, get_batch_dir
from tallyhouse.streaming.runs import start_foreach_batch
from tallyhouse.streaming.sources import FILES_PER_BATCH

LEDGER_TABLE = "inventory_change"
LEDGER_SCHEMA = """
    trans_id string, store_id bigint, date_time timestamp_ntz,
    change_type_id int, item_id bigint, quantity int"""

# Lines with the same transaction and item are duplicates if their timestamps are this close.
DEDUP_WINDOW = timedelta(hours=1)
SECONDS_PER_HOUR = 3600

# Inclusive (first, last) epoch hours covered by a partition.
HourRange = tuple[int, int]


class ChangeLedger:
    """The append-only ``inventory_change`` table.

    Spark's streaming deduplication keeps an arbitrary duplicate within a batch and shuffles all
    duplicates to one task. Instead, each batch keeps its earliest line per key and is anti-joined
    against recent ledger entries. Batches are partitioned by hour range, so the lookback scans
    only nearby partitions regardless of ledger size. Future-dated lines from a terminal with
    clock skew are written to separate hourly partitions.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        max_delay: timedelta = MAX_DELAY,
        dedup_window: timedelta = DEDUP_WINDOW,
    ) -> None:
        self.warehouse = warehouse
        self.max_delay = max_delay
        self.repeat_memory = dedup_window
        self.table = AppendTable(warehouse, LEDGER_TABLE, LEDGER_SCHEMA)
        # Writes are keyed by batch ID, so all jobs running a feed must share its checkpoint.
        self.message_progress = warehouse.progress_path("ledger_messages")
        self.count_progress = warehouse.progress_path("ledger_markers")

    def start_messages(
        self, messages: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start streaming POS messages into the ledger."""
        return start_foreach_batch(
            messages, self.add_messages, self.message_progress, trigger_interval
        )

    def start_feeds(
        self,
        messages: DataFrame,
        counts: DataFrame,
        trigger_interval: str | None = None,
    ) -> list[StreamingQuery]:
        """Start streaming both POS messages and count markers into the ledger."""
        return [
            self.start_messages(messages, trigger_interval),
            start_foreach_batch(
                counts, self.add_markers, self.count_progress, trigger_interval
            ),
        ]

    def add_messages(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """Append the batch's change lines that are not already in the ledger.

        Returns the appended lines. Retrying the batch returns the same lines.
        """
        with cached(extract_change_lines(messages, self.max_delay)) as lines:
            hour_ranges, partition_expr = _plan_partitions(lines, messages)
            if not hour_ranges:
                return self.table.read(groups=[])
            new_lines = lines.join(
                self.lines_near(hour_ranges), list(LINE_KEY), "left_anti"
            )
            self.table.append_grouped(new_lines, partition_expr, batch_id)
        batch_dirs = (
            get_batch_dir(_partition_path(hour_range), batch_id)
            for hour_range in hour_ranges
        )
        return self.table.read(
            [path for path in batch_dirs if (self.table.root / path).exists()]
        )

    def add_markers(self, counts: DataFrame, batch_id: int) -> None:
        """Append a zero-quantity marker per count so that items with no changes also have a row."""
        markers = counts.selectExpr(
            "string(NULL) AS trans_id",
            "store_id",
            "date_time",
            f"{MARKER_TYPE_ID} AS change_type_id",
            "item_id",
            "0 AS quantity",
        )
        self.table.append(markers, "markers", batch_id)

    def lines_near(self, hour_ranges: Sequence[HourRange]) -> DataFrame:
        """Read the partitions within the deduplication window of any of ``hour_ranges``."""
        window_hours = math.ceil(self.repeat_memory.total_seconds() / SECONDS_PER_HOUR)
        nearby_ranges = [
            (first, last)
            for first, last in self._filed_spans()
            if any(
                first - window_hours <= end and start <= last + window_hours
                for start, end in hour_ranges
            )
        ]
        return self.table.read(list(map(_partition_path, nearby_ranges)))

    def changes_since(self, epoch_seconds: int) -> DataFrame:
        """Return change lines dated at or after ``epoch_seconds``, excluding markers."""
        hour_ranges = [
            hour_range
            for hour_range in self._filed_spans()
            if hour_range[1] >= epoch_seconds // SECONDS_PER_HOUR
        ]
        lines = self.table.read(list(map(_partition_path, hour_ranges)))
        return lines.where(f"date_time >= {from_epoch(literal(epoch_seconds))}")

    def read(self) -> DataFrame:
        return self.table.read()

    def stream(self, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        return self.table.stream(files_per_batch)

    def _filed_spans(self) -> list[HourRange]:
        partition_names = (self.table.root / "messages").names()
        return [
            (int(first), int(last))
            for first, last in (name.split("_") for name in partition_names)
        ]


def _plan_partitions(
    lines: DataFrame, messages: DataFrame
) -> tuple[list[HourRange], str]:
    """Return a batch's partition hour ranges and a SQL expression for each line's partition path.

    Times stay as epoch hours because a message's year can be outside Python's datetime range.
    """
    event_hour = _epoch_hour_sql("date_time")
    (max_enqueued_hour,) = messages.selectExpr(
        f"max({_epoch_hour_sql('enqueued_time')})"
    ).first()
    is_future = f"coalesce({event_hour} > {literal(max_enqueued_hour)}, false)"
    range_rows = (
        lines.groupBy(*aliased_columns(ahead=f"if({is_future}, {event_hour}, NULL)"))
        .agg(*aliased_columns(first=f"min({event_hour})", last=f"max({event_hour})"))
        .collect()
    )
    hour_ranges = {
        future_hour: (first, last) for future_hour, first, last in range_rows
    }
    default_path = literal(
        _partition_path(hour_ranges[None]) if None in hour_ranges else None
    )
    hourly_path = f"concat('messages/', {event_hour}, '_', {event_hour})"
    return list(hour_ranges.values()), f"if({is_future}, {hourly_path}, {default_path})"


def _partition_path(span: HourRange) -> str:
    return f"messages/{span[0]}_{span[1]}"


def _epoch_hour_sql(timestamp_expr: str) -> str:
    return f"({floor_epoch(timestamp_expr, SECONDS_PER_HOUR)} DIV {SECONDS_PER_HOUR})"

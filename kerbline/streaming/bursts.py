"""A streaming job that sessionizes collisions on the same street into bursts.

``session_window`` is unsuitable: it needs a watermark that would drop late reports, cannot count
distinct ids, and sends all of a street's rows to one task. Instead, each micro-batch reopens the
stored bursts adjacent to its reports and recomputes only those.

To find them with an equi-join, time is bucketed into *slots* as long as the maximum gap. Reports in
the same slot always share a burst, and a report can only join a burst in its own or an adjacent
slot. Reports and bursts are stored sorted by slot, so each batch reads only nearby slots.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from kerbline.functions.aggregates import sum_columns
from kerbline.operators.columns import union_batches
from kerbline.operators.curation import parse_feed
from kerbline.operators.filters import filter_not_null
from kerbline.operators.ordered import build_ordered_groups
from kerbline.operators.pruning import (
    compute_covering_ranges,
    overlaps_any_range,
    filter_by_batch_keys,
)
from kerbline.operators.ranking import count_by
from kerbline.operators.sessions import label_sessions
from kerbline.operators.skew import lookup_join
from kerbline.schema import extend_schema, schema_from_types
from kerbline.sinks.files import write_parquet
from kerbline.sinks.keyed_table import KeyedTable
from kerbline.sinks.parquet_table import ParquetTable
from kerbline.streaming.runner import FeedStream
from kerbline.workspace import checkpoint_dataframe

_BURST_SCHEMA = schema_from_types(
    street=StringType(),
    started_at=TimestampNTZType(),
    ended_at=TimestampNTZType(),
    collisions=LongType(),
    reports=LongType(),
)
_STORED_BURST_SCHEMA = extend_schema(
    _BURST_SCHEMA, first_slot=LongType(), last_slot=LongType()
)
_SLOT_KEYS = ["slot", "street"]


class StreetBursts(FeedStream):
    """Maintains bursts per street: sessions of consecutive reports at most ``gap_minutes`` apart.

    A late report can extend a burst or merge two. The result contains only bursts with at least
    two distinct collision ids.
    """

    columns = ("collision_id", "crash_date", "crash_time", "on_street_name")

    def __init__(self, spark: SparkSession, folder: str, gap_minutes: int = 30):
        super().__init__(spark, folder)
        self.gap_minutes = gap_minutes
        keys = ["first_slot", "street", "started_at"]
        self.bursts = KeyedTable(spark, f"{folder}/bursts", _STORED_BURST_SCHEMA, keys)

    def writers(self, deliveries: DataFrame) -> Sequence[DataStreamWriter]:
        required_cols = ("on_street_name", "crash_timestamp", "collision_id")
        reports = filter_not_null(parse_feed(deliveries), *required_cols).select(
            *required_cols
        )
        renamed = reports.toDF("street", "at", "collision_id")
        return [self._each_batch(renamed, "bursts", self.apply_batch)]

    def apply_batch(self, reports: DataFrame, batch_id: int) -> None:
        """Store one micro-batch of reports and upsert the affected bursts."""
        path = f"{self.folder}/reports"
        report_counts = count_by(reports, *reports.columns, name="reports")
        bucketed = report_counts.withColumn(
            "slot", self._slot("at")
        ).sortWithinPartitions("slot")
        incoming = write_parquet(bucketed, f"{path}/batch_id={batch_id}")
        table = ParquetTable(
            self.spark, path, extend_schema(incoming.schema, batch_id=LongType())
        )
        history = table.read().filter(F.col("batch_id") < batch_id)

        reopened = checkpoint_dataframe(self.bordering(incoming, batch_id))
        reopened_reports = filter_by_batch_keys(
            history, _explode_time_slots(reopened, margin=0), _SLOT_KEYS
        )
        affected = checkpoint_dataframe(
            incoming.union(reopened_reports.select(incoming.columns))
        )
        slot_bounds = {
            "first_slot": self._slot("started_at"),
            "last_slot": self._slot("ended_at"),
        }
        self.bursts.merge(
            self._regroup(affected, reopened).withColumns(slot_bounds), batch_id
        )

    def bordering(self, incoming: DataFrame, batch_id: int) -> DataFrame:
        """Return bursts from earlier batches in or adjacent to an incoming report's ``slot``."""
        ranges = [
            (low - 1, high + 1)
            for low, high in compute_covering_ranges(incoming, "slot")
        ]
        # Bursts only grow, so a stale row is contained in a current one and reopens nothing extra.
        candidates = self.bursts.unresolved(batch_id).filter(
            overlaps_any_range(ranges, "first_slot", "last_slot")
        )
        slots = incoming.select(_SLOT_KEYS).distinct()
        matched = lookup_join(
            _explode_time_slots(candidates, margin=1), slots, _SLOT_KEYS, "left_semi"
        )
        return matched.drop("slot").distinct()

    def read(self) -> DataFrame:
        return (
            self.bursts.read()
            .filter(F.col("collisions") > 1)
            .select(_BURST_SCHEMA.names)
        )

    def _regroup(self, reports: DataFrame, reopened: DataFrame) -> DataFrame:
        by_street = build_ordered_groups(reports, ["street"], ["at", "collision_id"])
        sessions = label_sessions(by_street, self.gap_minutes)
        # If a reopened burst now starts earlier, only this tombstone remains to clear its old row.
        tombstones = reopened.select("street", "started_at", F.lit(0).alias("reports"))
        return (
            union_batches(
                [sessions.withColumnRenamed("session_start", "started_at"), tombstones]
            )
            .groupBy("street", "started_at")
            .agg(
                F.max("at").alias("ended_at"),
                F.count_distinct("collision_id").alias("collisions"),
                *sum_columns("reports"),
            )
        )

    def _slot(self, timestamp_col: str) -> Column:
        seconds = (F.col(timestamp_col) - F.expr("TIMESTAMP_NTZ '1970-01-01'")).cast(
            "bigint"
        )
        return F.floor(seconds / (60 * self.gap_minutes))


def _explode_time_slots(bursts: DataFrame, margin: int) -> DataFrame:
    slot = F.explode(
        F.sequence(F.col("first_slot") - margin, F.col("last_slot") + margin)
    )
    return bursts.select(
        "street", "started_at", "first_slot", "last_slot", slot.alias("slot")
    )

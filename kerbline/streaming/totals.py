"""Streaming aggregations per borough."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, LongType, StructType

from kerbline.functions import labels
from kerbline.functions.aggregates import TOTALS, casualty_totals, sum_columns
from kerbline.functions.parsing import event_timestamp, parse_feed_date
from kerbline.operators.amendments import (
    CONTRIBUTION_SCHEMA,
    compare_versions,
    extract_contributions,
    build_signed_deltas,
)
from kerbline.operators.curation import parse_feed
from kerbline.schema import (
    DELIVERY_ORDER,
    FEED_TABLE_SCHEMA,
    PERSONS_COUNT_COLUMNS,
    schema_from_names,
)
from kerbline.sinks.keyed_table import KeyedTable
from kerbline.streaming.runner import FeedStream
from kerbline.workspace import checkpoint_dataframe, run_concurrently


class CorrectedDailyTotals(FeedStream):
    """Maintains totals per collision date and borough, using each collision's latest version.

    An amendment retracts the previous version's contribution. Each micro-batch reads the tables as
    they were before that batch, so reprocessing it is idempotent.
    """

    _GROUP = ("crash_date", "borough")
    columns = ("collision_id", *DELIVERY_ORDER, *_GROUP, *PERSONS_COUNT_COLUMNS)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.current = KeyedTable(
            spark,
            f"{folder}/collisions",
            CONTRIBUTION_SCHEMA,
            ["collision_id"],
            version=DELIVERY_ORDER,
        )
        schema = _totals_schema("crash_date", TOTALS)
        self.totals = KeyedTable(spark, f"{folder}/totals", schema, self._GROUP)

    def writers(self, deliveries: DataFrame) -> Sequence[DataStreamWriter]:
        return [
            self._each_batch(
                extract_contributions(deliveries), "totals", self.apply_batch
            )
        ]

    def apply_batch(self, incoming: DataFrame, batch_id: int) -> None:
        """Update the totals with one micro-batch of contributions."""
        existing = self.current.look_up(incoming, before_batch=batch_id)
        changes = checkpoint_dataframe(
            compare_versions(existing, incoming).filter("changed")
        )
        previous_totals = self.totals.look_up(
            build_signed_deltas(changes), before_batch=batch_id
        )
        grouped = previous_totals.unionByName(build_signed_deltas(changes)).groupBy(
            *self._GROUP
        )
        run_concurrently(
            self.spark,
            [
                lambda: self.totals.merge(grouped.agg(*sum_columns(*TOTALS)), batch_id),
                lambda: self.current.merge(changes.select("after.*"), batch_id),
            ],
        )

    def read(self) -> DataFrame:
        return self.totals.read().filter(F.col("collisions") > 0)


class SlidingBoroughCounts(FeedStream):
    """Counts reports per borough over sliding event-time windows that start at each midnight.

    A report is counted if it has an id and was delivered within ``max_delay_hours`` after its
    collision. Unlike a watermark, this check does not depend on arrival order. All other reports
    are written to a side output.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_days: int = 7,
        max_delay_hours: int = 720,
    ):
        super().__init__(spark, folder)
        self.window_days = window_days
        self.max_delay_hours = max_delay_hours
        schema = _totals_schema("window_start", ("reports", "injured", "killed"))
        self.windows = KeyedTable(
            spark, f"{folder}/windows", schema, ["window_start", "borough"]
        )

    def writers(self, deliveries: DataFrame) -> Sequence[DataStreamWriter]:
        delay = F.col("delivered_at") - event_timestamp(
            parse_feed_date("crash_date"), "crash_time"
        )
        bounds = (
            F.expr(f"INTERVAL {hours:d} HOURS") for hours in (0, self.max_delay_hours)
        )
        is_valid = F.isnotnull("collision_id") & F.coalesce(
            delay.between(*bounds), F.lit(False)
        )
        window = F.window("crash_timestamp", f"{self.window_days} days", "1 day")
        totals = (
            parse_feed(deliveries.filter(is_valid))
            .groupBy(window, labels.borough_or_unknown())
            .agg(*casualty_totals("reports"))
            .withColumn("window_start", F.col("window.start").cast("date"))
        )
        return [
            self._each_batch(totals, "windows", self.windows.merge),
            self._append(deliveries.filter(~is_valid), "set_aside"),
        ]

    def read(self) -> DataFrame:
        return self.windows.read()

    def set_aside(self) -> DataFrame:
        """Return the raw deliveries that were excluded from the counts."""
        return self._appended("set_aside", FEED_TABLE_SCHEMA)


def _totals_schema(date_col: str, measures: Sequence[str]) -> StructType:
    types = {date_col: DateType(), **dict.fromkeys(measures, LongType())}
    return schema_from_names((date_col, "borough", *measures), **types)

"""Streaming jobs that alert on casualty escalations and collisions at hotspots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from kerbline.functions.aggregates import zero_if_null
from kerbline.functions.labels import any_positive
from kerbline.functions.parsing import parse_count
from kerbline.operators.filters import filter_has_id
from kerbline.operators.versions import filter_valid_id
from kerbline.reports.hotspots import top_corners
from kerbline.schema import (
    CORNER_COLUMNS,
    DELIVERY_ORDER,
    FEED_TABLE_SCHEMA,
    PERSONS_COUNT_COLUMNS,
    PERSONS_INJURED,
    PERSONS_KILLED,
)
from kerbline.sinks.keyed_table import KeyedTable
from kerbline.sinks.parquet_table import empty_frame
from kerbline.streaming.runner import FeedStream
from kerbline.workspace import checkpoint_dataframe


class CasualtyEscalations(FeedStream):
    """Tracks collisions whose latest report has more persons injured or killed than their first.

    Reports with an unparseable or negative count are ignored. The state holds two reports per
    collision, and only collisions reported more than once are written out.
    """

    columns = ("collision_id", *DELIVERY_ORDER, *PERSONS_COUNT_COLUMNS)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = _aggregate_first_and_latest(
            empty_frame(spark, FEED_TABLE_SCHEMA)
        ).schema
        self.revised = KeyedTable(spark, f"{folder}/revised", schema, ["collision_id"])

    def writers(self, deliveries: DataFrame) -> Sequence[DataStreamWriter]:
        return [
            self._each_batch(
                _aggregate_first_and_latest(deliveries), "revised", self.revised.merge
            )
        ]

    def read(self) -> DataFrame:
        more_killed = F.col("latest_killed") > F.col("first_killed")
        more_injured = F.col("latest_injured") > F.col("first_injured")
        escalated = self.revised.read().filter(more_killed | more_injured)
        return escalated.withColumn(
            "became_fatal", more_killed & (F.col("first_killed") == 0)
        )


def _aggregate_first_and_latest(deliveries: DataFrame) -> DataFrame:
    counts = {
        "injured": parse_count(PERSONS_INJURED),
        "killed": parse_count(PERSONS_KILLED),
    }
    report = F.struct(*DELIVERY_ORDER, *counts)
    versions = ("first", "latest")
    return (
        filter_valid_id(deliveries)
        .withColumns(counts)
        .filter((F.col("injured") >= 0) & (F.col("killed") >= 0))
        .groupBy("collision_id")
        .agg(F.min(report).alias("first"), F.max(report).alias("latest"))
        .filter(F.col("first") != F.col("latest"))
        .select(
            "collision_id",
            *(
                F.col(version)["delivered_at"].alias(f"{version}_at")
                for version in versions
            ),
            *(
                F.col(version)[name].alias(f"{version}_{name}")
                for name in counts
                for version in versions
            ),
        )
    )


class HotspotAlerts(FeedStream):
    """Appends an alert for each delivery with casualties at a top-``k`` hotspot intersection.

    Hotspots are ranked once, from ``history``. The result has at most ``k`` rows, so it is
    broadcast to avoid shuffling the stream.
    """

    columns = ("collision_id", "delivery_id", *CORNER_COLUMNS, *PERSONS_COUNT_COLUMNS)

    def __init__(
        self, spark: SparkSession, folder: str, history: DataFrame, k: int = 100
    ):
        super().__init__(spark, folder)
        renames = {"rank": "hotspot_rank", "collisions": "past_collisions"}
        self.hotspots = checkpoint_dataframe(
            top_corners(history, k).withColumnsRenamed(renames)
        )

    def writers(self, deliveries: DataFrame) -> Sequence[DataStreamWriter]:
        return [self._append(self._alerts(deliveries), "alerts")]

    def read(self) -> DataFrame:
        return self._appended(
            "alerts", self._alerts(empty_frame(self.spark, FEED_TABLE_SCHEMA)).schema
        )

    def _alerts(self, deliveries: DataFrame) -> DataFrame:
        matched = filter_has_id(deliveries).join(
            F.broadcast(self.hotspots), list(CORNER_COLUMNS)
        )
        return matched.select(
            "delivery_id",
            "collision_id",
            *CORNER_COLUMNS,
            "hotspot_rank",
            "past_collisions",
            zero_if_null(parse_count(PERSONS_INJURED)).alias("injured"),
            zero_if_null(parse_count(PERSONS_KILLED)).alias("killed"),
        ).filter(any_positive(["injured", "killed"]))

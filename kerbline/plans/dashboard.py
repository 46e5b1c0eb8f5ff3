"""Pre-aggregated summary tables that dashboards read instead of individual collisions."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType

from kerbline.functions import labels
from kerbline.functions.aggregates import (
    TOTALS,
    casualty_totals,
    zero_if_null,
    sum_columns,
)
from kerbline.operators.amendments import (
    CONTRIBUTION_SCHEMA,
    compare_versions,
    extract_contributions,
    build_signed_deltas,
)
from kerbline.operators.filters import filter_not_null
from kerbline.operators.skew import task_count
from kerbline.schema import COUNT_COLUMNS, DELIVERY_ORDER, schema_from_types
from kerbline.sinks import storage
from kerbline.sinks.keyed_table import KeyedTable
from kerbline.sinks.parquet_table import ParquetTable
from kerbline.workspace import checkpoint_dataframe

_GROUP = ["month_start", "borough"]
_SUMMARY_SCHEMA = schema_from_types(
    month_start=DateType(),
    borough=StringType(),
    collisions=LongType(),
    injured=LongType(),
    killed=LongType(),
    previous_collisions=LongType(),
)


def dashboard_cube(collisions: DataFrame) -> DataFrame:
    """Compute totals for every grouping set of borough, year, time of day and severity.

    A rolled-up dimension is null and adds 8, 4, 2 or 1, respectively, to the ``rolled_up`` bitmask.
    Rows are pre-aggregated at the finest grain, so only the aggregates are expanded sixteenfold.
    """
    dimensions = {
        "borough": labels.borough_or_unknown(),
        "year": F.year("crash_timestamp"),
        "time_of_day": labels.time_of_day(F.hour("crash_timestamp")),
        "severity_category": labels.severity_category(labels.sum_counts(COUNT_COLUMNS)),
    }
    base_totals = (
        collisions.withColumns(dimensions).groupBy(*dimensions).agg(*casualty_totals())
    )
    return (
        base_totals.cube(*dimensions)
        .agg(F.grouping_id().cast("int").alias("rolled_up"), *sum_columns(*TOTALS))
        .select("rolled_up", *dimensions, *TOTALS)
    )


class MonthlySummary:
    """Stored totals per month and borough, over the latest version of each dated collision.

    Each collision's current contribution is stored alongside the summary, because an amendment does
    not include the collision's previous month. ``previous_collisions`` is a group's count before
    its month partition was last overwritten.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self.summary = ParquetTable(
            spark, f"{folder}/summary", _SUMMARY_SCHEMA, partition="month_start"
        )
        self._current = KeyedTable(
            spark,
            f"{folder}/collisions",
            CONTRIBUTION_SCHEMA,
            ["collision_id"],
            version=DELIVERY_ORDER,
        )

    def refresh(self, feed: DataFrame) -> None:
        """Ingest raw feed records. After the initial load, only affected months are overwritten.

        Only incoming collisions are looked up. The new monthly totals are staged, upserting the
        contributions commits the batch, and the staged totals are then published. A failure before
        the commit changes nothing; after the commit, the next refresh finishes publishing.
        """
        batch_id = self._current.last_batch() + 1
        self._publish(batch_id - 1)
        incoming = extract_contributions(feed)
        versions = compare_versions(self._current.look_up(incoming), incoming).filter(
            "changed"
        )
        versions = checkpoint_dataframe(versions)
        self._totals_after(batch_id).overwrite(
            self._corrected_months(versions, batch_id)
        )
        self._current.merge(versions.select("after.*"), batch_id)
        self._publish(batch_id)

    def _corrected_months(self, versions: DataFrame, batch_id: int) -> DataFrame:
        """Return updated totals for all groups in the affected months, including now-empty ones."""
        dated_deltas = filter_not_null(build_signed_deltas(versions), "crash_date")
        deltas = dated_deltas.withColumn("month_start", F.trunc("crash_date", "month"))
        stored_df = self.summary.read().filter(
            self.summary.in_partitions(_collect_distinct_months(deltas))
        )
        baseline_df = stored_df.withColumn("previous_collisions", F.col("collisions"))
        previous_count = zero_if_null(
            F.sum("previous_collisions" if batch_id else "collisions")
        )
        groups = baseline_df.unionByName(deltas, allowMissingColumns=True).groupBy(
            _GROUP
        )
        return groups.agg(
            *sum_columns(*TOTALS), previous_count.alias("previous_collisions")
        )

    def _totals_after(self, batch_id: int) -> ParquetTable:
        return ParquetTable(
            self._spark, f"{self._folder}/batches/{batch_id}", _SUMMARY_SCHEMA
        )

    def _publish(self, batch_id: int) -> None:
        staging_table = self._totals_after(batch_id)
        marker_path = f"{staging_table.path}/_PUBLISHED"
        if batch_id < 0 or storage.exists(self._spark, marker_path):
            return
        totals = staging_table.read()
        one_file_per_month = totals.repartition(task_count(self._spark), "month_start")
        self.summary.recover()
        self.summary.replace_partitions(
            one_file_per_month.filter("collisions > 0"),
            _collect_distinct_months(totals),
        )
        storage.write_text(self._spark, marker_path, "")


def _collect_distinct_months(df: DataFrame) -> list[datetime.date]:
    return [month for (month,) in df.select("month_start").distinct().collect()]

"""Export audits: missing values, column profiles, count consistency and duplicate reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.aggregates import zero_if_null
from kerbline.functions.geo import is_valid_point
from kerbline.functions.labels import sum_counts
from kerbline.operators.columns import text_columns
from kerbline.operators.filters import filter_has_id, filter_valid_timestamp
from kerbline.operators.ordered import build_ordered_groups
from kerbline.operators.ranking import count_by
from kerbline.operators.sessions import label_sessions
from kerbline.operators.skew import lookup_join
from kerbline.schema import INJURED_COLUMNS, KILLED_COLUMNS, POINT_COLUMNS
from kerbline.workspace import checkpoint_dataframe


def null_audit(records: DataFrame) -> DataFrame:
    """Return raw records with a null id, date or time, with one row per ``missing_field``.

    Every load drops records without an id, so those are reported only for the missing id.
    """
    has_id = F.isnotnull("collision_id")
    null_checks = {
        "collision_id": ~has_id,
        "crash_date": has_id & F.isnull("crash_date"),
        "crash_time": has_id & F.isnull("crash_time"),
    }
    missing_fields = F.array_compact(
        F.array(*(F.when(is_missing, name) for name, is_missing in null_checks.items()))
    )
    incomplete = records.filter(
        ~has_id | F.isnull("crash_date") | F.isnull("crash_time")
    )
    return incomplete.select(F.explode(missing_fields).alias("missing_field"), "*")


def column_profile(df: DataFrame) -> DataFrame:
    """Profile each string column: null, blank and distinct counts, maximum byte length and mode.

    All columns share a single scan and a single shuffle of value counts.
    """
    column_names = text_columns(df)
    unpivoted = df.unpivot([], column_names, "column_name", "value")
    # Zero-count placeholder rows ensure every column is profiled even if the table is empty.
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(column_names)), F.lit(None), F.lit(0)
    )
    value_counts = count_by(unpivoted, "column_name", "value", name="rows").union(
        placeholders
    )
    count = F.col("rows")
    is_not_null = F.isnotnull("value")
    return value_counts.groupBy("column_name").agg(
        F.sum(F.when(~is_not_null, count)).alias("null_count"),
        zero_if_null(F.sum(F.when(F.trim("value") == "", count))).alias("blank_count"),
        F.count("value").alias("distinct_count"),
        F.max(F.octet_length("value")).alias("max_bytes"),
        F.min_by("value", F.when(is_not_null, F.struct(-count, "value"))).alias(
            "top_value"
        ),
        zero_if_null(F.max(F.when(is_not_null, count))).alias("top_count"),
    )


def casualty_count_consistency(collisions: DataFrame) -> DataFrame:
    """Compare the persons count with the sum of the road user counts, by year and casualty type.

    Rows with a null or negative count are ``unusable``. For the remaining rows, comparing
    ``warehouse_total`` with ``persons_total`` shows how much the warehouse totals double-count.
    """
    casualty_structs = [
        F.struct(
            F.lit(casualty_type).alias("harm"),
            F.col(count_columns[0]).alias("persons"),
            F.when(F.least(*count_columns) >= 0, sum_counts(count_columns[1:])).alias(
                "road_users"
            ),
        )
        for casualty_type, count_columns in (
            ("injured", INJURED_COLUMNS),
            ("killed", KILLED_COLUMNS),
        )
    ]
    persons = F.col("persons")
    road_users = F.col("road_users")
    has_valid_counts = persons.isNotNull() & road_users.isNotNull()
    return (
        collisions.withColumn("year", F.year("crash_date"))
        .select("year", F.inline(F.array(*casualty_structs)))
        .groupBy("year", "harm")
        .agg(
            F.count_if(~has_valid_counts).alias("unusable"),
            F.count_if(persons == road_users).alias("matching"),
            F.count_if(persons > road_users).alias("persons_higher"),
            F.count_if(persons < road_users).alias("persons_lower"),
            zero_if_null(F.sum(F.when(has_valid_counts, persons))).alias(
                "persons_total"
            ),
            zero_if_null(F.sum(persons + road_users)).alias("warehouse_total"),
        )
    )


def duplicate_report_groups(collisions: DataFrame, gap_minutes: int = 15) -> DataFrame:
    """Find likely duplicate reports of the same collision under different ids.

    Reports with identical coordinates are sessionised with a maximum gap of ``gap_minutes``. Each
    report in a group with multiple ids is returned with its ``group_start``, the group's minimum
    id and its distinct id count.
    """
    reports = filter_valid_timestamp(filter_has_id(collisions)).filter(is_valid_point())
    reports_by_point = build_ordered_groups(
        checkpoint_dataframe(
            reports.select("collision_id", *POINT_COLUMNS, "crash_timestamp").distinct()
        ),
        keys=POINT_COLUMNS,
        order=["crash_timestamp", "collision_id"],
    )
    # Nearly all sessions contain a single report, so filter those out before the joins.
    duplicate_candidates = label_sessions(reports_by_point, gap_minutes).filter(
        ~F.col("alone")
    )
    members = checkpoint_dataframe(
        duplicate_candidates.withColumnRenamed("session_start", "group_start")
    )
    group_keys = [*POINT_COLUMNS, "group_start"]
    group_stats = members.groupBy(group_keys).agg(
        F.min("collision_id").alias("lead_id"),
        F.count_distinct("collision_id").alias("group_ids"),
    )
    return lookup_join(
        members, group_stats.filter(F.col("group_ids") > 1), group_keys
    ).select(
        "collision_id",
        *POINT_COLUMNS,
        "crash_timestamp",
        "group_start",
        "lead_id",
        "group_ids"
    )

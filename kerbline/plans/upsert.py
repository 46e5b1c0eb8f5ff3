"""Upsert amended feed records into the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.operators.columns import conform_to_schema
from kerbline.operators.curation import curate_feed
from kerbline.operators.pruning import filter_by_batch_keys
from kerbline.operators.skew import lookup_join
from kerbline.operators.versions import (
    get_latest_deliveries,
    filter_valid_id,
    filter_invalid_id,
)
from kerbline.schema import DELIVERY_ORDER
from kerbline.sinks.parquet_table import ParquetTable
from kerbline.workspace import run_concurrently, stage_to_parquet


def merge_feed(
    feed: DataFrame, target: ParquetTable, rejects: ParquetTable
) -> list[int | None]:
    """Upsert each collision's latest delivery, replacing all stored rows with the same id.

    ``target`` is a warehouse table with lineage columns. Deliveries no newer than the stored
    version are ignored, so a rerun rewrites nothing. Only files containing replaced rows are
    rewritten. Records without a valid id go to ``rejects``. Returns the affected year partitions.
    """
    target.recover()
    stored = filter_by_batch_keys(
        target.read_with_files(), filter_valid_id(feed), ["collision_id"]
    )
    changes, _ = run_concurrently(
        feed.sparkSession,
        [
            lambda: stage_to_parquet(
                _filter_newer_than_stored(get_latest_deliveries(feed), stored)
            ),
            lambda: rejects.append_absent(filter_invalid_id(feed), ["delivery_id"]),
        ],
    )
    upsert_years = {year for (year,) in changes.select("year").distinct().collect()}
    if not upsert_years:
        return []
    year_by_file = dict(changes.select(F.inline("homes")).distinct().collect())
    files_to_rewrite = sorted(year_by_file)
    updated_ids = changes.filter(F.isnotnull("homes")).select("collision_id")
    unchanged = lookup_join(
        target.read_files(files_to_rewrite), updated_ids, ["collision_id"], "left_anti"
    )
    target.replace_files(
        unchanged.unionByName(conform_to_schema(changes, target.schema)),
        files_to_rewrite,
    )
    return list(upsert_years.union(year_by_file.values()))


def _filter_newer_than_stored(
    latest_deliveries: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return the curated deliveries that are new or newer than the stored version.

    ``homes`` lists the file and year partition of the rows each delivery replaces.
    """
    version = F.struct(*DELIVERY_ORDER)
    stored_versions = stored.groupBy("collision_id").agg(
        F.max(version).alias("stored_version"),
        F.collect_set(F.struct("file", "year")).alias("homes"),
    )
    changes = latest_deliveries.join(stored_versions, "collision_id", "left").filter(
        F.isnull("stored_version") | (version > F.col("stored_version"))
    )
    return curate_feed(changes, keep=[*DELIVERY_ORDER, "homes"])

"""Merge the export and the feed into a master table with one analysis-ready row per collision."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.operators.columns import union_batches
from kerbline.operators.curation import curate_export, curate_feed
from kerbline.operators.filters import filter_has_id
from kerbline.operators.ranking import count_by
from kerbline.operators.skew import aggregate_in_chunks, build_bloom_splitter
from kerbline.operators.versions import filter_valid_id, filter_invalid_id
from kerbline.quality.repairs import with_repaired_points
from kerbline.reports.spatial import with_filled_boroughs
from kerbline.reports.street_names import with_resolved_street
from kerbline.schema import DELIVERY_ORDER, WAREHOUSE_SCHEMA
from kerbline.sinks.files import write_catalog_table, write_parquet
from kerbline.workspace import checkpoint_dataframe, run_concurrently, stage_to_parquet

ADDED_COLUMNS = ("origin", "point_basis", "borough_basis", "street")


class DuplicateIdsError(RuntimeError):
    """Raised before publishing if the master rows contain duplicate collision ids."""


def publish_master(
    export: DataFrame, feed: DataFrame, table: str, output: str
) -> DataFrame:
    """Overwrite the catalog ``table``, stored under ``output``, with the master rows and return it.

    The table has the warehouse columns plus ``ADDED_COLUMNS``. Coordinates are repaired, missing
    boroughs are imputed from them, and the street is resolved. Rows without a valid id are written
    to ``output/rejects``.
    """
    export_rejects = export.filter(F.isnull("collision_id"))
    merged, *_ = run_concurrently(
        export.sparkSession,
        [
            lambda: stage_to_parquet(deduplicate_collisions(export, feed)),
            lambda: write_parquet(export_rejects, f"{output}/rejects/export"),
            lambda: write_parquet(filter_invalid_id(feed), f"{output}/rejects/feed"),
        ],
    )
    # The repairs are lookups in stored tables, so recomputing is cheaper than materialising the rows.
    repaired = with_filled_boroughs(with_repaired_points(merged))
    master = with_resolved_street(repaired, evidence=merged).select(
        *WAREHOUSE_SCHEMA.names, *ADDED_COLUMNS
    )
    if not _find_duplicate_ids(master).isEmpty():
        raise DuplicateIdsError(f"The rows for {table} are not unique by collision_id.")
    return write_catalog_table(
        master, table, f"{output}/catalog", partition_by=["year"]
    )


def deduplicate_collisions(export: DataFrame, feed: DataFrame) -> DataFrame:
    """Return one warehouse row per id, with its ``origin``.

    The latest delivery takes precedence, falling back to the most complete export row. Most ids
    are unique, and their rows are not shuffled.
    """
    sources = filter_has_id(export), filter_valid_id(feed)
    ids = union_batches(source.select("collision_id") for source in sources)
    split = build_bloom_splitter(
        checkpoint_dataframe(_find_duplicate_ids(ids)), ["collision_id"]
    )
    duplicate_candidates, unique_rows = (
        _union_curated_sources(*parts) for parts in zip(*map(split, sources))
    )
    non_null_count = reduce(
        add, (F.isnotnull(name).cast("int") for name in WAREHOUSE_SCHEMA.names)
    )
    # Export rows have null delivery columns, so they rank below feed rows. Column values break ties.
    sort_key = F.struct(
        *DELIVERY_ORDER,
        non_null_count.alias("filled"),
        *WAREHOUSE_SCHEMA.names,
        "origin",
    )
    deduplicated = aggregate_in_chunks(
        duplicate_candidates, ["collision_id"], F.max(sort_key).alias("best")
    )
    result_dfs = deduplicated.select("best.*"), unique_rows
    return union_batches(
        df.select(*WAREHOUSE_SCHEMA.names, "origin") for df in result_dfs
    )


def _union_curated_sources(export: DataFrame, feed: DataFrame) -> DataFrame:
    curated_by_origin = {
        "export": curate_export(export),
        "feed": curate_feed(feed, keep=DELIVERY_ORDER),
    }
    return union_batches(
        df.withColumn("origin", F.lit(origin))
        for origin, df in curated_by_origin.items()
    )


def _find_duplicate_ids(df: DataFrame) -> DataFrame:
    return (
        count_by(df, "collision_id")
        .filter(F.col("collisions") > 1)
        .select("collision_id")
    )

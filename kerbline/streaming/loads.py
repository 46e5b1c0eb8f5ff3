"""Streaming jobs that load feed records into tables."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from kerbline.functions.text import fingerprint
from kerbline.operators.curation import curate_feed
from kerbline.operators.filters import filter_has_id
from kerbline.operators.versions import filter_valid_id
from kerbline.schema import (
    DELIVERY_ORDER,
    FEED_TABLE_SCHEMA,
    FEED_TEXT_FIELDS,
    WAREHOUSE_SCHEMA,
    schema_from_names,
)
from kerbline.sinks.keyed_table import KeyedTable
from kerbline.streaming.runner import FeedStream


class CuratedLoad(FeedStream):
    """Appends every delivery that has an id to a year-partitioned warehouse table, exactly once."""

    def writers(self, deliveries: DataFrame) -> Sequence[DataStreamWriter]:
        curated = curate_feed(deliveries, keep=["delivery_id"])
        return [self._append(curated, "collisions").partitionBy("year")]

    def read(self) -> DataFrame:
        return self._appended(
            "collisions",
            StructType([FEED_TABLE_SCHEMA["delivery_id"], *WAREHOUSE_SCHEMA]),
        )


class DropRedeliveries(FeedStream):
    """Appends raw records that have an id, deduplicated by content. Amendments are retained."""

    def writers(self, deliveries: DataFrame) -> Sequence[DataStreamWriter]:
        content_hash = fingerprint(FEED_TEXT_FIELDS).alias("content")
        records = filter_has_id(deliveries).select(*FEED_TEXT_FIELDS, content_hash)
        deduplicated = _deduplicate_within_batches(records, "content").dropDuplicates(
            ["content"]
        )
        return [self._append(deduplicated.select(*FEED_TEXT_FIELDS), "records")]

    def read(self) -> DataFrame:
        return self._appended("records", schema_from_names(FEED_TEXT_FIELDS))


class LatestUpsert(FeedStream):
    """Upserts each collision's latest delivery as a warehouse row, regardless of arrival order."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = StructType(
            [*(FEED_TABLE_SCHEMA[name] for name in DELIVERY_ORDER), *WAREHOUSE_SCHEMA]
        )
        self.table = KeyedTable(
            spark,
            f"{folder}/collisions",
            schema,
            ["collision_id"],
            version=DELIVERY_ORDER,
        )

    def writers(self, deliveries: DataFrame) -> Sequence[DataStreamWriter]:
        curated = curate_feed(filter_valid_id(deliveries), keep=DELIVERY_ORDER)
        return [self._each_batch(curated, "collisions", self.table.merge)]

    def read(self) -> DataFrame:
        return self.table.read()


def _deduplicate_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate each Arrow batch by ``key``, without state or a shuffle.

    Streaming ``dropDuplicates`` only runs after the shuffle, where a hot key would skew one task.
    """

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return df.mapInArrow(keep_first_per_key, df.schema)

"""Backfill a streaming job's state by replaying stored deliveries."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.operators.skew import task_count
from kerbline.sinks import storage
from kerbline.sinks.files import write_parquet
from kerbline.streaming.runner import FeedStream
from kerbline.workspace import new_scratch_path


def replay(job: FeedStream, feed: DataFrame, batches: int = 3) -> DataFrame:
    """Stream ``feed`` through the job in roughly ``batches`` micro-batches and return its result.

    Deliveries are hash-partitioned into batches regardless of time. The job stops before the last
    batch arrives, then restarts from its checkpoint to process it.
    """
    spark = feed.sparkSession
    staging_dir = new_scratch_path(spark, "outbox")
    landing_dir = new_scratch_path(spark, "landing")
    batch_col = F.pmod(F.xxhash64("delivery_id"), F.lit(batches)).alias("batch")
    files = write_parquet(
        feed.select(*job.columns, batch_col), staging_dir, ["batch"]
    ).inputFiles()
    batch_dirs = [
        name
        for name in storage.list_directory(spark, staging_dir)
        if name.startswith("batch=")
    ]
    state_partitions = min(task_count(spark), spark.sparkContext.defaultParallelism)
    for incoming_dirs in filter(None, (batch_dirs[:-1], batch_dirs[-1:])):
        for name in incoming_dirs:
            storage.move_into(spark, f"{staging_dir}/{name}", landing_dir)
        job.run(landing_dir, math.ceil(len(files) / batches), state_partitions)
    return job.read()

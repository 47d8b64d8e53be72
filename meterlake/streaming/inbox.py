"""Streaming file source for incoming trip files."""

import math
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.schemas import BRONZE_TRIPS
from meterlake.session import overridden, unsorted_writes
from meterlake.sources import files
from meterlake.streaming.jobs import StreamJob

FILES_PER_BATCH = 1000
MAX_ROWS_PER_CHUNK = 500_000_000
MIN_ROWS_PER_STATE_PARTITION = 100_000
MIN_STATE_PARTITIONS = 4
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def read_inbox_stream(
    spark: SparkSession, inbox_path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream bronze rows from the Parquet files that land in a directory, oldest file first."""
    reader = spark.readStream.schema(BRONZE_TRIPS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(inbox_path)


def replay(history_df: DataFrame, inbox_path: str, job: StreamJob) -> None:
    """Replay historical bronze rows to a job through a new inbox directory, oldest month first.

    Rows are delivered in chunks so that state is evicted along the way instead of growing to hold
    the full history. The job stops after each chunk and restarts from its checkpoint. A chunk's
    files mix its months, so it is split into several micro-batches only for order-independent jobs.
    """
    spark = job.spark
    row_counts = dict(history_df.groupBy("year_month").count().collect())
    if not row_counts:
        return
    plan = _plan_replay_chunks(row_counts)
    month_chunks = F.map_from_arrays(F.lit(list(plan)), F.lit(list(plan.values())))[
        F.col("year_month")
    ]
    round_robin_index = F.monotonically_increasing_id() + F.spark_partition_id()
    chunk_id_col = F.get(
        month_chunks, (round_robin_index % F.size(month_chunks)).cast("int")
    )
    chunked_df = history_df.select(*job.reads, chunk_id_col.alias("waiting"))
    with unsorted_writes(history_df.sparkSession):
        chunked_df.write.partitionBy("waiting").parquet(inbox_path)

    # Each state partition writes files in every batch, and Spark never coalesces state partitions.
    target_partitions = max(
        MIN_STATE_PARTITIONS, sum(row_counts.values()) // MIN_ROWS_PER_STATE_PARTITION
    )
    num_partitions = min(
        target_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    )
    files_per_batch = FILES_PER_BATCH if job.takes_any_order else None
    pending_chunks = {
        int(p.rpartition("=")[2]): p
        for p in files.glob_paths(spark, f"{inbox_path}/waiting=*")
    }
    for chunk_id, chunk_path in sorted(pending_chunks.items()):
        files.rename(spark, chunk_path, f"{inbox_path}/arrived-{chunk_id}")
        with overridden(spark, {_SHUFFLE_PARTITIONS_KEY: str(num_partitions)}):
            job.catch_up(
                read_inbox_stream(spark, f"{inbox_path}/arrived-*", files_per_batch)
            )


def _plan_replay_chunks(row_counts: Mapping[str, int]) -> dict[str, list[int]]:
    """Map each month to the IDs of the chunks that its rows are split evenly across.

    No chunk exceeds MAX_ROWS_PER_CHUNK or two thirds of the total rows, so even a single-month
    replay exercises a restart.
    """
    max_rows = min(MAX_ROWS_PER_CHUNK, sum(row_counts.values()) * 2 / 3)
    plan = defaultdict(list)
    chunk_id = 0
    chunk_rows = 0.0
    for month in sorted(row_counts):
        num_splits = math.ceil(row_counts[month] / max_rows)
        for split_rows in [row_counts[month] / num_splits] * num_splits:
            if chunk_rows + split_rows > max_rows:
                chunk_id, chunk_rows = chunk_id + 1, 0.0
            plan[month].append(chunk_id)
            chunk_rows += split_rows
    return plan

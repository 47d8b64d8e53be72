"""Idempotent micro-batch sinks: writing a batch twice has the same result as writing it once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.operators.joins import join_null_safe
from meterlake.sources import files
from meterlake.sources.dataset import get_distinct_months
from meterlake.sources.tables import MonthlyTable, Table


def upsert(
    table: MonthlyTable,
    keys: Sequence[str],
    staging: str,
    updates: DataFrame,
    batch_id: int,
) -> None:
    """Upsert a micro-batch, inserting rows with new keys and replacing those with existing keys.

    Only the affected monthly partitions are rewritten. The merged rows are staged first, so an
    interrupted rewrite loses no data: the retried batch publishes the staged copy.
    """
    batch_path = f"{staging}/batch_id={batch_id}"
    updates = updates.select(*table.schema.names).persist()
    try:
        months = get_distinct_months(updates)
        if set(months) & set(table.months()) and not _is_staging_complete(
            table, staging, batch_path
        ):
            unchanged_df = join_null_safe(
                table.read_months(months), updates, keys, "left_anti"
            )
            merged_df = unchanged_df.union(updates).withColumn(
                "batch_id", F.lit(batch_id)
            )
            writer = merged_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "static"
            )
            writer.partitionBy("batch_id").parquet(staging)
        if _is_staging_complete(table, staging, batch_path):
            output_df = table.spark.read.schema(table.schema).parquet(batch_path)
        else:
            output_df = updates
        table.replace_months(output_df, months)
    finally:
        updates.unpersist()


def _is_staging_complete(table: Table, staging: str, batch_path: str) -> bool:
    return files.exists(table.spark, batch_path) and files.exists(
        table.spark, f"{staging}/_SUCCESS"
    )


def append_batch(
    table: Table, rows: DataFrame, batch_id: int, within: Sequence[str] = ()
) -> None:
    """Append a micro-batch, partitioned by month, the `within` columns and batch ID.

    A retried batch overwrites its own partitions, so the write is idempotent.
    """
    columns = [name for name in table.schema.names if name != "batch_id"]
    batch_df = rows.select(*columns, F.lit(batch_id).alias("batch_id"))
    writer = batch_df.write.partitionBy("year_month", *within, "batch_id")
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
        table.path
    )

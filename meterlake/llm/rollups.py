"""Token totals by source, language and tokenizer version, updated incrementally with deltas.

Totals are additive, so each batch reads only its own rows and the small totals table instead of
rescanning the corpus. Input counts need `GROUP_COLUMNS` and `n_tokens`, as produced by
`count_tokens`.
"""

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterlake.sources import files
from meterlake.sources.tables import from_records

GROUP_COLUMNS = ("source", "lang", "tokenizer_version")
MEASURE_COLUMNS = ("n_documents", "n_tokens")
TOTALS_SCHEMA = "source string, lang string, tokenizer_version string, n_documents long, n_tokens long"


def inserted(counts_df: DataFrame) -> DataFrame:
    """Return positive deltas for inserted documents.

    Duplicate rows are each counted, and null token counts are treated as 0.
    """
    return _to_signed_deltas(counts_df, 1)


def deleted(counts_df: DataFrame) -> DataFrame:
    """Return negative deltas for deleted documents. Pass the counts they were inserted with."""
    return _to_signed_deltas(counts_df, -1)


def compute_update_deltas(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return deltas for documents whose token count, source or language changed."""
    return deleted(before_df).unionByName(inserted(after_df))


def _to_signed_deltas(counts_df: DataFrame, sign: int) -> DataFrame:
    return counts_df.select(
        *[F.col(name).cast("string") for name in GROUP_COLUMNS],
        F.lit(sign).cast("long").alias("n_documents"),
        (sign * F.zeroifnull("n_tokens").cast("long")).alias("n_tokens"),
    )


@dataclass(frozen=True)
class TokenRollup:
    """Token totals stored as one snapshot per committed batch. Supports one writer at a time.

    Each snapshot is written to a hidden staging directory, then renamed to a path containing its
    sequence number and batch id. The totals and batch id are therefore committed atomically,
    provided the file system supports atomic directory renames.
    """

    spark: SparkSession
    path: str

    def batches(self) -> list[str]:
        """Return the committed batch ids, oldest first."""
        return list(self._snapshots())

    def totals(self, as_of: str | int | None = None) -> DataFrame:
        """Return the latest totals, or the totals right after batch `as_of`.

        A null source or language forms its own group.
        """
        snapshots = self._snapshots()
        if as_of is not None and str(as_of) not in snapshots:
            raise ValueError(f"batch {as_of} has not been committed")
        if not snapshots:
            return from_records(self.spark, [], StructType.fromDDL(TOTALS_SCHEMA))
        batch_id = list(snapshots)[-1] if as_of is None else str(as_of)
        return self.spark.read.schema(TOTALS_SCHEMA).parquet(snapshots[batch_id])

    def commit(self, deltas_df: DataFrame, batch_id: str | int) -> bool:
        """Apply a batch of deltas idempotently. Return False if its id is already committed.

        Compatible with `foreachBatch`. An empty batch is recorded without changing the totals, and
        groups that net to zero are dropped. Batches can be applied in any order: a delete that
        arrives before its insert leaves a negative total until the insert is committed.
        """
        batch_id = str(batch_id)
        if not re.fullmatch(r"[\w.-]+", batch_id, re.ASCII):
            raise ValueError(
                f"a batch id has only letters, digits and _.-, unlike {batch_id!r}"
            )
        committed_ids = self.batches()
        if batch_id in committed_ids:
            return False
        totals_df = (
            self.totals()
            .unionByName(deltas_df.select(*GROUP_COLUMNS, *MEASURE_COLUMNS))
            .groupBy(*GROUP_COLUMNS)
            .agg(*[F.sum(name).alias(name) for name in MEASURE_COLUMNS])
            .filter((F.col("n_documents") != 0) | (F.col("n_tokens") != 0))
        )
        staging_path = f"{self.path}/_staged-{uuid.uuid4().hex}"
        totals_df.write.parquet(staging_path)
        if self.batches() != committed_ids:
            raise RuntimeError(
                f"another job committed to {self.path} meanwhile; try again"
            )
        files.rename(
            self.spark,
            staging_path,
            f"{self.path}/totals-{len(committed_ids):010d}-{batch_id}",
        )
        return True

    def _snapshots(self) -> dict[str, str]:
        paths = sorted(files.glob_paths(self.spark, f"{self.path}/totals-*"))
        return {path.rpartition("/")[2].split("-", 2)[2]: path for path in paths}

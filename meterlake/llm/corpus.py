"""Readers for a corpus's documents and related tables, each stored as a Parquet dataset."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Label categories in classifier chain order: low-quality text and spam first, then toxic content.
CATEGORIES = ("low_quality", "toxic")
BPE_VOCABULARY = "word_bpe_49k.json"


@dataclass(frozen=True)
class Corpus:
    """Reads `<folder>/<table>.parquet`, which may be a single file or a directory."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read the documents: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
        return self._read("documents")

    def benchmark(self) -> DataFrame:
        """Read the held-out test items that must be excluded from training: `item_id`, `text`."""
        return self._read("benchmark")

    def conversations(self) -> DataFrame:
        """Read the conversations, one row per message: `conv_id`, `turn`, `role` and `text`."""
        return self._read("conversations")

    def labels(self) -> DataFrame:
        """Return `doc_id` and a flag for each of `CATEGORIES`, based on `quality` and `toxic`."""
        low_quality = (F.col("quality") == 0).alias("low_quality")
        return self._read("labels").select("doc_id", low_quality, "toxic")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

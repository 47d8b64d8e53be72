"""Five-stage pipeline that converts raw documents to token ids for training.

Each stage takes the Spark session, the previous stage's output, and the corpus directory that
contains the labels and the benchmark. All stages except the last preserve their input columns,
including any extra ones. Null text is treated as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm import secret_scan, simhash
from meterlake.llm.bpe import Codec
from meterlake.llm.columns import unique_column_name
from meterlake.llm.corpus import BPE_VOCABULARY, CATEGORIES, Corpus
from meterlake.llm.decontamination import Benchmark
from meterlake.llm.markov import RandomnessModel
from meterlake.llm.toxicity import ClassifierChain
from meterlake.llm.vocabulary import resolve_tokenizer_path
from meterlake.sources.scratch import IterationCheckpointer


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier chain on the labelled subset of `docs` and drop documents predicted toxic."""
    chain = ClassifierChain.fit(docs, Corpus(spark, sf_dir).labels(), CATEGORIES)
    return chain.drop_rejected(docs, ["toxic"])


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each SimHash cluster. Texts with no words form one cluster."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return Benchmark(Corpus(spark, sf_dir).benchmark()).drop_contaminated(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars` where the text changed. No rows are dropped."""
    model = RandomnessModel.fit(secret_scan.bootstrap_samples(docs))
    original_col = unique_column_name(docs, "before")
    redacted = secret_scan.redact_secrets(
        docs.withColumn(original_col, F.col("text")), model
    )
    n_chars = F.when(F.col("text") != F.col(original_col), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).drop(original_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with its BPE token `ids`, `n_tokens` and a SHA-256 of the decoded text."""
    encoded = Codec.compile(docs, resolve_tokenizer_path(BPE_VOCABULARY)).encode(
        docs, with_decoded=True
    )
    derived_cols = {
        "n_tokens": F.size("ids").cast("long"),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return encoded.withColumns(derived_cols).drop("text", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on a corpus, checkpointing each stage as Parquet in the shared directory.

    A stage's checkpoint is deleted once the next stage has been written.
    """
    docs = Corpus(spark, sf_dir).documents()
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs = checkpointer.materialize(stage(spark, docs, sf_dir))
    return docs

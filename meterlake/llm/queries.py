"""Queries that run each text operator over a full corpus directory with default settings."""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm import chat, pseudonyms, repetition, secret_scan, simhash, toxicity
from meterlake.llm.bpe import Codec
from meterlake.llm.columns import sanitize_text
from meterlake.llm.corpus import BPE_VOCABULARY, CATEGORIES, Corpus
from meterlake.llm.decontamination import Benchmark
from meterlake.llm.language_model import LanguageModel
from meterlake.llm.markov import RandomnessModel
from meterlake.llm.vocabulary import resolve_tokenizer_path

PSEUDONYM_KEY_SETTING = "spark.meterlake.pseudonym.secret"
DEMO_KEY = "for trials only"
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = Corpus(spark, data_dir).documents()
    codec = Codec.compile(docs, resolve_tokenizer_path(BPE_VOCABULARY, tokenizer_dir))
    return codec.encode(docs, with_decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups_df = simhash.near_duplicate_groups(Corpus(spark, data_dir).documents())
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per participant in the assistant role, with loss masks."""
    return chat.rotate_perspectives(Corpus(spark, data_dir).conversations())


def pseudonymized_documents(
    spark: SparkSession, data_dir: str, key: str | None = None
) -> DataFrame:
    """Return each document's pseudonymized text and its list of pseudonyms.

    If `key` is not given, it is read from the Spark config `PSEUDONYM_KEY_SETTING`. If neither is
    set, the public demo key is used and a warning is issued.
    """
    key = key or spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        warnings.warn(
            f"{PSEUDONYM_KEY_SETTING} is not set, so anybody can undo these pseudonyms"
        )
    pseudonymized_df = pseudonyms.pseudonymize(
        Corpus(spark, data_dir).documents(), key or DEMO_KEY
    )
    formatted_pseudonyms = F.transform(
        "pseudonyms", lambda x: F.concat_ws(":", x.kind, x.pseudonym)
    )
    return pseudonymized_df.select(
        "doc_id",
        "text",
        F.size("pseudonyms").cast("long").alias("n_pseudonyms"),
        F.array_join(formatted_pseudonyms, ",").alias("pseudonyms"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability for each labelled category and a toxicity flag."""
    corpus = Corpus(spark, data_dir)
    chain = toxicity.ClassifierChain.fit(
        corpus.documents(), corpus.labels(), CATEGORIES
    )
    is_toxic = F.col("p_toxic") >= toxicity.THRESHOLD
    scored_df = chain.score(corpus.documents())
    return scored_df.select(
        "doc_id", is_toxic.alias("toxic"), "p_toxic", "p_low_quality"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of rule-based spans, and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def count_secrets(kind: str) -> Column:
        return F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    docs = Corpus(spark, data_dir).documents()
    model = RandomnessModel.fit(secret_scan.bootstrap_samples(docs))
    return secret_scan.find_secrets(docs, model).select(
        "doc_id",
        *map(count_secrets, secret_scan.RULE_KINDS),
        F.sha2(format_spans(filter_by_kind(*secret_scan.RULE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets("random"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap counts, matched item digest and contamination flag."""
    corpus = Corpus(spark, data_dir)
    overlap_df = Benchmark(corpus.benchmark()).overlap(corpus.documents())
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on about 6/7 of the corpus."""
    held_out = (
        (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2).alias("held_out")
    )
    docs = Corpus(spark, data_dir).documents().select("doc_id", held_out, "text")
    model = LanguageModel.fit(docs.filter(~F.col("held_out")))
    return model.score(docs).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length, symbol and repetition stats, and whether it passes filtering."""
    n_words = F.col("n_words")
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    base_failed = (n_words < MIN_WORDS) | too_repetitive
    return repetition.judge_repetition(Corpus(spark, data_dir).documents()).select(
        "doc_id",
        "n_words",
        "word_chars",
        repetition.count_symbols(sanitize_text("text")).alias("n_symbols"),
        repetition.count_repeated_lines(sanitize_text("text")).alias("n_dup_lines"),
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & ~F.col("repetitive")).alias("kept"),
        "n_repeats",
        "longest_repeat",
        "covered_fraction",
    )

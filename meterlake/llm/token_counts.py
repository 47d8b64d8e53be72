"""Counting the tokens of each document under one or more tokenizers."""

import base64
import hashlib
from collections.abc import Sequence
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm import batches
from meterlake.llm.columns import columns_except, unique_column_name, sanitize_text

WORDS = "words"
# How byte-level rank files expect a text to be split before merging. Long white space is taken in
# blocks, which gives the same pieces and keeps the matcher's stack from overflowing.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
    r"|(?:\s{1000}(?=\s\s))*\s+(?!\S)|\s+"
)


def count_tokens(
    docs: DataFrame, rank_files: Sequence[str | Path] = (), text_column: str = "text"
) -> DataFrame:
    """Each row once per tokenizer, with `tokenizer_version` and `n_tokens` in place of its text.

    Version "words" counts the runs between ASCII white space. Each tiktoken rank file adds a
    version named after the file and a digest of its content, so counts of different vocabularies
    are never added together. A null or empty text has 0 tokens.
    """
    versions, supplied = [WORDS], []
    for path in map(Path, rank_files):
        ranks = path.read_bytes()
        versions.append(f"{path.stem}@{hashlib.sha256(ranks).hexdigest()[:8]}")
        supplied.append(batches.ship_file(docs.sparkSession, "ranks", ranks))
    counts = unique_column_name(docs, "counts")
    names = ("tokenizer_version", "n_tokens")

    def compute(texts: pa.Array) -> batches.BatchResults:
        by_version = [batches.split_words(texts)[1].tolist()]
        for encoding in map(_load_encoding, supplied):
            by_version.append(
                [len(encoding.encode_ordinary(text)) for text in texts.to_pylist()]
            )
        return {counts: list(zip(*by_version))}

    counted = batches.with_batch_columns(
        docs, sanitize_text(text_column), compute, f"{counts} array<long>"
    )
    by_version = F.explode(F.map_from_arrays(F.lit(versions), counts)).alias(*names)
    return counted.select(*columns_except(docs, [text_column, *names]), by_version)


@lru_cache(maxsize=2)
def _load_encoding(name: str) -> tiktoken.Encoding:
    lines = Path(SparkFiles.get(name)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

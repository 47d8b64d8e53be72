"""Builders for small test corpora. All texts, numbers and credentials are synthetic."""

import random
import re
import string
from collections.abc import Iterable
from pathlib import Path
from zlib import crc32

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterlake.schemas import LONG, STRING, schema_of
from tests.builders import arrow

TABLES = {
    "documents": schema_of(
        doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG
    ),
    "benchmark": schema_of(item_id=LONG, text=STRING),
    "labels": schema_of(doc_id=LONG, quality=LONG, toxic=LONG),
    "conversations": schema_of(conv_id=LONG, turn=LONG, role=STRING, text=STRING),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two words",
    "  Padded   with\tblanks\r\nand lines\n\n",
    "no\u00a0break\u2003wide\x85next\x1cfile\u200bzero \x00 nul",
    "ÉCOLE école e\u0301cole İstanbul ΟΔΟΣ straße \u212a 漢字かな 👩\u200d👩\u200d👧 😀😀",
    "it's <|endoftext|>we'LL<|startoftext|><|endoftext|> <|ENDOFTEXT|> 2024 ½ ²!?'s",
]
# Names that operators use for intermediate or output columns, plus some that require quoting.
CONFLICTING_COLUMN_NAMES = """
    key KEY_ words word count hash fingerprint copy chances masked counts hits word_count own rare
    row_id id n before a.b back`tick
""".split()

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lowered(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(rng: random.Random, n_words: int) -> str:
    syllables = "an be cor del er fa in ko lum mi nes or pa ri sol tu ver".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(words)


def make_df(spark: SparkSession, rows: Iterable, ddl: str) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(arrow(rows, schema), schema)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, enumerate(texts), "doc_id long, text string")


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def write_corpus(corpus_dir: Path, **tables: Iterable) -> str:
    """Write the given corpus tables as Parquet, with all other tables empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            arrow(tables.get(name, ()), schema), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def read_texts(corpus_dir: str) -> list[str | None]:
    table = pq.read_table(Path(corpus_dir, "documents.parquet"))
    return table.sort_by("doc_id")["text"].to_pylist()


def run_sql(corpus_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.create_function("crc32", lambda text: crc32(text.encode()), [str], int)
        for name in TABLES:
            conn.read_parquet(str(Path(corpus_dir, f"{name}.parquet"))).create_view(
                name
            )
        return pa.table(conn.sql(sql))

"""Detect and redact credentials using regex rules and a randomness model."""

import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm import batches
from meterlake.llm.columns import named, unique_column_name, sanitize_text
from meterlake.llm.markov import RandomnessModel

RULE_KINDS = ("assign", "access", "hex")
KINDS = (*RULE_KINDS, "random")
MIN_ASSIGNED_CHARS = 6
MIN_BITS_PER_CHAR = 1.0
PLACEHOLDER = "[SECRET]"

ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
SECRET_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{16,}"),
    "hex": re.compile("[0-9a-f]{24,}"),
}
CANDIDATE_PATTERN = re.compile("[A-Za-z0-9+/_-]{16,}={0,2}")
LETTER_PATTERN = re.compile("[A-Za-z]")

# Words that are common in source code identifiers but may be missing from a prose corpus.
PROGRAMMING_WORDS = """
    abstract access account address application argument array attribute background buffer builder
    cache callback character check class client column command component configuration connection
    context controller count create current database default delete description directory document
    download element environment error event exception execute expression factory field file filter
    format function get handler header image implementation import index initialize input instance
    interface item key length library list manager maximum message method module name network number
    object offset option output package parameter path process property provider query queue read
    request resource response result schema service session set size source status stream string
    system table target template test thread time type update user value version window write
""".split()


class Span(NamedTuple):
    """The location of a detected secret, as zero-based, end-exclusive code point offsets.

    The match begins at `start` and the secret value itself begins at `value_start`.
    """

    kind: str
    start: int
    end: int
    value_start: int


def bootstrap_samples(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Generate synthetic training samples (`sample`, `is_secret`) from an unlabelled corpus.

    Each distinct plain word yields one negative sample (an identifier in a common naming style)
    and one positive sample (its truncated SHA-256 digest in a common key encoding).
    """
    word_pattern = r"(?<![^\s(])[a-z]{2,30}+(?![\w+/=@-])"
    corpus_words = F.regexp_extract_all(
        sanitize_text(text_column), F.lit(word_pattern), 0
    )
    programming_words_df = docs.sparkSession.range(1).select(
        F.explode(F.lit(PROGRAMMING_WORDS))
    )
    words_df = (
        docs.select(F.explode_outer(corpus_words).alias("word"))
        .union(programming_words_df)
        .distinct()
        .dropna()
    )

    word, digest = F.col("word"), F.sha2("word", 256)
    capitalized = F.initcap(word)
    numeric_suffix = (F.crc32(word) % 100).cast("string")
    identifier_variants = [
        F.concat(word, word),
        F.concat(word, capitalized, capitalized),
        F.concat(capitalized, capitalized, numeric_suffix),
        F.upper(F.concat_ws("_", word, word)),
        F.concat_ws("_", word, word, numeric_suffix),
        F.concat_ws("-", word, word),
        F.concat_ws("/", word, word),
    ]
    base64 = F.substring(F.base64(F.unhex(digest)), 1, 24)
    base62 = F.translate(base64, "+/", "")
    hexadecimal = F.substring(digest, 1, 24)
    secret_variants = [
        base64,
        F.translate(base64, "+/", "-_"),
        base62,
        F.lower(base62),
        F.upper(base62),
        hexadecimal,
        F.upper(hexadecimal),
    ]

    def build_sample(variants: list[Column], is_secret: bool) -> Column:
        sample = F.elt((F.pmod(F.hash(word), F.lit(len(variants))) + 1), *variants)
        return F.struct(sample.alias("sample"), F.lit(is_secret).alias("is_secret"))

    return words_df.select(
        F.inline(
            F.array(
                build_sample(identifier_variants, False),
                build_sample(secret_variants, True),
            )
        )
    )


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    text_column: str = "text",
    min_bits_per_char: float = MIN_BITS_PER_CHAR,
) -> DataFrame:
    """Add a `secrets` column with every `Span` in each text, sorted by start, then `KINDS` order.

    Regex rules match values assigned to a password, secret, token or API key (`assign`), cloud
    access key ids (`access`) and long hex strings (`hex`). Spans of different kinds may overlap.
    Any other base64-like string of 16 or more characters that contains a letter is reported as
    `random` if its log-likelihood ratio per character is at least `min_bits_per_char`. Null and
    empty texts have no spans.
    """

    def compute_batch(texts: pa.Array) -> batches.BatchResults:
        return {
            "secrets": [
                _find_secret_spans(text, model, min_bits_per_char)
                for text in texts.to_pylist()
            ]
        }

    schema = (
        "secrets array<struct<kind: string, start: long, end: long, value_start: long>>"
    )
    return batches.with_batch_columns(
        docs, sanitize_text(text_column), compute_batch, schema
    )


def redact_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    text_column: str = "text",
    min_bits_per_char: float = MIN_BITS_PER_CHAR,
) -> DataFrame:
    """Replace each secret reported by `find_secrets` with `PLACEHOLDER`.

    All rows and columns are preserved. Overlapping secrets are merged into one placeholder. Texts
    without secrets, including nulls, are left unchanged.
    """
    redacted_column = unique_column_name(docs, "masked")

    def redact_text(text: str) -> str | None:
        segments, position = [], 0
        for span in sorted(
            _find_secret_spans(text, model, min_bits_per_char),
            key=lambda s: s.value_start,
        ):
            if span.value_start >= position:
                segments.append(text[position : span.value_start])
            position = max(position, span.end)
        return PLACEHOLDER.join([*segments, text[position:]]) if segments else None

    def compute_batch(texts: pa.Array) -> batches.BatchResults:
        return {redacted_column: [redact_text(text) for text in texts.to_pylist()]}

    scanned_df = batches.with_batch_columns(
        docs, sanitize_text(text_column), compute_batch, f"{redacted_column} string"
    )
    return scanned_df.withColumn(
        text_column, F.coalesce(redacted_column, named(text_column))
    ).drop(redacted_column)


def _find_secret_spans(
    text: str, model: RandomnessModel, min_bits_per_char: float
) -> list[Span]:
    spans = [
        Span("assign", *match.span(), match.start(2))
        for match in ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= MIN_ASSIGNED_CHARS
    ]
    matched_ranges = {(span.value_start, span.end) for span in spans}
    # `SECRET_PATTERNS` use only candidate characters, so any match must lie within a candidate.
    for candidate in CANDIDATE_PATTERN.finditer(text):
        candidate_text, (start, end) = candidate[0], candidate.span()
        for kind, pattern in SECRET_PATTERNS.items():
            for match in pattern.finditer(text, start, end):
                spans.append(Span(kind, *match.span(), match.start()))
                matched_ranges.add(match.span())
        if (
            (start, end) not in matched_ranges
            and LETTER_PATTERN.search(candidate_text)
            and model.log_likelihood_ratio(candidate_text)
            >= min_bits_per_char * len(candidate_text)
        ):
            spans.append(Span("random", start, end, start))
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))

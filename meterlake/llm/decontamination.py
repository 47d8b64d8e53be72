"""Detect and remove benchmark contamination in training documents.

Hashes of the benchmark's word n-grams are broadcast to the executors. Documents are filtered against
them map-side, so only the few candidate n-grams are shuffled for exact verification.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.columns import (
    columns_except,
    ascii_lower,
    let,
    named,
    row_key,
    unique_column_name,
    sanitize_text,
)
from meterlake.operators.joins import MaterializedLookup
from meterlake.sources.scratch import materialize

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
FIRST_WORD_BUCKETS = 2**18

# Words consist of ASCII letters, digits and any non-ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WORD = f"[^{_SEPARATORS}]+"
GAP = f"[{_SEPARATORS}]*"


def _tokenize(text_column: str) -> Column:
    return F.regexp_extract_all(ascii_lower(sanitize_text(text_column)), F.lit(WORD), 0)


def _word_bucket(word: Column) -> Column:
    """Hash a word into a fixed number of buckets, bounding the size of tables keyed by bucket."""
    return F.pmod(F.xxhash64(word), F.lit(FIRST_WORD_BUCKETS)).alias("opening")


class Benchmark:
    """An index of the word n-grams in a table of benchmark items, where n is `window_words`.

    Matching ignores ASCII case, punctuation and whitespace. An item shorter than n words yields a
    single n-gram, and an item with no words (e.g. null text) yields none. Rows that share an id are
    treated as one item. Items with a null id still produce hits but are omitted from `item_ids`.

    The hash lookup uses a broadcast join if its row count is small, and a shuffle join otherwise.
    """

    def __init__(
        self,
        items: DataFrame,
        id_column: str = "item_id",
        text_column: str = "text",
        window_words: int = WINDOW_WORDS,
    ):
        self.window_words = window_words
        tokenized_df = items.select(
            named(id_column).cast("string").alias("item"),
            _tokenize(text_column).alias("words"),
        ).filter(F.size("words") > 0)
        starts = F.sequence(
            F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
        )
        self._windows = materialize(
            tokenized_df.withColumn("start", F.explode(starts))
            .select(
                "item", F.slice("words", F.col("start"), window_words).alias("window")
            )
            .distinct()
        )
        self._hashes = MaterializedLookup(
            self._windows.select(F.xxhash64("window").alias("hash")).distinct()
        )
        self._short_widths = (
            self._windows.filter(F.size("window") < window_words)
            .groupBy(_word_bucket(F.col("window")[0]))
            .agg(F.collect_set(F.size("window")).alias("widths"))
        )

    def overlap(
        self,
        docs: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        min_hit_percent: int = MIN_HIT_PERCENT,
    ) -> DataFrame:
        """Add `n_words`, `n_hit`, `hit_spans`, `item_ids` and `contaminated` to every row.

        A hit is a word covered by a matching benchmark n-gram. Spans are zero-based, end-exclusive
        ranges of consecutive hits, and item ids are sorted as strings. A document is contaminated
        if it has hits and they make up at least `min_hit_percent` of its words. Rows with null or
        duplicate ids are each evaluated on their own text.
        """
        stat_names = ["n_words", "n_hit", "hit_spans", "item_ids", "contaminated"]
        scanned_df, stats = self._scanned(docs, id_column, text_column)
        stats = stats.withField(
            "contaminated", _is_contaminated(stats, min_hit_percent)
        )
        return scanned_df.select(
            *columns_except(docs, stat_names),
            *[stats[name].alias(name) for name in stat_names],
        )

    def drop_contaminated(
        self,
        docs: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        min_hit_percent: int = MIN_HIT_PERCENT,
    ) -> DataFrame:
        """Drop the rows that `overlap` flags as contaminated, leaving the rest unchanged."""
        scanned_df, stats = self._scanned(docs, id_column, text_column)
        clean_df = scanned_df.filter(~_is_contaminated(stats, min_hit_percent))
        return clean_df.select(*map(named, docs.columns))

    def remove_spans(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Remove matched words and their trailing separators, keeping all rows and other text."""
        scanned_df, stats = self._scanned(docs, id_column, text_column)
        text = sanitize_text(text_column)
        starts = F.array_prepend(stats.hit_spans.end, 0)
        ends = F.array_append(stats.hit_spans.start, stats.n_words.cast("int"))
        clean_segments = let(
            F.regexp_extract_all(text, F.lit(WORD + GAP), 0),
            lambda words: F.zip_with(
                starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
            ),
        )
        leading_separators = F.regexp_extract(text, "^" + GAP, 0)
        clean_text = F.concat(
            leading_separators, F.array_join(F.flatten(clean_segments), "")
        )
        new_text = F.when(stats.n_hit > 0, clean_text).otherwise(named(text_column))
        return scanned_df.withColumn(text_column, new_text).select(
            *map(named, docs.columns)
        )

    def _scanned(
        self, docs: DataFrame, id_column: str, text_column: str
    ) -> tuple[DataFrame, Column]:
        """Return `docs` with temporary columns, and an overlap stats struct derived from them."""
        key_column, word_count_column, hits_column = (
            unique_column_name(docs, name) for name in ("key", "word_count", "hits")
        )
        hits_df = self._hits(docs, id_column, text_column).select(
            F.col("key").alias(key_column),
            F.struct("places", "item_ids").alias(hits_column),
        )
        word_count = F.regexp_count(sanitize_text(text_column), F.lit(WORD)).cast(
            "long"
        )
        keyed_df = docs.withColumns(
            {key_column: row_key(id_column, text_column), word_count_column: word_count}
        )
        hit_positions = F.coalesce(F.col(hits_column).places, F.array())
        stats = F.struct(
            F.col(word_count_column).alias("n_words"),
            F.size(hit_positions).cast("long").alias("n_hit"),
            let(hit_positions, _runs).alias("hit_spans"),
            F.coalesce(F.col(hits_column).item_ids, F.array()).alias("item_ids"),
        )
        return keyed_df.join(hits_df, key_column, "left"), stats

    def _hits(self, docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
        """Return the sorted hit positions (`places`) and `item_ids` for each row key with a hit."""
        # Use an outer explode: for a plain one, Spark infers a filter that tokenizes the text again.
        positions_df = docs.select(
            row_key(id_column, text_column).alias("key"),
            _tokenize(text_column).alias("words"),
        ).select("*", F.posexplode_outer("words").alias("start", "word"))
        # Only generate shorter n-grams at words that could be the first word of a short item.
        bucketed_df = positions_df.select("*", _word_bucket(F.col("word")))
        widths = F.coalesce(
            F.array_append("widths", self.window_words), F.lit([self.window_words])
        )
        ngram = F.slice("words", F.col("start") + 1, F.col("width"))
        ngrams_df = (
            bucketed_df.join(F.broadcast(self._short_widths), "opening", "left")
            .withColumn("width", F.explode_outer(widths))
            .select("key", "start", ngram.alias("window"))
            .withColumn("hash", F.xxhash64("window"))
        )
        candidates_df = self._hashes.attach_to(ngrams_df, ["hash"], "inner")
        verified_df = materialize(candidates_df.drop("hash")).join(
            self._windows, "window"
        )
        hit_positions = F.sequence("start", F.col("start") + F.size("window") - 1)
        return verified_df.groupBy("key").agg(
            F.sort_array(
                F.array_distinct(F.flatten(F.collect_set(hit_positions)))
            ).alias("places"),
            F.sort_array(F.collect_set("item")).alias("item_ids"),
        )


def _is_contaminated(stats: Column, min_hit_percent: int) -> Column:
    return (stats.n_hit > 0) & (100 * stats.n_hit >= min_hit_percent * stats.n_words)


def _runs(places: Column) -> Column:
    """Merge sorted, distinct positions into contiguous [start, end) spans."""
    run_starts = F.filter(
        places, lambda pos, i: ~F.get(places, i - 1).eqNullSafe(pos - 1)
    )
    run_ends = F.filter(
        places, lambda pos, i: ~F.get(places, i + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        run_starts,
        run_ends,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )

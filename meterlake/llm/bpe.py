"""Byte-pair encoding (BPE) and decoding, with a precomputed lexicon of frequent words.

Spark counts words across the corpus. Frequent words are encoded once and compiled into a transducer
that every executor memory-maps; other words are encoded on the fly. In both cases the ids match
those of the `tokenizers` library, so the lexicon only affects performance.
"""

from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm import batches
from meterlake.llm.columns import named, sanitize_text
from meterlake.llm.transducer import Transducer
from meterlake.llm.vocabulary import Vocabulary, byte_alphabet
from meterlake.llm.word_counts import count_words, collect_frequent_words
from meterlake.sources.scratch import materialize

LEXICON_WORDS = 200_000


@lru_cache(maxsize=1)
def _load_vocabulary(name: str) -> Vocabulary:
    return Vocabulary(Path(SparkFiles.get(name)).read_text("utf-8"))


@dataclass(frozen=True)
class Codec:
    """A BPE codec that references its vocabulary and lexicon by their `SparkFiles` names."""

    vocabulary_file: str
    lexicon_file: str

    @classmethod
    def compile(
        cls,
        docs: DataFrame,
        tokenizer_path: str | Path,
        text_column: str = "text",
        lexicon_words: int = LEXICON_WORDS,
    ) -> "Codec":
        """Build a codec with a lexicon of up to `lexicon_words` most frequent words in `docs`.

        The codec can encode any text. If `docs` is empty, the lexicon is empty and every word is
        encoded on the fly.
        """
        spark = docs.sparkSession
        tokenizer_json = Path(tokenizer_path).read_bytes()
        vocabulary = Vocabulary(tokenizer_json.decode())
        vocabulary_file = batches.ship_file(spark, "vocabulary", tokenizer_json)

        def pre_tokenize(chunks: pa.Array) -> batches.BatchResults:
            return {
                "words": list(
                    map(_load_vocabulary(vocabulary_file).words, chunks.to_pylist())
                )
            }

        chunk_counts = count_words(docs, text_column)
        word_counts = (
            batches.with_batch_columns(
                chunk_counts, F.col("word"), pre_tokenize, "words array<string>"
            )
            .select(F.explode("words").alias("word"), "n")
            .groupBy("word")
            .agg(F.sum("n").alias("n"))
        )
        frequent_words = collect_frequent_words(
            materialize(word_counts), lexicon_words
        )["word"].to_pylist()
        lexicon = Transducer.compile(
            {word: vocabulary.merge(word) for word in frequent_words}
        )
        return cls(
            vocabulary_file, batches.ship_file(spark, "lexicon", lexicon.to_bytes())
        )

    def encode(
        self, docs: DataFrame, text_column: str = "text", with_decoded: bool = False
    ) -> DataFrame:
        """Add each text's untruncated token `ids`; `with_decoded` adds `decoded` in the same pass.

        Null, empty or blank text produces no ids. Special tokens that appear in the text keep their
        ids, but none are added.
        """

        def encode_batch(texts: pa.Array) -> batches.BatchResults:
            ids = self._ids(texts)
            return (
                {"ids": ids, "decoded": self._spelled(ids)}
                if with_decoded
                else {"ids": ids}
            )

        schema = "ids array<int>, decoded string" if with_decoded else "ids array<int>"
        return batches.with_batch_columns(
            docs, sanitize_text(text_column), encode_batch, schema
        )

    def decode(
        self, rows: DataFrame, ids_column: str = "ids", readable: bool = False
    ) -> DataFrame:
        """Add a `decoded` column containing the raw vocabulary tokens, joined by spaces.

        With `readable`, it contains the normalized words instead. Null and out-of-vocabulary ids
        are skipped, and a null list decodes to an empty string.
        """

        def decode_batch(ids: pa.ListArray) -> batches.BatchResults:
            token_strings = self._spelled(ids)
            return {
                "decoded": self._readable(token_strings) if readable else token_strings
            }

        ids = F.coalesce(named(ids_column), F.array()).cast("array<long>")
        return batches.with_batch_columns(rows, ids, decode_batch, "decoded string")

    def _ids(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts, pre-tokenizing each distinct chunk once, as words never span whitespace."""
        vocabulary = _load_vocabulary(self.vocabulary_file)
        lexicon = Transducer.memory_map(SparkFiles.get(self.lexicon_file))
        raw_chunks, chunks_per_text = batches.split_words(texts)
        chunks = raw_chunks.dictionary_encode()
        chunk_words = pa.array(
            map(vocabulary.words, chunks.dictionary.tolist()), pa.list_(pa.string())
        )
        words = chunk_words.flatten().dictionary_encode()

        in_lexicon, lexicon_ids = lexicon.look_up(words.dictionary)
        missing_words = words.dictionary.filter(~in_lexicon).to_pylist()
        fallback_ids = pa.array(map(vocabulary.merge, missing_words), lexicon_ids.type)
        positions = (
            np.where(
                in_lexicon,
                np.cumsum(in_lexicon),
                len(lexicon_ids) + np.cumsum(~in_lexicon),
            )
            - 1
        )
        ids_by_word = pa.concat_arrays([lexicon_ids, fallback_ids])
        ids_by_chunk = batches.take_and_concat(
            ids_by_word, positions[words.indices], batches.list_lengths(chunk_words)
        )
        return batches.take_and_concat(ids_by_chunk, chunks.indices, chunks_per_text)

    def _spelled(self, ids: pa.ListArray) -> pa.Array:
        vocab_tokens = pa.array(
            _load_vocabulary(self.vocabulary_file).tokens, pa.string()
        )
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = vocab_tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(vocab_tokens)))
        )
        in_vocab = tokens.is_valid().to_numpy(zero_copy_only=False)
        token_counts = batches.segment_sums(in_vocab, batches.list_lengths(ids))
        return pc.binary_join(
            batches.to_list_array(tokens.drop_null(), token_counts), " "
        )

    def _readable(self, token_strings: pa.Array) -> list[str]:
        vocabulary = _load_vocabulary(self.vocabulary_file)
        byte_decoder = {ord(char): byte for byte, char in enumerate(byte_alphabet())}

        def decode_token(token: str) -> bytes:
            ends_word = (
                token.endswith(vocabulary.word_end) or token in vocabulary.specials
            )
            chars = token.removesuffix(vocabulary.word_end).translate(byte_decoder)
            return chars.encode("latin-1") + b" " * ends_word

        texts = (
            b"".join(map(decode_token, tokens.split(" ")))
            for tokens in token_strings.to_pylist()
        )
        return [text.removesuffix(b" ").decode(errors="replace") for text in texts]

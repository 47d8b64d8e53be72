"""Tests for the BPE lexicon and codec, using the `tokenizers` library as the reference."""

import random
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark import SparkFiles
from tokenizers import Tokenizer

from meterlake.llm import queries
from meterlake.llm.bpe import Codec
from meterlake.llm.corpus import BPE_VOCABULARY
from meterlake.llm.transducer import Transducer
from meterlake.llm.vocabulary import END_OF_LATIN, Vocabulary, resolve_tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    make_df,
    generate_prose,
    read_texts,
)


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(BPE_VOCABULARY)


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(str(path))


def encode_with_reference(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_memory_mapped_lexicon_contains_exactly_the_compiled_words(tmp_path):
    rng = random.Random(1)
    words = sorted(
        {"".join(rng.choices("abé\0", k=rng.randint(0, 6))) for _ in range(900)}
    )
    entries = {word: rng.choices(range(3), k=rng.randint(0, 4)) for word in words[::2]}
    (tmp_path / "lexicon").write_bytes(Transducer.compile(entries).to_bytes())
    lexicon = Transducer.memory_map(str(tmp_path / "lexicon"))
    is_known, ids = lexicon.look_up(pa.array(words))
    assert not lexicon.keys.flags.owndata
    assert list(is_known) == [word in entries for word in words]
    assert ids.to_pylist() == list(entries.values())


def test_transducer_shares_suffix_states():
    stems = {"walk": 1, "talk": 2}
    suffixes = {"": [], "s": [7], "ed": [8]}
    entries = {
        s + e: [stem_id, *ids]
        for s, stem_id in stems.items()
        for e, ids in suffixes.items()
    }
    # The start state, one state after each stem letter, one within "ed", and two at the end.
    assert Transducer.compile(entries).n_states == 8


def test_empty_lexicon_returns_no_matches():
    is_known, ids = Transducer.compile({}).look_up(pa.array(["a", ""]))
    assert (list(is_known), len(ids)) == ([False, False], 0)


def test_pretokenization_and_merges_match_reference_on_arbitrary_unicode(path, library):
    vocabulary = Vocabulary(path.read_text("utf-8"))
    rng = random.Random(2)
    latin = list(map(chr, range(ord(END_OF_LATIN))))
    others = [
        chr(n)
        for n in rng.sample(range(0x250, 0x20000), 3000)
        if not 0xD800 <= n < 0xE000
    ]
    fragments = [*latin, *others[:200], "'s", "\u0301"]
    mixed = ["".join(rng.choices(fragments, k=9)) for _ in range(2000)]
    for text in [
        *[f"a{c}b {c}1{c}." for c in latin + others],
        *mixed,
        "aaaaaaa",
        "hahahaha" * 999,
    ]:
        ids = [
            token_id
            for word in vocabulary.words(text)
            for token_id in vocabulary.merge(word)
        ]
        assert ids == encode_with_reference(library, text), ascii(text)


def test_rejects_unsupported_vocabulary():
    with pytest.raises(ValueError, match="end-of-word"):
        Vocabulary(resolve_tokenizer_path("byte_bpe_50k.json").read_text("utf-8"))


def test_round_trip_query_matches_reference(spark, corpus_dir, library):
    expected = []
    for text in read_texts(corpus_dir):
        ids = encode_with_reference(library, text)
        hash_inputs = " ".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (len(ids), *[sha256(part.encode()).hexdigest() for part in hash_inputs])
        )
    assert [
        row[1:]
        for row in collect_sorted_by_id(queries.bpe_round_trip(spark, corpus_dir))
    ] == expected


def test_small_lexicon_matches_reference_ids_and_decodes_to_words(spark, path, library):
    texts = [
        generate_prose(random.Random(3), 2000),
        "Ça VA,  déjà 😀<|endoftext|>",
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, texts)
    codec = Codec.compile(docs, path, lexicon_words=100)
    lexicon = Transducer.memory_map(SparkFiles.get(codec.lexicon_file))
    assert list(lexicon.look_up(pa.array(["an", "déjà"]))[0]) == [True, False]

    rows = collect_sorted_by_id(codec.decode(codec.encode(docs), readable=True))
    assert [row.ids for row in rows] == [
        encode_with_reference(library, text) for text in texts
    ]
    assert [row.decoded for row in rows[:3]] == [
        texts[0],
        "ça va , déjà 😀 <|endoftext|>",
        "",
    ]

    invalid_df = make_df(
        spark, [(0, None), (1, [None, -1, 320, 10**10])], "doc_id long, ids array<long>"
    )
    assert [row.decoded for row in collect_sorted_by_id(codec.decode(invalid_df))] == [
        "",
        "a</w>",
    ]

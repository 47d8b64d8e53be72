import random

import pytest

from tests.llm.samples import EDGE_CASE_TEXTS, generate_prose, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    """Write a synthetic corpus with edge cases, duplicates, long texts and benchmark overlap."""
    rng = random.Random(11)
    benchmark_texts = [generate_prose(rng, length) for length in (40, 13, 12, 3)]
    clean_texts = [generate_prose(rng, rng.randint(5, 300)) for _ in range(30)]
    texts = [
        *EDGE_CASE_TEXTS,
        *clean_texts,
        *clean_texts[:3] * 2,
        *[
            f"{text}. {item.upper()}!"
            for text, item in zip(clean_texts, benchmark_texts * 2)
        ],
        "\n".join(
            [clean_texts[4], "", " ", clean_texts[4], " ", clean_texts[4] + "\r"]
        ),
        "spam " * 500,
        "x" * 20_000,
        generate_prose(rng, 30_000),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=[
            (n, text, None, "web", text and len(text) or 0)
            for n, text in enumerate(texts)
        ],
        benchmark=[
            *enumerate(
                [*benchmark_texts, None, "?!", "one", benchmark_texts[0]], start=5
            ),
            (5, benchmark_texts[1]),
        ],
        labels=[
            (n, rng.choice([0, 1, None]), rng.choice([0, 0, None]))
            for n in range(0, 99, 2)
        ],
        conversations=[(1, 0, "user", "hi"), (1, 0, None, None), (2, None, "bot", "")],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["small_dir", "odd_corpus"])
def corpus_dir(request) -> str:
    return request.getfixturevalue(request.param)

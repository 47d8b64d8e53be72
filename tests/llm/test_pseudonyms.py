"""Tests for format-preserving pseudonymization. All numbers, dates and keys are synthetic."""

import random
import re
from datetime import date, timedelta
from ipaddress import IPv4Address

import pytest
from pyspark.sql import functions as F

from meterlake.llm import queries
from meterlake.llm.feistel import FeistelCipher
from meterlake.llm.pseudonyms import pseudonymize
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    read_texts,
)


def get_format_pattern(text: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def is_social_security_number(number: str) -> bool:
    area, group, serial = map(int, number.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def pseudonymize_texts(spark, texts, key="key one") -> list[str | None]:
    return [
        row.text
        for row in collect_sorted_by_id(pseudonymize(documents(spark, texts), key))
    ]


@pytest.mark.parametrize("halves", [(1, 7), (10, 10), (17, 97)])
def test_feistel_cipher_permutes_domain(spark, halves):
    size = halves[0] * halves[1]
    permuted = spark.range(size).select(
        FeistelCipher("key", "tweak").permute(F.col("id"), *halves)
    )
    permuted = [value for (value,) in permuted.collect()]
    assert sorted(permuted) == list(range(size)) != permuted


def test_pseudonyms_are_valid_unique_and_format_preserving(spark):
    rng = random.Random(7)
    numbers = (
        str(rng.randrange(10**12, 10 ** rng.randint(13, 19))) for _ in range(2000)
    )
    dates = [date(2099, 12, 31) - timedelta(n) for n in range(0, 73049, 184)]
    usernames = ["".join(rng.choices("azAZ09._+", k=n)) + "x" for n in range(1, 64)]
    cases = [
        (
            lambda email: email.endswith("@m4.example"),
            [f"{user}@m4.example" for user in usernames],
        ),
        (passes_luhn, list(filter(passes_luhn, numbers))),
        (
            is_social_security_number,
            [f"{n:03d}-01-9999" for n in range(1, 900) if n != 666],
        ),
        (
            IPv4Address,
            [f"{a}.{b}.255.10" for a in range(10) for b in (0, 9, 10, 99, 100, 255)],
        ),
        (date.fromisoformat, list(map(str, dates))),
        (
            lambda phone: phone.startswith("+1 "),
            [f"+1 (017) 555-{n:04d}" for n in range(99)],
        ),
    ]
    values = [value for _, samples in cases for value in samples]
    pseudonyms = dict(zip(values, pseudonymize_texts(spark, values)))
    assert len(set(pseudonyms.values())) == len(pseudonyms)
    for is_valid, samples in cases:
        assert all(
            is_valid(pseudonyms[value])
            and get_format_pattern(pseudonyms[value]) == get_format_pattern(value)
            for value in samples
        )
        assert sum(pseudonyms[value] == value for value in samples) <= 1


def test_pseudonyms_are_consistent_across_documents_and_formats(spark):
    texts = [
        "4111111111111111; 1999-12-31; +1 (212) 555-0100",
        "4111-1111-1111-1111; 12/31/1999; 212.555.0100",
        "4111 1111 1111 1111; 31.12.1999; +12125550100",
    ]
    pseudonymized = pseudonymize_texts(spark, texts)
    cards, dates, phones = zip(
        *[re.sub(r"[^\d;]", "", text).split(";") for text in pseudonymized]
    )
    year = dates[0][:4]
    month = dates[0][4:6]
    day = dates[0][6:]
    assert len(set(cards)) == len({phone[-10:] for phone in phones}) == 1
    assert dates[1:] == (month + day + year, day + month + year)
    assert not {*pseudonymized, *texts} & set(
        pseudonymize_texts(spark, texts, "key two")
    )


def test_invalid_values_are_unchanged(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "4111111111111112 x4111111111111111 41111111111111110000000",
        "2023-02-30 1899-12-31 2100-01-01 13/13/2020 0000-00-00",
        "666-12-3456 000-12-3456 900-12-3456 123-00-4567 123-45-0000",
        "256.1.1.1 01.2.3.4 1.2.3.4.5 +0 123 456 78901 ٤١١١١١١١١١١١١١١١",
    ]
    rows = collect_sorted_by_id(pseudonymize(documents(spark, texts), "key"))
    assert [(row.text, row.pseudonyms) for row in rows] == [
        (text, []) for text in texts
    ]


def test_detects_values_at_boundaries_and_throughout_long_text(spark):
    text = (
        "10.0.0.1 😀 at 2020-02-29T10:00, " + "filler " * 100_000 + "(10.0.0.1)" * 500
    )
    (row,) = pseudonymize(documents(spark, [text]), "key").collect()
    new_ip, new_date = (entry.pseudonym for entry in row.pseudonyms[:2])
    assert [entry.kind for entry in row.pseudonyms] == ["ipv4", "date", *["ipv4"] * 500]
    assert row.text == text.replace("10.0.0.1", new_ip).replace("2020-02-29", new_date)


def test_query_replaces_all_pii_in_corpus(spark, sample_dir):
    pii_pattern = (
        r"\b\d{16}\b|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+\b|(?a:[\w.])+@"
    )
    with pytest.warns(UserWarning, match="anybody can undo"):
        rows = collect_sorted_by_id(queries.pseudonymized_documents(spark, sample_dir))
    assert any(row.n_pseudonyms for row in rows)
    for row, text in zip(rows, read_texts(sample_dir), strict=True):
        values = [
            v
            for v in re.findall(pii_pattern, text)
            if passes_luhn(v) or not v.isdigit()
        ]
        assert row.n_pseudonyms == len(values)
        assert re.sub(pii_pattern, "", row.text) == re.sub(pii_pattern, "", text)
        assert not any(value in row.text for value in values)

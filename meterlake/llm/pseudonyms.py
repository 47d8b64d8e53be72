"""Replacing personal numbers and dates with pseudonyms of the same format.

A value that passes its format's validation is ranked among the valid values of that format, and a
keyed Feistel network permutes the ranks. So equal values get equal pseudonyms in every document,
different values never collide, and every pseudonym is valid itself, all without a shuffle or a
stored mapping. The mailbox of an e-mail address is read as a number too. Names are not recognised.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.columns import columns_except, let, named
from meterlake.llm.feistel import FeistelCipher, int_div

# The days of the years 1900 to 2099 number exactly 17 times 4297.
FIRST_DAY = date(1900, 1, 1)
DAY_FEISTEL_RADICES = (17, 4297)
LAST_DAY = FIRST_DAY + timedelta(DAY_FEISTEL_RADICES[0] * DAY_FEISTEL_RADICES[1] - 1)


@dataclass(frozen=True)
class PiiFormat:
    """How a kind of value is written, which values are valid, and a pseudonym's digits.

    These take the places that `digit` matches, and everything between them stays.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    new_digits: Callable[[Column, FeistelCipher], Column]
    digit: str = r"\d"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _zero_pad(number: Column, width: Column | int) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def _power_of_ten(exponent: Column) -> Column:
    return F.pow(F.lit(10), exponent).cast("long")


def _luhn_remainder(digits: Column) -> Column:
    backwards = F.split(F.reverse(digits), "").cast("array<int>")
    terms = F.transform(
        backwards, lambda d, i: F.when((i % 2 == 0) | (d == 9), d).otherwise(2 * d % 9)
    )
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10


def _pseudonymize_card(value: Column, cipher: FeistelCipher) -> Column:
    """The first digit, which names the network, stays; the check digit is computed anew."""

    def permuted(digits: Column) -> Column:
        width = F.length(digits) - 2
        half = int_div(width, 2)
        sizes = _power_of_ten(half), _power_of_ten(width - half)
        account = cipher.permute(F.substring(digits, 2, width), *sizes)
        return F.concat(F.substring(digits, 1, 1), _zero_pad(account, width))

    def checked(body: Column) -> Column:
        check_digit = (10 - _luhn_remainder(F.concat(body, F.lit("0")))) % 10
        return F.concat(body, check_digit.cast("string"))

    return let(let(_extract_digits(value), permuted), checked)


def _pseudonymize_phone(value: Column, cipher: FeistelCipher) -> Column:
    """The last ten digits change, so a number is linked with and without its country code."""
    national = cipher.permute(F.right(_extract_digits(value), F.lit(10)), 10**5, 10**5)
    return F.concat(
        F.regexp_replace(_extract_digits(value), r"\d{10}$", ""),
        _zero_pad(national, 10),
    )


def _pseudonymize_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Areas run from 1 to 899 without 666, groups from 1 to 99 and serials from 1 to 9999."""
    area, group, serial = (F.split(value, "-")[part].cast("long") for part in range(3))
    rank = ((area - 1 - (area > 666).cast("long")) * 99 + group - 1) * 9999 + serial - 1

    def unranked(new: Column) -> Column:
        nth_area = int_div(new, 99 * 9999) + 1
        return F.concat(
            _zero_pad(nth_area + (nth_area >= 666).cast("long"), 3),
            _zero_pad(int_div(new, 9999) % 99 + 1, 2),
            _zero_pad(new % 9999 + 1, 4),
        )

    return let(cipher.permute(rank, 898 * 99, 9999), unranked)


def _is_valid_ipv4(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."), lambda o: (o.cast("int") <= 255) & ~o.rlike("^0.")
    )


def _pseudonymize_ipv4(value: Column, cipher: FeistelCipher) -> Column:
    """Each octet keeps its width: it stays within 0 to 9, 10 to 99, or 100 to 255."""
    octets = [F.split(value, r"\.")[part] for part in range(4)]
    least = [F.element_at(F.lit([0, 10, 100]), F.length(octet)) for octet in octets]
    sizes = [F.element_at(F.lit([10, 90, 156]), F.length(octet)) for octet in octets]
    weights = [sizes[1] * sizes[2] * sizes[3], sizes[2] * sizes[3], sizes[3], F.lit(1)]
    rank = sum(
        (o.cast("long") - low) * weight
        for o, low, weight in zip(octets, least, weights)
    )

    def unranked(new: Column) -> Column:
        parts = [
            int_div(new, w) % size + low for w, size, low in zip(weights, sizes, least)
        ]
        return F.concat_ws("", *parts)

    return let(cipher.permute(rank, sizes[0] * sizes[1], sizes[2] * sizes[3]), unranked)


def _pseudonymize_email(value: Column, cipher: FeistelCipher) -> Column:
    """A letter is a digit of base 26. Twelve at a time make a number that fits a long."""

    def zero_of(code: Column) -> Column:
        return F.coalesce(*[F.when(code >= ord(zero), ord(zero)) for zero in "aA0"])

    def base_of(code: Column) -> Column:
        return F.when(code >= ord("A"), 26).otherwise(10)

    def size_of(codes: Column) -> Column:
        return F.aggregate(
            codes, F.lit(1).cast("long"), lambda size, code: size * base_of(code)
        )

    def permuted(codes: Column) -> Column:
        def spelled(rank: Column, code: Column, place: Column) -> Column:
            weight = size_of(F.slice(codes, place + 2, 12))
            return F.char(zero_of(code) + int_div(rank, weight) % base_of(code))

        nothing = F.lit(0).cast("long")
        rank = F.aggregate(
            codes, nothing, lambda n, code: n * base_of(code) + code - zero_of(code)
        )
        high_size = size_of(F.slice(codes, 1, (F.size(codes) / 2).cast("int")))
        new = cipher.permute(rank, high_size, int_div(size_of(codes), high_size))
        return let(
            new,
            lambda n: F.transform(codes, lambda code, place: spelled(n, code, place)),
        )

    dozens = F.regexp_extract_all(
        F.regexp_replace(value, r"@.*|[\W_]", ""), F.lit(".{1,12}"), 0
    )
    codes = F.transform(
        dozens, lambda dozen: F.transform(F.split(dozen, ""), lambda c: F.ascii(c))
    )
    return F.array_join(F.flatten(F.transform(codes, permuted)), "")


def _build_date_format(pattern: str, order: str) -> PiiFormat:
    """Dates whose year, month and day stand in `order`. A day is linked across all notations."""

    def day(value: Column) -> Column:
        parts = F.split(value, r"\D")
        return F.concat_ws("-", *[parts[order.index(unit)] for unit in "ymd"]).try_cast(
            "date"
        )

    def new_digits(value: Column, cipher: FeistelCipher) -> Column:
        rank = cipher.permute(
            F.datediff(day(value), F.lit(FIRST_DAY)), *DAY_FEISTEL_RADICES
        )
        new_day = F.date_add(F.lit(FIRST_DAY), rank.cast("int")).cast("string")
        return let(
            F.split(new_day, "-"),
            lambda parts: F.concat(*[parts["ymd".index(unit)] for unit in order]),
        )

    return PiiFormat(
        "date", pattern, lambda v: day(v).between(FIRST_DAY, LAST_DAY), new_digits
    )


PII_FORMATS = (
    PiiFormat(
        "email",
        r"[\w.%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        lambda value: value.rlike("[A-Za-z0-9].*@"),
        _pseudonymize_email,
        digit="[A-Za-z0-9](?=.*@)",
    ),
    PiiFormat(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
        lambda value: _luhn_remainder(_extract_digits(value)) == 0,
        _pseudonymize_card,
    ),
    PiiFormat(
        "phone",
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|\+\d(?:[ -]?\d){10,14}",
        lambda value: ~value.startswith("+0"),
        _pseudonymize_phone,
    ),
    PiiFormat(
        "ssn",
        r"\d{3}-\d{2}-\d{4}",
        lambda value: ~value.rlike("^000|^666|^9|-00-|-0000"),
        _pseudonymize_ssn,
    ),
    PiiFormat(
        "ipv4",
        r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)",
        _is_valid_ipv4,
        _pseudonymize_ipv4,
    ),
    _build_date_format(r"\d{4}[-/]\d{2}[-/]\d{2}", "ymd"),
    _build_date_format(r"\d{2}/\d{2}/\d{4}", "mdy"),
    _build_date_format(r"\d{2}\.\d{2}\.\d{4}", "dmy"),
)
# A value must not be part of a longer word or number, though a time may follow it after a T.
CANDIDATE_PATTERN = (
    r"(?<![\dA-Za-z])(?=[\d+(]|[\w.%+-]{1,64}+@)(?:"
    + "|".join(layout.pattern for layout in PII_FORMATS)
    + r")(?:(?![\dA-Za-z])|(?=T\d))"
)


def pseudonymize(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """Replace card, phone and social security numbers, dates, IPv4 and e-mail addresses.

    Digits become digits and letters letters, so a text keeps its length and layout. What fails
    validation stays, like a wrong check digit, a 30th of February or a year outside 1900 to 2099.
    The added `pseudonyms` lists each replacement's `kind` and `pseudonym` in text order. A null
    text stays null, with an empty list.

    Whoever has `key` can undo the replacement, and query plans hold keys derived from it: guard
    event logs as you guard the key.
    """
    if not key:
        raise ValueError("the key must not be empty")
    text = named(text_column).cast("string")

    def rewritten(found: Column) -> Column:
        pieces = F.zip_with(
            F.split(text, CANDIDATE_PATTERN),
            found,
            lambda gap, one: F.concat_ws("", gap, one.pseudonym),
        )
        replaced = F.filter(found, lambda one: one.kind.isNotNull())
        new_text = F.when(F.size(replaced) > 0, F.array_join(pieces, "")).otherwise(
            text
        )
        return F.struct(new_text.alias(text_column), replaced.alias("pseudonyms"))

    worth_searching = F.when(text.rlike("[0-9@]"), text).otherwise("")
    candidates = F.regexp_extract_all(worth_searching, F.lit(CANDIDATE_PATTERN), 0)
    found = F.transform(candidates, lambda value: _pseudonymize_candidate(value, key))
    others = columns_except(docs, [text_column, "pseudonyms"])
    result = docs.select(*others, F.inline(F.array(let(found, rewritten))))
    return result.select(*columns_except(docs, ["pseudonyms"]), "pseudonyms")


def _pseudonymize_candidate(value: Column, key: str) -> Column:
    """The `kind` and `pseudonym` of a candidate; no kind and the value itself if it is invalid."""
    result = F.struct(
        F.lit(None).cast("string").alias("kind"), value.alias("pseudonym")
    )
    for layout in reversed(PII_FORMATS):
        digits = F.split(layout.new_digits(value, FeistelCipher(key, layout.kind)), "")
        gaps = F.split(value, layout.digit)
        filled = F.zip_with(
            gaps, digits, lambda gap, digit: F.concat_ws("", gap, digit)
        )
        pseudonym = F.array_join(filled, "").alias("pseudonym")
        applies = F.when(value.rlike(f"^(?:{layout.pattern})$"), layout.is_valid(value))
        replacement = F.struct(F.lit(layout.kind).alias("kind"), pseudonym)
        result = F.when(applies, replacement).otherwise(result)
    return result

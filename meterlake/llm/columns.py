"""Column expressions shared by the text operators."""

import string
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of `df` that are not in `names`, compared case-insensitively."""
    excluded = {name.lower() for name in names}
    return [named(name) for name in df.columns if name.lower() not in excluded]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and bad UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(named(name).cast("string"), F.lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def row_key(id_column: str, text_column: str) -> Column:
    """Build a compact, non-null join key that distinguishes rows with duplicate ids.

    Keys sort by id, nulls last. Rows with the same id and text share a key.
    """
    # Keep fields nullable to match a materialized key's schema, or a join would cast and reshuffle.
    return F.struct(
        F.when(named(id_column).isNull(), True).alias("unnumbered"),
        named(id_column).alias("id"),
        F.when(named(text_column).isNotNull(), F.xxhash64(named(text_column))).alias(
            "digest"
        ),
    )


def let(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return `fn(value)`, evaluating `value` once. In a lambda, Spark recomputes it on each use."""
    return F.transform(F.array(value), lambda x: fn(x))[0]

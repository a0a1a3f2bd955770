"""Small column helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Space, tab, line feed, vertical tab, form feed, carriage return: what separates words.
SPACES = " \t\n\x0b\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def free_names(df: DataFrame, *names: str) -> list[str]:
    """The names, each with as many leading underscores as it takes to clash with no column."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        out.append(name)
    return out


def other_columns(df: DataFrame, *names: str) -> list[Column]:
    """All columns but those of the given names, in any case. Dots and other signs in a name are part of it."""
    left = {n.lower() for n in names}
    return [F.col("`" + c.replace("`", "``") + "`") for c in df.columns if c.lower() not in left]


def lower_ascii(text: Column) -> Column:
    """A-Z to a-z; every other character stays."""
    return F.translate(text, _CAPITALS, _CAPITALS.lower())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def hex_sha256(text: Column) -> Column:
    """Lower-case hex SHA-256 of a text's UTF-8 bytes; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)

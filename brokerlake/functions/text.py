"""Normalization and parsing of manually entered text. Only U+0020 is treated as a space."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text and strip trailing spaces for name comparison."""
    return F.lower(F.rtrim(text))


def matches_name(text: Column | str, name: str) -> Column:
    """Check whether `text` equals `name`, ignoring case and trailing spaces."""
    return normalize_text(text) == name.lower()


def parse_integer(text: Column | str) -> Column:
    """Parse up to 18 digits, with an optional sign and surrounding spaces, as a bigint. Return null for other input.

    A plain cast is too lenient here because it also ignores tabs and control characters.
    """
    return F.when(
        F.rlike(text, F.lit(r"\A *[+-]?[0-9]{1,18} *\z")),
        F.trim(text).try_cast("bigint"),
    )


def split_full_name(full_name: Column | str) -> dict[str, Column]:
    """Split a name at the first space into `first_name` and `last_name`. A single word gives a null last name."""
    parts = F.split(F.rtrim(full_name), " ", 2)
    return {"first_name": F.get(parts, 0), "last_name": F.get(parts, 1)}


def build_full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Concatenate the first and last name. This is the inverse of `split_full_name`, except for trailing spaces."""
    return F.when(F.isnotnull(first_name), F.concat_ws(" ", first_name, last_name))

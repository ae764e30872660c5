"""Pseudonymisation: keyword detection of sensitive columns and SHA-256 digests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Substrings of a lower-cased column name that mark it as sensitive, in the
# order in which a match is reported.
SENSITIVE_KEYWORDS = ("id", "card", "account", "ssn", "record", "phone", "email")


def matching_keyword(name: str, keywords=SENSITIVE_KEYWORDS) -> str | None:
    """First keyword contained in the lower-cased ``name``, or None."""
    lowered = name.lower()
    for keyword in keywords:
        if keyword in lowered:
            return keyword
    return None


def text_of(c: Column, data_type: T.DataType) -> Column:
    """Text form of a value before hashing or encoding.

    Integers are written in plain decimal, strings as stored and booleans as
    ``True`` / ``False``. Nulls stay null.
    """
    if isinstance(data_type, T.StringType):
        return c
    if isinstance(data_type, T.BooleanType):
        return F.when(c, F.lit("True")).when(~c, F.lit("False"))
    return c.cast("string")


def sha256_hex(c: Column, data_type: T.DataType = T.StringType()) -> Column:
    """Unsalted, lower-case hex SHA-256 of the UTF-8 text of each value; null stays null.

    Unsalted digests pseudonymise: equal inputs give equal digests, so hashed
    keys still join, but short identifiers can be recovered by guessing.
    """
    return F.sha2(text_of(c, data_type), 256)

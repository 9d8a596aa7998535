"""String trimming, normalization and truncation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property. Spark's built-in trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Maximum string lengths in the Silver layer, in characters.
MAX_LABEL_LENGTH = 200
MAX_IDENTIFIER_LENGTH = 500
MAX_ANSWER_LENGTH = 10_000
MAX_DOCUMENT_LENGTH = 100_000

_DIGEST_LENGTH = 64


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def filled(text: Column | str) -> Column:
    """Return the trimmed text, or null if it is blank."""
    return F.nullif(strip(text), F.lit(""))


def is_blank(text: Column | str) -> Column:
    return filled(text).isNull()


def fold(text: Column | str) -> Column:
    """Trim and lowercase text for name comparison; null if blank."""
    return F.lower(filled(text))


def cut(text: Column | str, max_length: int) -> Column:
    return F.substring(text, 1, max_length)


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    return reduce(or_, (F.contains(text, F.lit(substring)) for substring in substrings))


def without(text: Column | str, chars: str) -> Column:
    """Remove the given characters. Much faster than ``translate`` when there are only a few."""
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), chars, text)


def replace_literal(text: Column | str, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def sql_literals(*texts: str) -> str:
    """Format strings as a comma-separated list of escaped Spark SQL literals."""
    escaped = (text.replace("\\", "\\\\").replace("'", "\\'") for text in texts)
    return ", ".join(f"'{text}'" for text in escaped)


def lookup_value(key: Column, mapping: Mapping) -> Column:
    """Look up a key in a small literal map; null if not found."""
    literals = (F.lit(item) for pair in mapping.items() for item in pair)
    return F.try_element_at(F.create_map(*literals), key)


def pseudonym(email: Column | str) -> Column:
    """Derive the learner id as the SHA-256 hash of the trimmed, lowercased email."""
    return F.sha2(F.lower(strip(email)), 256)


def compact_join_key(text: Column) -> Column:
    """Build a join key of bounded size: the text itself if short, otherwise its SHA-256 digest."""
    return F.when(F.octet_length(text) < _DIGEST_LENGTH, text).otherwise(
        F.sha2(text, 256)
    )

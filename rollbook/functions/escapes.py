"""Decode the ``_x0092_``-style escape sequences that spreadsheet exports leave in text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ESCAPE_PATTERN = "_x[0-9A-Fa-f]{4}_"

# NUL, the surrogates and the five codes that Windows-1252 leaves undefined.
_INVALID_ESCAPE_PATTERN = "(?i)_x(?:0000|D[89A-F]..|0081|008D|008F|0090|009D)_"

# Codes 0080 to 009F are control characters in Unicode, but the exports use them as Windows-1252 characters.
_WINDOWS_1252 = {
    chr(code): meant
    for code in range(0x80, 0xA0)
    if (meant := bytes([code]).decode("cp1252", errors="ignore"))
}


def repair_escapes(text: Column) -> Column:
    """Replace each valid escape sequence with its character in a single left-to-right pass."""
    segments = F.zip_with(
        F.split(text, _ESCAPE_PATTERN),
        _extract_escapes(text),
        lambda literal, escape: F.concat_ws("", literal, _decode_escape(escape)),
    )
    return F.when(text.contains("_x"), F.array_join(segments, "")).otherwise(text)


def count_repairs(text: Column) -> Column:
    """Count the escape sequences that ``repair_escapes`` replaces."""
    valid_escapes = F.filter(
        _extract_escapes(text), lambda escape: ~escape.rlike(_INVALID_ESCAPE_PATTERN)
    )
    return F.when(text.contains("_x"), F.size(valid_escapes)).otherwise(0).cast("long")


def _extract_escapes(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_ESCAPE_PATTERN), 0)


def _decode_escape(escape: Column) -> Column:
    decoded = F.decode(F.unhex(F.substring(escape, 3, 4)), "UTF-16BE")
    remapped = F.translate(
        decoded, "".join(_WINDOWS_1252), "".join(_WINDOWS_1252.values())
    )
    return F.when(escape.rlike(_INVALID_ESCAPE_PATTERN), escape).otherwise(remapped)

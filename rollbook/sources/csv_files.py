"""Parse CSV bytes into records using Spark's regular expression functions.

Spark's CSV source cannot be used here: it reads paths rather than a binary column, applies one
schema to all files, and silently ignores unclosed quotes and extra fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# All repetition is possessive, so matching takes linear time and constant stack space.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_PLAIN_TEXT = r"[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+"
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+{_PLAIN_TEXT}'
_RECORD = rf"\G(?:\r?\n)*+(?!\z)({_FIELD}(?:,{_FIELD})*+)"

# These two patterns expect a record with a comma prepended, so that every field follows a comma.
_NEXT_FIELD = rf',((?:"{_QUOTED_TEXT}"|(?!"))[^,]*+)'
_ALL_QUOTES_CLOSED = rf"\A(?:{_NEXT_FIELD})++\z"


def csv_records(uploads: DataFrame) -> DataFrame:
    """Explode ``content`` into one row per record, with a zero-based ``line`` index and its ``cells``.

    ``width`` is the number of fields in the first record. A file with no records, an unclosed quote
    or a record with more than ``width`` fields produces a single row with null cells.
    """
    passthrough_columns = [name for name in uploads.columns if name != "content"]
    text = F.make_valid_utf8(F.col("content").cast("string"))
    lines = F.regexp_extract_all(
        F.regexp_replace(text, rf"\A{_BYTE_ORDER_MARK}", ""), F.lit(_RECORD)
    )
    # An unclosed quote extends to the end of the file, so only the last record needs checking.
    all_quotes_closed = _prepend_comma(F.try_element_at("lines", F.lit(-1))).rlike(
        _ALL_QUOTES_CLOSED
    )
    width = F.when(all_quotes_closed, _count_fields(F.get("lines", 0)))
    is_valid = F.forall("lines", lambda line: _count_fields(line) <= F.col("width"))
    # Only count fields while each file is a single row; split them after exploding to one row per record.
    return (
        uploads.select(*passthrough_columns, lines.alias("lines"))
        .withColumn("width", width)
        .select(
            *passthrough_columns,
            "width",
            F.posexplode_outer(F.when(is_valid, F.col("lines"))).alias(
                "line", "record"
            ),
        )
        .select(
            *passthrough_columns,
            "width",
            "line",
            F.explode(F.array(_fields(F.col("record")))).alias("cells"),
        )
    )


def _count_fields(record: Column) -> Column:
    quote_aware_count = F.regexp_count(_prepend_comma(record), F.lit(_NEXT_FIELD))
    comma_count = F.octet_length(record) - F.octet_length(F.replace(record, F.lit(",")))
    return F.when(record.contains('"'), quote_aware_count).otherwise(comma_count + 1)


def _prepend_comma(record: Column) -> Column:
    return F.concat(F.lit(","), record)


def _fields(record: Column) -> Column:
    raw_fields = F.regexp_extract_all(_prepend_comma(record), F.lit(_NEXT_FIELD))
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)"({_QUOTED_TEXT})"(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    unquoted = F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    return F.when(field.startswith('"'), unquoted).otherwise(field)

"""Pack SHA-256 digests into 32 bytes instead of 64 hex characters to reduce shuffle size.

Spark's shuffle codec cannot compress random hex strings, which make up most of a row keyed by learner.
Other strings are encoded losslessly, so packed values are equal if and only if the original strings are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNER_ID = "learner_id"

_DIGEST_BYTES = 32
# Pads non-digest values to be longer than a digest, so the two can be distinguished by length.
_TEXT_PREFIX = bytes(_DIGEST_BYTES + 1)


def pack_digests(df: DataFrame, col_name: str = LEARNER_ID) -> DataFrame:
    """Pack a string column into binary. The result is safe to join and group by, but not to sort by."""
    if (col_name, "string") not in df.dtypes:
        return df
    is_digest = F.col(col_name).rlike(rf"\A[0-9a-f]{{{2 * _DIGEST_BYTES}}}\z")
    prefixed_text = F.concat(F.lit(_TEXT_PREFIX), F.col(col_name).cast("binary"))
    return df.withColumn(
        col_name, F.when(is_digest, F.unhex(col_name)).otherwise(prefixed_text)
    )


def unpack_digests(df: DataFrame, col_name: str = LEARNER_ID) -> DataFrame:
    """Restore a column packed by ``pack_digests`` to its original strings."""
    return (
        df.withColumn(col_name, original(df, col_name))
        if col_name in df.columns
        else df
    )


def original(df: DataFrame, col_name: str = LEARNER_ID) -> Column:
    """Return an expression for the column's original string value, whether or not it is packed."""
    if (col_name, "binary") not in df.dtypes:
        return F.col(col_name)
    text = F.substr(col_name, F.lit(len(_TEXT_PREFIX) + 1)).cast("string")
    return F.when(
        F.length(col_name) == _DIGEST_BYTES, F.lower(F.hex(col_name))
    ).otherwise(text)

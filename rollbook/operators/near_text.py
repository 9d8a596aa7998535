"""Fuzzy matching of strings within Levenshtein distance 1 (one insertion, deletion or substitution).

Each string is expanded into patterns with a single wildcard, which either replaces a character or is
inserted between two. These patterns serve as blocking keys: two strings are at most one edit apart if
and only if they share one, so an equi-join has no false negatives or false positives. Strings that
share a key differ only at the wildcard, so block size is bounded by the size of the alphabet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.sizes import repartition_by_size

_BLOCKING_KEY = ["around", "hole", "context"]

# A blocking key stores only the segment around its wildcard plus a digest of the rest, so the
# total size of a long string's keys is linear rather than quadratic in its length.
SEGMENT_LENGTH = 48

# A string's blocking keys are on the order of 100 times its stored size.
_TEXT_BYTES_PER_TASK = 64 * 1024


def find_fuzzy_pairs(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return the id pairs whose strings are within edit distance 1.

    Each input must have two columns: an id and a unique string. The id column names are preserved.
    """
    # Force a sort-merge join: Spark's size estimate ignores the explode and could trigger a broadcast.
    pairs_df = (
        _generate_blocking_keys(left_df)
        .hint("merge")
        .join(_generate_blocking_keys(right_df), _BLOCKING_KEY)
    )
    return pairs_df.drop(*_BLOCKING_KEY).distinct()


def find_fuzzy_edges(df: DataFrame) -> DataFrame:
    """Return enough edges between ids to connect all strings within edit distance 1.

    ``df`` must have two columns: an id and a unique string. Strings that share a blocking key
    are linked to the minimum id in the block rather than pairwise.
    """
    id_col = df.columns[0]
    min_id = F.min(id_col).over(Window.partitionBy(*_BLOCKING_KEY))
    edges_df = _generate_blocking_keys(df).select(
        F.col(id_col).alias("a"), min_id.alias("b")
    )
    return edges_df.filter(F.col("a") != F.col("b"))


def _generate_blocking_keys(df: DataFrame) -> DataFrame:
    id_col, text = df.columns[0], F.col(df.columns[1])
    # The wildcard has width 1 if it replaces a character, or 0 if it is inserted between two.
    wildcard_width = F.col("hidden")
    start = F.col("start")
    wildcard_pos = F.col("hole")
    pattern_length = F.length(text) + 1 - wildcard_width
    context = F.concat_ws(
        ":",
        start,
        F.substr(text, F.lit(1), start),
        F.substr(text, start + SEGMENT_LENGTH + wildcard_width),
    )
    segments_df = (
        repartition_by_size(df, [id_col], _TEXT_BYTES_PER_TASK)
        .withColumn("hidden", F.explode(F.lit([0, 1])))
        .filter(pattern_length > 0)
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(0), pattern_length - 1, F.lit(SEGMENT_LENGTH))),
        )
        .select(
            id_col,
            wildcard_width,
            F.when(pattern_length > SEGMENT_LENGTH, F.sha2(context, 256))
            .otherwise("")
            .alias("context"),
            F.substr(text, start + 1, wildcard_width + (SEGMENT_LENGTH - 1)).alias(
                "stretch"
            ),
            F.least(pattern_length - start, F.lit(SEGMENT_LENGTH)).alias("holes"),
        )
    )
    literal_chars = F.overlay("stretch", F.lit(""), wildcard_pos + 1, wildcard_width)
    return segments_df.withColumn(
        "hole", F.explode(F.sequence(F.lit(0), F.col("holes") - 1))
    ).select(id_col, "context", wildcard_pos, literal_chars.alias("around"))

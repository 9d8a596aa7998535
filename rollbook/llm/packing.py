"""Pack tokenized chunks into fixed-length sequences with little padding.

Only the length histogram is collected to the driver, and only a per-length plan is broadcast back. Chunks of
equal length are interchangeable, so each is matched to the plan by its rank within that length.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.packing_plan import PlacementRun, plan_runs
from rollbook.llm.tokenizing import TOKEN_ID_DTYPE
from rollbook.session import materialize

# Chunks of equal length are ranked in hash buckets, capped at roughly this many tokens and this fraction of the total.
_BUCKET_TOKENS = 2**22
_BUCKET_FRACTION = 2**-10

_RUN_SCHEMA = pa.schema(
    {**dict.fromkeys(PlacementRun._fields, pa.int64()), "step": pa.string()}
)


def pack(chunks: DataFrame, window: int, depth: int = 3) -> DataFrame:
    """Assign each chunk from ``tokenize`` a ``sequence_id``, an ``offset`` and the ``step`` that placed it.

    Sequences are numbered from 0 and filled contiguously from offset 0. A chunk with no good fit is split
    in two, so with the default depth all sequences but the last are over 98% full. Chunks of equal length
    are ordered by a hash of their id, and duplicate rows are packed once per occurrence. The result does
    not depend on partitioning, and empty input returns an empty DataFrame.
    """
    spark = chunks.sparkSession
    chunks = materialize(
        chunks.select("doc_id", "start", "length", "doc_tokens", "token_ids"), "zstd"
    )
    # Invalid lengths are grouped under null, so at most ``window + 1`` rows are collected.
    valid_length = F.when(F.col("length").between(1, window), F.col("length"))
    histogram = dict(chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"Pieces must have between 1 and {window} tokens.")
    runs = pa.Table.from_pylist(
        [run._asdict() for run in plan_runs(histogram, window, depth)], _RUN_SCHEMA
    )

    index = F.col("rank") - F.col("first_rank")
    per_window = F.col("abreast")
    position = (
        F.col("origin")
        + _integer_divide(index, per_window) * window
        + index % per_window * F.col("length")
    )
    placed = (
        _rank_within_length(chunks, histogram)
        .join(F.broadcast(spark.createDataFrame(runs)), "length")
        .filter(index.between(0, F.col("count") - 1))
    )
    return _split_at_window_boundaries(placed.withColumn("position", position), window)


def build_sequences(packed: DataFrame, window: int, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence, with its ``doc_ids``, ``lengths`` and ``token_ids`` padded to the window size.

    Sequences whose length is a power of two are not padded.
    """
    parts = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("n_tokens")
    )
    pad_length = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(window - F.col("n_tokens"))
        .cast("int")
    )
    padding = F.unhex(
        F.repeat(
            F.lit(pad_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little").hex()), pad_length
        )
    )
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, part: F.concat(acc, part)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
        F.concat(token_ids, padding).alias("token_ids"),
    )


def _rank_within_length(chunks: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` within each length, salting frequent lengths to avoid skew."""
    tokens_by_length = {length: length * count for length, count in histogram.items()}
    bucket_tokens = min(
        _BUCKET_TOKENS, int(_BUCKET_FRACTION * sum(tokens_by_length.values())) + 1
    )
    n_buckets = [
        {"length": length, "lots": total // bucket_tokens + 1}
        for length, total in tokens_by_length.items()
    ]
    n_buckets = pa.Table.from_pylist(
        n_buckets, pa.schema({"length": pa.int64(), "lots": pa.int64()})
    )
    salted = chunks.join(
        F.broadcast(chunks.sparkSession.createDataFrame(n_buckets)), "length"
    ).withColumn("lot", F.pmod(F.xxhash64("doc_id", "start"), F.col("lots")))
    cumsum = F.sum("count").over(Window.partitionBy("length").orderBy("lot"))
    offsets = (
        salted.groupBy("length", "lot")
        .count()
        .select("length", "lot", (cumsum - F.col("count")).alias("before"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "lot").orderBy("doc_id", "start")
    )
    ranked = salted.withColumn("within", rank_in_bucket).join(
        offsets, ["length", "lot"]
    )
    return ranked.withColumn("rank", F.col("before") + F.col("within") - 1)


def _split_at_window_boundaries(placed: DataFrame, window: int) -> DataFrame:
    capacity = window - F.col("position") % window
    split_offset = F.col("skipped")
    split_offsets = F.when(
        F.col("length") > capacity, F.array(F.lit(0), capacity)
    ).otherwise(F.array(F.lit(0)))
    position = F.col("position") + split_offset
    length = F.least(F.col("length") - split_offset, window - position % window)
    first_byte, n_bytes = (
        (n_tokens * TOKEN_ID_DTYPE.itemsize).cast("int")
        for n_tokens in (split_offset, length)
    )
    return placed.withColumn("skipped", F.explode(split_offsets)).select(
        "doc_id",
        (F.col("start") + split_offset).alias("start"),
        length.alias("length"),
        F.col("token_ids").substr(first_byte + 1, n_bytes).alias("token_ids"),
        "doc_tokens",
        _integer_divide(position, F.lit(window)).alias("sequence_id"),
        (position % window).alias("offset"),
        "step",
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)

"""Prune documents that share a passage with many others but are not near duplicates of any.

A shingle is *common* if it occurs in more than one connected component. Texts in different components can only share
common shingles, so for a text and any candidate from another component

    similarity <= common shingles / (text's shingles + smallest candidate's shingles - common shingles).

The bound always holds, and needs one count per shingle instead of pairwise comparisons.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.shingles import SimilarityConfig, shingle_sets
from rollbook.llm.tasks import map_chunks
from rollbook.operators.joins import with_group_aggregates
from rollbook.session import materialize


def filter_link_candidates(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the members whose similarity upper bound allows a link to another label in their group.

    ``members`` has ``group``, ``doc_id`` and ``label`` columns. ``texts`` has one or more ``text`` rows per ``doc_id``.
    """
    labelled_texts = texts.join(members.select("doc_id", "label").distinct(), "doc_id")
    n_common = F.col("common")
    size = F.col("size")
    percent = similarity.percent
    bounds = (
        _common_shingles(labelled_texts, similarity.words)
        .filter(100 * n_common >= percent * size)
        .groupBy("doc_id")
        .agg(
            F.max((100 + percent) * n_common - percent * size).alias("slack"),
            F.min(size).alias("size"),
        )
    )
    candidates = materialize(members.join(bounds, "doc_id"))
    aggregates = F.min(size).alias("smallest"), (F.min("label") < F.max("label")).alias(
        "is_mixed"
    )
    mixed_groups = with_group_aggregates(
        candidates, ["group"], *aggregates, sized_like=candidates
    ).filter("is_mixed")
    return mixed_groups.filter(F.col("slack") >= percent * F.col("smallest")).select(
        members.columns
    )


def _common_shingles(labelled_texts: DataFrame, shingle_size: int) -> DataFrame:
    """Return the shingle set ``size`` and ``common`` count of each text that shares shingles with another label."""

    def hash_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles = [
            hashes.view(np.int64)
            for hashes in shingle_sets(batch["text"], shingle_size)
        ]
        return batch.select(["doc_id", "label"]).append_column(
            "shingles", pa.array(shingles, pa.list_(pa.int64()))
        )

    shingled = map_chunks(
        labelled_texts,
        "text",
        hash_shingles,
        "doc_id BIGINT, label BIGINT, shingles ARRAY<BIGINT>",
    )
    shingled = materialize(
        shingled.withColumns(
            {"row": F.monotonically_increasing_id(), "size": F.size("shingles")}
        )
    )
    exploded = shingled.select("row", "label", F.explode("shingles").alias("shingle"))
    label_ranges = exploded.groupBy("shingle").agg(
        F.min("label").alias("first"), F.max("label").alias("last")
    )
    # Both sides are materialized, so adaptive query execution splits the skewed shingle partitions.
    common = exploded.join(
        materialize(label_ranges.filter("first < last").select("shingle")),
        "shingle",
        "left_semi",
    )
    counts = common.groupBy("row").agg(F.count("*").alias("common"))
    return shingled.join(counts, "row").select(
        "doc_id", F.col("size").cast("long"), "common"
    )

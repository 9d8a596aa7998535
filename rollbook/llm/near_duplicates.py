"""Near-duplicate detection using LSH banding of SetSketch registers, verified on full shingle sets.

Candidate pairs are never materialized. Each bucket is identified by its minimum document ID, its anchor, and
texts are compared in bounded-size tiles that return only a spanning forest.

1. Compare each candidate with a subset of those that share its minimum anchor. This connects almost all
   near-duplicates, with work linear in their number regardless of group size.
2. In buckets that still span several components, use an exact bound to prune documents that cannot gain
   another link, such as those that only share common boilerplate.
3. Compare the remaining documents outside the largest component with all other remaining documents. This
   resolves every pair in a bucket, so bucket size needs no cap.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.overlap import filter_link_candidates
from rollbook.llm.setsketch import REGISTER_DTYPE
from rollbook.llm.shingles import (
    LINK_DDL,
    SKETCH_DDL,
    SimilarityConfig,
    link_tile,
    sketch_texts,
)
from rollbook.llm.stars import connected_components, with_component_id
from rollbook.llm.tasks import map_chunks
from rollbook.operators.joins import lookup_join
from rollbook.operators.sizes import get_shuffle_partitions
from rollbook.session import materialize

BLOCK_BYTES = 2 * 1024**2

# A tile's cost is quadratic in its row count. Adding this overhead to each text's size bounds the row count too.
_ROW_BYTES = 10 * 1024


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster documents by ``text``, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per row.

    The component ID is the minimum document ID in the connected component, and that document is kept.
    ASCII letters are lowercased. Texts are never truncated; null or blank texts have no shingles and no links.
    Rows that share an ID form one node, but each gets an output row. Rows with a null ID have no links and
    no component, and are kept. Other columns are dropped, and empty input yields empty output.

    Each task holds about two blocks of ``block_bytes``. The block size does not affect the result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = materialize(
        map_chunks(
            docs, "text", lambda rows: sketch_texts(similarity, rows), SKETCH_DDL
        )
    )
    representatives = materialize(_with_representative(sketches))
    members = materialize(_bucket_members(sketches, representatives, similarity))
    texts = _candidate_texts(docs, members)

    components = connected_components(
        _links(_build_initial_tiles(texts, block_bytes), similarity).union(
            _links_within_ids(representatives)
        )
    )
    unresolved = materialize(
        _find_unresolved_members(
            materialize(with_component_id(members, "doc_id", components, "label"))
        )
    )
    if not unresolved.isEmpty():
        unresolved = materialize(
            filter_link_candidates(
                unresolved, texts.select("doc_id", "text"), similarity
            )
        )
    if not unresolved.isEmpty():
        components = connected_components(
            components.union(
                _links(
                    _build_covering_tiles(unresolved, texts, block_bytes), similarity
                )
            )
        )

    return with_component_id(
        representatives, "representative", components, "component_id"
    ).select(
        "doc_id",
        "n_shingles",
        "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the minimum ID in each near-duplicate group, preserving all columns.

    Rows that share an ID are deduplicated using a hash of all columns as the tiebreaker. Rows with a null ID
    cannot be compared and are all kept.
    """
    id_counts = (
        near_duplicate_groups(docs, similarity)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids = materialize(id_counts.filter("NOT kept OR count > 1").drop("count"))
    keyed_docs = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", F.struct("*").alias("row")
    )
    deduplicated = keyed_docs.join(
        duplicate_ids.hint("shuffle_hash"), "doc_id", "left_anti"
    ).select("row")
    if not (repeated_ids := duplicate_ids.filter("kept")).isEmpty():
        # Spark keeps only each task's first row per ID before shuffling for the window.
        row_number = F.row_number().over(
            Window.partitionBy("doc_id").orderBy(F.xxhash64(F.to_json("row")))
        )
        first_rows = (
            lookup_join(keyed_docs, repeated_ids, ["doc_id"])
            .withColumn("place", row_number)
            .filter("place = 1")
        )
        deduplicated = deduplicated.union(first_rows.select("row"))
    return deduplicated.select("row.*").union(docs.filter("doc_id IS NULL"))


def _is_linkable() -> Column:
    return F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)


def _with_representative(sketches: DataFrame) -> DataFrame:
    """Map documents with identical shingle sets to their minimum ID, so only that representative is compared."""
    shared_digests = _find_shared_keys(
        sketches.filter(_is_linkable()), "set_digest", "first"
    )
    joined = lookup_join(
        sketches.drop("registers"), shared_digests, ["set_digest"], "left"
    )
    representative = F.coalesce(F.when(_is_linkable(), F.col("first")), "doc_id")
    return joined.select(
        "doc_id", "n_bytes", "n_shingles", representative.alias("representative")
    )


def _find_shared_keys(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Return the keys shared by multiple documents, with each key's minimum ``doc_id`` in column ``name``."""
    id_bounds = rows.groupBy(key).agg(
        F.min("doc_id").alias(name), F.max("doc_id").alias("last")
    )
    return materialize(id_bounds.filter(F.col(name) < F.col("last")).drop("last"))


def _links_within_ids(representatives: DataFrame) -> DataFrame:
    """Link the representatives of different texts that share a ``doc_id``."""
    id_bounds = representatives.groupBy("doc_id").agg(
        F.min("representative").alias("first"), F.max("representative").alias("last")
    )
    return lookup_join(
        representatives, materialize(id_bounds.filter("first < last")), ["doc_id"]
    ).select("representative", "first")


def _bucket_members(
    sketches: DataFrame, representatives: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the representatives in the buckets of each ``anchor``, with their ``weight`` and ``repeated`` ID flag."""
    band_bytes = similarity.band_size * REGISTER_DTYPE.itemsize
    band_hashes = (
        F.xxhash64(
            F.lit(band), F.substring("registers", band * band_bytes + 1, band_bytes)
        )
        for band in range(similarity.bands)
    )
    buckets = sketches.filter(_is_linkable()).select(
        "doc_id", F.explode(F.array(*band_hashes)).alias("bucket")
    )
    # Both join sides are plain shuffles of materialized rows, so AQE can split skewed buckets.
    members = buckets.join(
        _find_shared_keys(buckets, "bucket", "anchor").hint("shuffle_hash"), "bucket"
    )
    doc_stats = representatives.groupBy("doc_id").agg(
        F.bool_or(F.col("doc_id") == F.col("representative")).alias("represents"),
        (F.max("n_bytes") + _ROW_BYTES).alias("weight"),
        (F.count("*") > 1).alias("repeated"),
    )
    # The collected set is bounded: a document has at most one anchor per band.
    anchors = members.groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    joined = anchors.join(doc_stats.filter("represents"), "doc_id")
    return joined.select(
        F.explode("anchors").alias("anchor"), "doc_id", "weight", "repeated"
    )


def _candidate_texts(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Return each bucket member's distinct texts, with its minimum anchor as ``group``."""
    candidates = members.groupBy("doc_id", "weight", "repeated").agg(
        F.min("anchor").alias("group")
    )
    texts = materialize(
        docs.join(materialize(candidates).hint("shuffle_hash"), "doc_id")
    )
    return (
        texts.filter("NOT repeated")
        .union(texts.filter("repeated").distinct())
        .drop("repeated")
    )


def _build_initial_tiles(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Hash-partition groups into tiles. Multi-block groups are partitioned twice so blocks overlap and connect."""
    group_sizes = texts.groupBy("group").agg(
        _count_blocks(block_bytes).alias("blocks"), F.count("*").alias("size")
    )
    with_sizes = lookup_join(
        texts, materialize(group_sizes.filter("size > 1")), ["group"]
    )
    replicated = with_sizes.withColumn(
        "deal", F.explode(F.sequence(F.lit(1), F.least("blocks", F.lit(2))))
    )
    block = F.pmod(F.xxhash64("doc_id", "text", "deal"), F.col("blocks"))
    return replicated.select(
        "group",
        (F.col("deal") * F.col("blocks") + block).alias("tile"),
        F.col("doc_id").alias("label"),
        F.lit(True).alias("probe"),
        F.lit(True).alias("target"),
        "text",
    )


def _find_unresolved_members(labelled_members: DataFrame) -> DataFrame:
    """Return members of multi-component buckets, deduplicated per ``group`` (the bucket's largest component)."""
    component_weights = labelled_members.groupBy("anchor", "label").agg(
        F.sum("weight").alias("weight")
    )
    anchor_stats = component_weights.groupBy("anchor").agg(
        F.max(F.struct("weight", "label"))["label"].alias("group"),
        F.count("*").alias("components"),
    )
    unresolved_anchors = materialize(anchor_stats.filter("components > 1"))
    return (
        lookup_join(labelled_members, unresolved_anchors, ["anchor"])
        .select("group", "doc_id", "label")
        .distinct()
    )


def _build_covering_tiles(
    unresolved: DataFrame, texts: DataFrame, block_bytes: int
) -> DataFrame:
    """Put documents outside a group's largest component in its first blocks, and pair each with every later block."""
    is_minor = F.col("label") != F.col("group")
    group_sizes = (
        unresolved.join(texts.select("doc_id", "weight"), "doc_id")
        .groupBy("group")
        .agg(
            _count_blocks(block_bytes, is_minor).alias("stray_blocks"),
            # The last minor-component block needs a later block to pair with, even an empty one.
            F.coalesce(_count_blocks(block_bytes, ~is_minor), F.lit(1)).alias(
                "main_blocks"
            ),
        )
    )
    with_sizes = lookup_join(
        unresolved,
        group_sizes.filter("stray_blocks > 0"),
        ["group"],
        sized_like=unresolved,
    )
    minor_blocks = F.col("stray_blocks")
    main_blocks = F.col("main_blocks")
    row_hash = F.xxhash64("doc_id", "text")
    block = F.when(is_minor, F.pmod(row_hash, minor_blocks)).otherwise(
        minor_blocks + F.pmod(row_hash, main_blocks)
    )
    other_block = F.col("other")
    replicated = (
        with_sizes.join(texts.select("doc_id", "text"), "doc_id")
        .withColumn(
            "other",
            F.explode(
                F.sequence(
                    F.lit(0),
                    F.when(is_minor, minor_blocks + main_blocks).otherwise(minor_blocks)
                    - 1,
                )
            ),
        )
        .filter(other_block != block)
    )
    return replicated.select(
        "group",
        (
            F.least(block, other_block) * (minor_blocks + main_blocks)
            + F.greatest(block, other_block)
        ).alias("tile"),
        "label",
        (block < other_block).alias("probe"),
        # Within-block comparisons run in the tile that pairs the block with the next one.
        (block >= other_block - 1).alias("target"),
        "text",
    )


def _count_blocks(block_bytes: int, condition: Column | bool = True) -> Column:
    """Count the blocks needed for documents matching ``condition``, capping each document's weight at one block."""
    weight = F.when(F.lit(condition), F.least("weight", F.lit(block_bytes)))
    return F.ceil(F.sum(weight) / block_bytes)


def _links(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def find_links(tile: pa.Table) -> pa.Table:
        return link_tile(similarity, tile)

    # Assign a group's tiles to partitions round-robin. Hashing could put several full tiles in the same task.
    num_partitions = get_shuffle_partitions(tiles)
    partition_id = F.pmod(F.hash("group") + F.col("tile"), F.lit(num_partitions)).cast(
        "int"
    )
    partitioned = tiles.withColumn("task", partition_id).repartitionById(
        num_partitions, F.col("task")
    )
    return partitioned.groupBy("task", "group", "tile").applyInArrow(
        find_links, LINK_DDL
    )

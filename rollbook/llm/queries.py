"""Ready-to-run jobs over a directory with the ``documents``, ``embeddings``, ``pages`` and ``labels`` tables.

Each job takes ``(spark, data_dir)``, applies one operator to a full table and returns a report DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm import language_model, quality, toxicity, warc
from rollbook.llm.main_text import with_main_text
from rollbook.llm.mixing import compute_mixing_decisions
from rollbook.llm.near_duplicates import near_duplicate_groups
from rollbook.llm.packing import pack
from rollbook.llm.personal_data import STRICT_KINDS, with_personal_data
from rollbook.llm.tokenizing import tokenize
from rollbook.llm.top_k import quantize, top_inner_products
from rollbook.llm.vocabularies import PIECE_BPE, WORD_BPE, get_tokenizer_path
from rollbook.plans import RUN_TIME
from rollbook.session import materialize, scratch_path

CONTEXT_WINDOW = 4096
END_OF_DOCUMENT_ID = 2


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table_name}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by five-word shingles (Jaccard >= 0.75) and flag the one to keep in each cluster."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample half of the tokens, weighting sources, languages and topics by the square root of their size."""
    return compute_mixing_decisions(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, quantized in steps of 1/64."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 64).alias("vector")
    )
    return top_inner_products(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the strictly defined kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return with_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in STRICT_KINDS
        ),
        F.sha2(format_spans(filter_spans(*STRICT_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def lattice_likelihood(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score all documents with a subword model and word counts fitted on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(7).eqNullSafe(2)
    model = language_model.fit(
        docs.filter(~is_held_out), get_tokenizer_path(PIECE_BPE, tokenizer_dir)
    )
    return language_model.score(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the results of all quality rules, then apply the minimal and standard policies."""
    rule_results = materialize(
        quality.evaluate_rules(read_table(spark, data_dir, "documents"))
    )
    return quality.with_verdict(rule_results).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.MINIMAL.accepts(F.col("failure_bits"))).alias("base_failed"),
        "kept",
        "failure_bits",
        "policy",
        "reasons",
    )


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the additional documents and words each policy would accept with each of its rules disabled."""
    return quality.compute_ablations(
        quality.evaluate_rules(read_table(spark, data_dir, "documents"))
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return the packing manifest."""
    return build_packing_manifest(
        pack_documents(read_table(spark, data_dir, "documents"), tokenizer_dir)
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read back the record metadata."""
    output_dir = output_root or scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), output_dir, RUN_TIME)
    return warc.resolve_revisits(warc.read_archives(spark, output_dir)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "n_segments",
        "problem",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity, holding out the labels of one of five folds from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(5).eqNullSafe(0)
    model = toxicity.fit(
        toxicity.sample_labelled_texts(
            docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
        )
    )
    return toxicity.with_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, notices and comments."""
    extracted = with_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents and pack the pieces into sequences, retaining their ``token_ids``."""
    return pack(
        tokenize(
            docs,
            get_tokenizer_path(WORD_BPE, tokenizer_dir),
            END_OF_DOCUMENT_ID,
            CONTEXT_WINDOW,
        ),
        CONTEXT_WINDOW,
    )


def build_packing_manifest(packed: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each packed piece's position, a checksum of its token ids, and any ``extra_cols``."""
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return packed.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "step",
        *extra_cols,
    )


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds

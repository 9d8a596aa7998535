"""Test the output of each corpus pipeline stage. The email addresses are synthetic."""

from __future__ import annotations

import zlib
from random import Random

from pyspark.sql import functions as F

import corpus_pipeline
from rollbook.session import materialize
from tests.llm.corpora import documents, generate_text
from tests.llm.test_packing import encode_texts, reassemble_texts
from tests.support import collect_sorted


def test_each_stage_consumes_previous_stage_output(spark):
    rng = Random(1)
    clean_rows = [
        (doc_id, generate_text(rng, 200), "en", "hot" if doc_id < 160 else "rare")
        for doc_id in range(200)
    ]
    pii_row = (200, f"{generate_text(rng, 200)} ana@school.example", None, None)
    duplicate_rows = [clean_rows[0], (201, f"{clean_rows[1][1]} more", "en", "rare")]
    docs = documents(
        spark,
        [
            *clean_rows,
            pii_row,
            *duplicate_rows,
            (202, None),
            (203, ""),
            (204, "buy now " * 90),
        ],
    )

    results = [docs]
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        results.append(materialize(stage(spark, results[-1], "unused")))
    _, accepted_df, deduplicated_df, redacted_df, mixed_df, packed_df = results

    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    assert accepted_df.count() == 203
    assert collect_sorted(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id in range(201)
    ]
    texts = [
        row[1].replace("ana@school.example", "[EMAIL]")
        for row in [*clean_rows, pii_row]
    ]
    assert collect_sorted(redacted_df, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in enumerate(texts)
    ]
    assert (
        80 < mixed_df.count() < 120 and mixed_df.filter("source = 'rare'").count() > 25
    )
    assert reassemble_texts(packed_df) == encode_texts(
        [text for _, text in collect_sorted(mixed_df, "doc_id", "text")]
    )
    assert all(
        zlib.crc32(ids) == checksum
        for ids, checksum in collect_sorted(packed_df, "token_ids", "ids_crc32")
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_redaction_and_packing_tolerate_invalid_utf8(spark):
    # Deliberately corrupt the text with an invalid UTF-8 byte.
    corrupted_text = F.concat("text", F.unhex(F.lit("FF")).cast("string"))
    docs = documents(spark, [(1, "a@b.example ")]).withColumn("text", corrupted_text)
    assert collect_sorted(
        corpus_pipeline.redact_personal_data(spark, docs, "unused"), "text"
    ) == [("[EMAIL] \ufffd",)]
    assert reassemble_texts(
        corpus_pipeline.pack_sequences(spark, docs, "unused")
    ) == encode_texts(["a@b.example \ufffd"])

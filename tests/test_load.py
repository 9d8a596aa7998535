"""Tests for loading exports into the Silver layer. All personal data in these sheets is synthetic."""

from __future__ import annotations

import json
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rollbook.bronze.drift import compare_headers
from rollbook.plans import cleaning, ingestion, ingestion_sql, streams
from rollbook.silver import recovery
from rollbook.silver.load import LoadJob, load_exports
from rollbook.silver.registrations import build_registrations_loader
from rollbook.silver.routing import LOADERS
from rollbook.silver.scores import SCORES_LOADER
from rollbook.sources import tables
from rollbook.sources.dataset import MANIFEST_DDL, REJECTS_DDL, Dataset
from rollbook.sources.uploads import to_exports, decode_uploads, deduplicate_uploads
from rollbook.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    data_dir,
    make_exports,
    make_df,
    sha256,
    collect_sorted,
    utc,
)

RUN_TIMESTAMP = utc("2026-07-01")
SCORE_HEADER = [
    "Email",
    "Cohort",
    "Quiz score",
    "Quiz percentage",
    "KA Score",
    "Learning Minutes",
]

SHEETS = {
    "forms/SE Basics.csv": [
        ["Id", " Start time", "Email", "Email2", "Full Name", "Email2"],
        ["1", "6/30/2025 19:24", "anonymous", " Ana@School.example", "Ana First"],
        ["", "7/1/2025", "anonymous", "ana@school.example", "Ana Second"],
        ["3", "5/31/2025", "bo@school.example", " ", "Bo Late", 'say "hi"', "surplus"],
    ],
    "forms/no email.csv": [["Name"], ["a"], ["b"]],
    "scores/marks.csv": [
        SCORE_HEADER,
        ["ana@school.example", "Engineering Basics", "8", "80%", "120", "150.5"],
        ["ana@school.example", "Engineering Basics", "8.0", "81%", "120", "150.50"],
        ["", "", "", "", "", ""],
        [],
    ],
    "scores/header only.csv": [SCORE_HEADER],
    "scores/other layout.csv": [["Name", "Result"], ["a", "1"]],
    "scores/unreadable.csv": None,
    "scores/learner_activity.csv": [
        ["student", "Attempted", "Mastered"],
        ["Ana", "2,561", "x"],
    ],
    "feedback/mentors.CSV": [
        ["Email", "Rating", "Liked", "Wish"],
        [None, "Good", " a ", "b"],
    ],
    "archive/ignored.csv": [["Email"], ["ana@school.example"]],
}

EXPECTED_OUTCOMES = [
    ("feedback/mentors.CSV", "feedback", "SUCCESS", 1, 0, None),
    ("forms/SE Basics.csv", "registrations", "PARTIAL", 2, 1, None),
    ("forms/no email.csv", "registrations", "FAILED", 0, 2, "missing_email_column"),
    ("scores/header only.csv", "scores", "SUCCESS", 0, 0, None),
    ("scores/learner_activity.csv", "ka_activity", "SUCCESS", 1, 0, None),
    (
        "scores/learner_activity.csv",
        "scores",
        "SKIPPED",
        0,
        0,
        SCORES_LOADER.hand_over_message,
    ),
    ("scores/marks.csv", "scores", "PARTIAL", 1, 3, None),
    ("scores/other layout.csv", "scores", "SKIPPED", 0, 0, "unsupported_scores_schema"),
    ("scores/unreadable.csv", "scores", "FAILED", 0, 0, "parse_error"),
]
OUTCOME_COLUMNS = (
    "source_file",
    "loader",
    "status",
    "row_count",
    "error_count",
    "message",
)


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("loaded") / "tables"))
    load_exports(make_exports(spark, SHEETS), warehouse, RUN_TIMESTAMP)
    return warehouse


def test_every_routed_file_is_logged(loaded):
    assert (
        collect_sorted(loaded.read(tables.RUN_LOG), *OUTCOME_COLUMNS)
        == EXPECTED_OUTCOMES
    )


def test_registrations_are_pseudonymized_and_use_cohort_of_earliest_submission(loaded):
    registrations_df = loaded.read(tables.REGISTRATIONS)
    assert (
        collect_sorted(
            registrations_df,
            "registration_id",
            "learner_id",
            "ingestion_time",
            "schema_version",
        )
        == [("SE_Basics_2025-05_1", sha256("ana@school.example"), RUN_TIMESTAMP, "v1")]
        * 2
    )
    assert "ana" not in str(collect_sorted(registrations_df)).lower()


def test_identity_map_uses_name_from_first_row_per_learner(loaded):
    identities = collect_sorted(
        loaded.read(tables.IDENTITY_MAP), "email_canonical", "full_name_raw"
    )
    assert identities == [("ana@school.example", "Ana First")]


def test_score_row_hash_excludes_percentage(loaded):
    expected = sha256(
        "ana@school.example|Engineering Basics|Engineering|8.0|120.0|150.5"
    )
    assert collect_sorted(loaded.read(tables.SCORES), "quiz_pct", "row_hash") == [
        (80.0, expected)
    ]


def test_activity_counters_ignore_thousands_separators_and_default_to_zero(loaded):
    assert collect_sorted(
        loaded.read(tables.ACTIVITY), "attempted", "mastered", "familiar"
    ) == [(2561, 0, 0)]


def test_feedback_answers_are_concatenated(loaded):
    columns = ("learner_identifier", "feedback_type", "rating", "feedback_text")
    assert collect_sorted(loaded.read(tables.FEEDBACK), *columns) == [
        ("anonymous", "mentor", "Good", "a\nb")
    ]


def test_rejects_preserve_reason_and_raw_row(loaded):
    assert collect_sorted(
        loaded.read(tables.REJECTS["scores"]), "row_idx", "reject_reason"
    ) == [
        (-1, "parse_error"),
        (1, "duplicate"),
        (2, "incomplete"),
        (3, "incomplete"),
    ]
    [(raw_row,)] = collect_sorted(
        loaded.read(tables.REJECTS["registrations"]), "raw_row"
    )
    columns = ["Id", "Start time", "Email", "Email2", "Full Name", "Email2.1"]
    assert list(json.loads(raw_row).items()) == list(
        zip(columns, SHEETS["forms/SE Basics.csv"][3])
    )


def test_dry_run_matches_real_load_without_writing(spark, warehouse, loaded, tmp_path):
    preview = load_exports(
        make_exports(spark, SHEETS), warehouse, RUN_TIMESTAMP, dry_run=True
    )
    assert collect_sorted(preview.files, *OUTCOME_COLUMNS) == EXPECTED_OUTCOMES
    for loader, df in preview.rows.items():
        assert collect_sorted(df) == collect_sorted(loaded.read(loader.table))
    assert not list(tmp_path.iterdir())


def test_job_dry_run_uses_history_without_copying_it(
    spark, warehouse, awkward_dir, tmp_path
):
    preview_df = ingestion.ingest_activity(
        spark, awkward_dir, warehouse.root, dry_run=True
    )
    assert_matches_sql(preview_df, ingestion_sql.INGEST_ACTIVITY, awkward_dir)
    assert not list(tmp_path.iterdir())


def test_registrations_loader_supports_custom_prefix_and_timezone(spark, warehouse):
    exports = make_exports(
        spark,
        {"east/a.csv": [["Email", "Start time"], ["a@b.example", "7/1/2025 2:00"]]},
    )
    loader = build_registrations_loader("Africa/Nairobi", prefix="east/")
    registrations_df = load_exports(
        exports, warehouse, RUN_TIMESTAMP, loaders=[loader], dry_run=True
    ).rows[loader]
    assert collect_sorted(registrations_df, "start_time", "cohort_name") == [
        (utc("2025-06-30 23:00"), "2025-06")
    ]


def test_interrupted_loads_resume_without_losing_or_duplicating_rows(
    spark, warehouse, loaded
):
    exports = make_exports(spark, SHEETS)
    LoadJob(
        exports.with_files(exports.files.limit(3)), warehouse, RUN_TIMESTAMP
    ).store_silver()
    interrupted_job = LoadJob(exports, warehouse, RUN_TIMESTAMP)
    interrupted_job.store_silver()
    interrupted_job.store_rejects()
    interrupted_job.store_identities()
    for _ in range(2):
        load_exports(exports, warehouse, RUN_TIMESTAMP)

    for table in (*tables.SILVER_TABLES, *tables.REJECTS.values(), tables.IDENTITY_MAP):
        assert collect_sorted(warehouse.read(table)) == collect_sorted(
            loaded.read(table)
        ), table.name
    run_log_df = warehouse.read(tables.RUN_LOG).filter(
        "status IN ('SUCCESS', 'PARTIAL')"
    )
    assert collect_sorted(run_log_df, *OUTCOME_COLUMNS) == [
        row for row in EXPECTED_OUTCOMES if row[-1] is None
    ]


def test_recovered_registration_is_loaded_once_with_source_file_cohort(
    warehouse, loaded
):
    history_tables = (tables.REGISTRATIONS, tables.IDENTITY_MAP)
    warehouse.take_over({table: loaded.read(table) for table in history_tables})
    recovery.store_retried(
        recovery.retry_rejects(loaded.read(tables.REJECTS["registrations"])), warehouse
    )

    inserted_df = recovery.load_recovered(warehouse, RUN_TIMESTAMP)
    assert collect_sorted(
        inserted_df, "registration_id", "learner_id", "start_time"
    ) == [("SE_Basics_2025-05_3", sha256("bo@school.example"), utc("2025-05-31"))]
    assert recovery.load_recovered(warehouse, RUN_TIMESTAMP).isEmpty()
    assert collect_sorted(warehouse.read(tables.IDENTITY_MAP), "full_name_raw") == [
        ("Ana First",),
        ("Bo Late",),
    ]


@pytest.mark.parametrize("positions", [(4, 7), (None, None)])
def test_recovered_rows_without_form_id_get_unique_ids(spark, warehouse, positions):
    raw_rows = ('{"Email":"a@school.example"}', '{"Id":" ","Email":"b@school.example"}')
    rows = [
        ("forms/Law Basics.csv", RUN_TIMESTAMP, "invalid_email", *row)
        for row in zip(raw_rows, positions)
    ]
    recovery.store_retried(
        recovery.retry_rejects(
            make_df(spark, tables.REJECTS["registrations"].ddl, rows)
        ),
        warehouse,
    )
    inserted_rows = collect_sorted(
        recovery.load_recovered(warehouse, RUN_TIMESTAMP), "registration_id"
    )
    first, second = (
        registration_id.removeprefix("Law_Basics_Unknown_")
        for (registration_id,) in inserted_rows
    )
    assert (
        (first, second) == ("4", "7")
        if positions[0]
        else first != second and len(first) == len(second) == 16
    )


def test_retry_rejects_preserves_raw_id_and_requires_single_json_object(spark):
    expected = {
        '{"ID":12.0,"Email":"a@b"}': ("12.0", "recovered"),
        '{"a\\"1": "-2\\\\", "b": [3], "Id": -1e2, "Email": 5}': (
            "-1e2",
            "still_invalid",
        ),
        '{"Email":"a@b"},{}]': (None, "unreadable"),
        '{"Email":"a@b"},{}': (None, "unreadable"),
    }
    rejects_df = make_df(
        spark,
        REJECTS_DDL,
        [
            (raw, "registrations", RUN_TIMESTAMP, "invalid_email", raw)
            for raw in expected
        ],
    )
    retried_rows = collect_sorted(
        recovery.retry_rejects(rejects_df), "raw_row", "form_id", "outcome"
    )
    assert {
        raw: (form_id, outcome) for raw, form_id, outcome in retried_rows
    } == expected


def test_duplicate_column_names_get_non_colliding_suffixes(spark, warehouse):
    exports = make_exports(
        spark,
        {"forms/a.csv": [["a", "a", "a.1", "Email", "a", "a.1"], ["1", "2", "3"]]},
    )
    loader = build_registrations_loader()
    [(raw_row,)] = collect_sorted(
        LoadJob(exports, warehouse, RUN_TIMESTAMP, [loader]).store_rejects()[loader],
        "raw_row",
    )
    assert (
        raw_row == '{"a":"1","a.2":"2","a.1":"3","Email":null,"a.3":null,"a.1.1":null}'
    )


def test_compare_headers_supports_large_manifests(spark):
    layouts = [(f"{i:05}", f"forms/{i % 5000}", [f"c{i}", "x"]) for i in range(10_001)]
    files_df = make_exports(
        spark,
        {
            "forms/0.csv": [["c10000", "x"]],
            "forms/123.csv": [["y", "c12"]],
            "f": [["x"]],
        },
    ).files
    assert collect_sorted(
        compare_headers(files_df, make_df(spark, MANIFEST_DDL, layouts))
    ) == [
        ("forms/0.csv", "10000", [], [], "ok"),
        ("forms/123.csv", "00012", ["x"], ["y"], "schema_mismatch"),
    ]


def test_all_recoverable_sample_rejects_are_loaded_into_silver(spark):
    dataset_dir = data_dir("sf0.01")
    columns = ("source_file", "learner_id")
    recovered_df = cleaning.replay_rejects(spark, dataset_dir).dropna(
        subset=list(columns)
    )
    inserted_rows = collect_sorted(
        cleaning.load_recovered_registrations(spark, dataset_dir), *columns
    )
    assert inserted_rows and inserted_rows == collect_sorted(recovered_df, *columns)


@pytest.fixture(scope="module")
def decoded_dir(spark, tmp_path_factory) -> str:
    """Decode the sample uploads into Bronze file and row tables so the reference SQL can validate a load."""
    output_dir = tmp_path_factory.mktemp("decoded")
    sample_dir = data_dir("sf0.01")
    exports = to_exports(
        decode_uploads(deduplicate_uploads(Dataset(spark, sample_dir).uploads))
    )
    exports.files.write.parquet(str(output_dir / "bronze_files.parquet"))
    exports.rows.write.parquet(str(output_dir / "bronze_rows.parquet"))
    for name in ("run_log.parquet", "secure_id_map.parquet"):
        shutil.copyfile(Path(sample_dir) / name, output_dir / name)
    return str(output_dir)


UPLOAD_OUTCOMES_SQL = f"""
SELECT source_file, loader, status, row_count, error_count,
    CASE WHEN message = 'parse_error' THEN read_error ELSE message END AS message
FROM ({ingestion_sql.LOG_FILE_RUNS}) JOIN bronze_files USING (source_file)
"""


def test_upload_ingestion_matches_load_of_decoded_exports(spark, tmp_path, decoded_dir):
    warehouse = Warehouse(spark, str(tmp_path / "tables"))
    run_log_df = ingestion.ingest_uploads(spark, data_dir("sf0.01"), warehouse.root)

    assert_matches_sql(run_log_df, UPLOAD_OUTCOMES_SQL, decoded_dir)
    assert_matches_sql(
        warehouse.read(tables.IDENTITY_MAP),
        ingestion_sql.UPSERT_IDENTITY_MAP,
        decoded_dir,
    )
    for loader, query_suffix in zip(
        LOADERS, ("REGISTRATIONS", "SCORES", "ACTIVITY", "FEEDBACK")
    ):
        silver_df = warehouse.read(loader.table).drop(
            "ingestion_time", "schema_version"
        )
        expected_sql = getattr(ingestion_sql, f"INGEST_{query_suffix}")
        assert_matches_sql(
            silver_df,
            f"SELECT {', '.join(silver_df.columns)} FROM ({expected_sql})",
            decoded_dir,
        )


def test_streaming_ingestion_matches_batch_load(spark, decoded_dir):
    expected_sql = f"""
    SELECT source_file, loader, status, row_count AS silver_rows,
        CASE WHEN message = 'parse_error' THEN 1 WHEN message IS NULL THEN error_count ELSE 0 END
            AS reject_rows,
        1::BIGINT AS log_rows
    FROM ({UPLOAD_OUTCOMES_SQL})"""
    assert_matches_sql(
        streams.stream_ingest(spark, data_dir("sf0.01")), expected_sql, decoded_dir
    )


def test_header_mismatches_are_recorded_as_rejects_once(spark, warehouse, awkward_dir):
    ingestion.schema_drift(spark, awkward_dir, warehouse.root)
    drift_df = ingestion.schema_drift(spark, awkward_dir, warehouse.root)
    rejects_df = warehouse.read(tables.rejects_table("schema"))
    mismatches_df = drift_df.filter(F.col("verdict") != "ok")
    assert collect_sorted(rejects_df, "source_file", "reject_reason") == collect_sorted(
        mismatches_df, "source_file", "verdict"
    )

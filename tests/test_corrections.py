"""Tests for re-sent files, ID migration, aliases, attributes and per-question sentiment. All data is synthetic."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from rollbook.gold import attributes, facts, migration
from rollbook.models.sentiment import Scorer
from rollbook.plans import ingestion, models, star
from rollbook.sources.tables import (
    ACTIVITY,
    BRIDGE,
    DIM_LEARNER,
    IDENTITY_MAP,
    REGISTRATIONS,
    RUN_LOG,
    SCORES,
)
from rollbook.sources.warehouse import Warehouse
from tests.support import (
    data_dir,
    sort_rows,
    sha256,
    collect_sorted,
    utc,
    write_dataset,
)

EARLY, LATE = utc("2025-01-01"), utc("2025-02-01")
ANA, BO, CY = (sha256(f"{name}@x.example") for name in ("ana", "bo", "cy"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Return a warehouse with the same default secure root that the jobs use."""
    return Warehouse(spark, str(tmp_path / "tables"))


def registration(learner_id: str, **given) -> dict:
    defaults = {
        "registration_id": "1",
        "program_selection": "Other",
        "cohort_name": "2025-05",
    }
    return {
        **defaults,
        "learner_id": learner_id,
        "source_file": "forms/a.csv",
        "ingestion_time": EARLY,
        **given,
    }


def test_resent_file_replaces_its_rows_only_if_load_succeeds(
    spark, warehouse, tmp_path
):
    sheets = {
        "forms/a.csv": [["Email"], ["bo@x.example"], ["cy@x.example"], [" "]],
        "forms/broken.csv": None,
        "forms/emptied.csv": [["Email"]],
        "forms/loaded since.csv": [["Email"], ["new@x.example"]],
        "forms/pending.csv": [["Email"], ["new@x.example"]],
    }
    loaded_at = {
        path: utc("2026-06-02") if "since" in path else EARLY
        for path in list(sheets)[:-1]
    }
    history = {
        REGISTRATIONS: [
            registration(BO),
            registration(BO),
            *(registration(ANA, source_file=path) for path in loaded_at),
        ],
        RUN_LOG: [
            ("run", path, "PARTIAL", 1, 1, None, timestamp)
            for path, timestamp in loaded_at.items()
        ],
        IDENTITY_MAP: [(ANA, "ana@x.example", "", EARLY, EARLY)],
    }
    rejects = [
        (path, "registrations", EARLY, "invalid_email", "{}") for path in loaded_at
    ] * 2
    dataset_dir = write_dataset(tmp_path, history, sheets, rejects)

    failed_outcome = ("forms/broken.csv", "registrations", "FAILED", 1, 1, 2, 2, 0, 0)
    assert collect_sorted(
        ingestion.replace_resent_files(spark, dataset_dir, warehouse.root)
    ) == [
        ("forms/a.csv", "registrations", "PARTIAL", 3, 2, 2, 1, 1, 1),
        failed_outcome,
        ("forms/emptied.csv", "registrations", "SUCCESS", 1, 0, 2, 0, 0, 1),
    ]
    assert collect_sorted(
        ingestion.replace_resent_files(spark, dataset_dir, warehouse.root)
    ) == [failed_outcome]
    assert collect_sorted(
        warehouse.read(REGISTRATIONS), "source_file", "learner_id"
    ) == sort_rows(
        [
            ("forms/a.csv", BO),
            ("forms/a.csv", CY),
            ("forms/broken.csv", ANA),
            ("forms/loaded since.csv", ANA),
        ]
    )
    assert collect_sorted(warehouse.read(IDENTITY_MAP), "learner_id") == sort_rows(
        zip((ANA, BO, CY))
    )


def test_migration_remaps_each_id_once_after_failure_and_is_idempotent(
    spark, warehouse, tmp_path, monkeypatch
):
    identities = [
        ("typo", " Ana@x.example", "Ana Late", LATE, LATE, None),
        (BO, "ana@x.example", "Ana Early", EARLY, EARLY, "old.csv"),
        (ANA, "cy@x.example", "Cy", EARLY, EARLY, "cy.csv"),
    ]
    history = {
        IDENTITY_MAP: identities,
        REGISTRATIONS: map(registration, ("typo", BO, "unmapped")),
    }
    dataset_dir = write_dataset(tmp_path, history)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(migration, "merged_identities", lambda _: 1 / 0)
        star.migrate_learner_ids(spark, dataset_dir, warehouse.root)

    merged = (ANA, 2, EARLY, LATE, None, date(2025, 1, 1), 2)
    expected = sort_rows(
        [
            ("typo", *merged),
            (BO, *merged),
            (ANA, CY, 1, EARLY, EARLY, "cy.csv", None, 0),
        ]
    )
    assert (
        collect_sorted(star.migrate_learner_ids(spark, dataset_dir, warehouse.root))
        == expected
    )
    for table in (DIM_LEARNER, BRIDGE):
        assert collect_sorted(warehouse.read(table), "learner_id") == [
            (ANA,),
            ("unmapped",),
        ]
    assert collect_sorted(warehouse.read(IDENTITY_MAP), "full_name_raw") == [
        ("Ana Late",),
        ("Cy",),
    ]

    files_before = set(tmp_path.rglob("*"))
    assert (
        collect_sorted(star.migrate_learner_ids(spark, dataset_dir, warehouse.root))
        == expected
    )
    assert set(tmp_path.rglob("*")) == files_before


def test_aliases_resolve_unknown_identifiers_but_not_ambiguous_ones(
    spark, warehouse, tmp_path
):
    identities = [
        (ANA, "ana@x.example", "Twin", EARLY, EARLY),
        (BO, "bo@x.example", "Twin", EARLY, EARLY),
    ]
    logins = [["ana@x.example", "ana7"], ["second@x.example", "ana7"]]
    logins += [["bo@x.example", "bo9"], ["bo@x.example", "twin"]]
    source_file = "scores/2025-05/a.csv"
    scores = [
        ("ana@x.example", "", "Law", 1.0, None, None, None, source_file, EARLY),
        (" ANA7 ", "", "Law", 2.0, None, None, None, source_file, LATE),
        ("second@x.example", "", "SE", 3.0, None, None, None, source_file, EARLY),
        ("twin", "", "SE", 4.0, None, None, None, source_file, EARLY),
    ]
    metadata = {
        "provider_id": "any",
        "source_file": source_file,
        "ingestion_time": EARLY,
    }
    minutes = {"ana@x.example": 10, "ana7": 5, "bo9": 7}
    activity = [
        {
            **metadata,
            "learner_identifier": login,
            "total_learning_minutes": minutes[login],
        }
        for login in minutes
    ]
    history = {IDENTITY_MAP: identities, SCORES: scores, ACTIVITY: activity}
    dataset_dir = write_dataset(
        tmp_path, history, {source_file: [["Email", "User name"], *logins]}
    )

    columns = (
        "learner_id",
        "field_id",
        "quiz_score",
        "score_added",
        "activity_minutes",
        "activity_minutes_before",
    )
    assert collect_sorted(
        star.aliases_to_facts(spark, dataset_dir, warehouse.root), *columns
    ) == sort_rows(
        [
            (ANA, 4, 2.0, False, 15, 10),
            (ANA, 2, 3.0, True, 15, 10),
            (BO, None, None, False, 7, None),
        ]
    )
    assert not warehouse.exists(facts.FACT_SCORES)


def test_attributes_use_latest_answer_and_most_common_spelling(
    spark, warehouse, tmp_path
):
    answers = [
        *[registration("a", citizenship="nor-land", grade="Grade 10")] * 5,
        registration("b", citizenship=" Norland", grade="9", start_time=LATE),
        registration("b", citizenship="?!", grade=" ", start_time=utc("2025-03-01")),
        registration("b", citizenship="Sudland", grade="12"),
        registration("c", citizenship="Norland"),
        registration("c", citizenship="Estland", grade="100"),
        registration("d"),
    ]
    dataset_dir = write_dataset(tmp_path, {REGISTRATIONS: answers})
    assert collect_sorted(
        star.standardize_learner_attributes(
            spark, dataset_dir, warehouse.root, min_learners=3
        )
    ) == [
        ("a", "Norland", 1, "10"),
        ("b", "Norland", 2, "9"),
        ("c", "Other", 2, "other"),
        ("d", None, 0, None),
    ]
    spellings = collect_sorted(
        warehouse.read(attributes.CITIZENSHIP_SPELLINGS), "term", "spelling", "learners"
    )
    assert spellings == [("Norland", "Norland", 2), ("Norland", "nor-land", 1)]


def test_only_unlabeled_answers_are_scored(spark, tmp_path):
    header = [
        "Rating",
        "What did you like most?",
        "What do you wish?",
        "Attribute",
        "Value",
    ]
    sheets = {
        "feedback/cleaned.csv": [
            header,
            ["", "pace", "more", "Wish Sentiment", "unsure"],
            ["Good", "pace", "more", "Liked most Sentiment", "NEGATIVE"],
        ],
        "feedback/plain.csv": [
            header[:3],
            [" Poor ", " it_x0092_s ", " "],
            ["", "N/A", "more"],
        ],
    }
    scorer = Scorer.from_function("by_word", lambda text: (text == "more").cast("int"))
    assert collect_sorted(
        models.question_sentiment(
            spark, write_dataset(tmp_path, {}, sheets), scorer=scorer
        )
    ) == [
        (
            "feedback/cleaned.csv",
            0,
            "text_like_most",
            "pace",
            None,
            True,
            "Negative",
            None,
            None,
        ),
        (
            "feedback/cleaned.csv",
            0,
            "text_wish",
            "more",
            None,
            False,
            "Positive",
            1.0,
            "by_word",
        ),
        (
            "feedback/plain.csv",
            0,
            "text_like_most",
            "it’s",
            "Poor",
            False,
            "Neutral",
            0.0,
            "by_word",
        ),
        (
            "feedback/plain.csv",
            1,
            "text_wish",
            "more",
            None,
            False,
            "Positive",
            1.0,
            "by_word",
        ),
    ]


def test_higher_rated_sample_answers_have_higher_mean_sentiment(spark):
    scored_df = models.question_sentiment(spark, data_dir("sf0.1")).filter(
        ~F.col("supplied")
    )
    mean_by_rating = dict(
        collect_sorted(scored_df.groupBy("rating").avg("sentiment_score"))
    )
    assert mean_by_rating["Excellent"] > mean_by_rating["Poor"]
    assert (
        scored_df.groupBy("answer")
        .agg(F.count_distinct("sentiment_score").alias("n"))
        .filter("n <> 1")
        .isEmpty()
    )

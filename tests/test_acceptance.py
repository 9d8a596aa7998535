"""Test ingestion from the landing folder to the tables, with one synthetic file per upload type."""

from __future__ import annotations

from rollbook.silver.load import load_uploads
from rollbook.sources import tables
from rollbook.sources.landing import read_landing_folder
from tests.support import collect_sorted, utc
from tests.test_uploads import workbook

FORM = "Id,Start time,Email1,Full Name\n1,5/2/2025 9:00,{0}@x.example,{0}\n"
SESSION_SHEET = [
    ["ID", "Email", "Rating", "Comment"],
    ["1", "anonymous", "Good", "Clear"],
]

FILES = {
    "forms/Enginerring Basics.csv": FORM.format("ana") + "2,5/3/2025 9:00,,Nobody\n",
    "forms/SE Basics.csv": FORM.format("ana"),
    "forms/_Medicine Basics.csv": FORM.format("bo"),
    "forms/empty.csv": "",
    "scores/spring.csv": "Email Address,Cohort,Quiz score,Khan Acadmy score\nana@x.example,Both,6,90\n",
    "scores/autumn.csv": 'User-name,Quiz score,Quiz percentage,KA Score\nbo9,5,71%,"1,200.5"\n,,,\n',
    "scores/learner_activity.csv": "student,total learning minutes\nana,95\n",
    "scores/All_assignments.csv": "Assignment,Due\nFractions,5/9/2025\n",
    "feedback/Session Feedback.xlsx": workbook(
        "".join(
            f"<row>{''.join(f'<c t="str"><v>{cell}</v></c>' for cell in line)}</row>"
            for line in SESSION_SHEET
        )
    ),
    "feedback/Anonymous_rating.csv": "Rating,Liked,Sentiment\nExcellent,The pace,Positive\n",
    "feedback/FeedbackFromTheMentors.csv": "Liked,Attribute,Value\nThe group,Overall Sentiment,Neutral\n",
}


def test_each_export_type_is_routed_to_its_table_and_logged(spark, warehouse, tmp_path):
    for name, content in FILES.items():
        (tmp_path / "landing" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "landing" / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    load_uploads(
        read_landing_folder(spark, str(tmp_path / "landing")),
        warehouse,
        utc("2026-07-01"),
    )

    def read_rows(table: tables.Table, *columns: str) -> list[tuple]:
        return collect_sorted(warehouse.read(table), *columns)

    assert read_rows(
        tables.RUN_LOG, "source_file", "loader", "status", "row_count", "error_count"
    ) == [
        ("feedback/Anonymous_rating.csv", "feedback", "SUCCESS", 1, 0),
        ("feedback/FeedbackFromTheMentors.csv", "feedback", "SUCCESS", 1, 0),
        ("feedback/Session Feedback.xlsx", "feedback", "SUCCESS", 1, 0),
        ("forms/Enginerring Basics.csv", "registrations", "PARTIAL", 1, 1),
        ("forms/SE Basics.csv", "registrations", "SUCCESS", 1, 0),
        ("forms/_Medicine Basics.csv", "registrations", "SUCCESS", 1, 0),
        ("forms/empty.csv", "registrations", "FAILED", 0, 0),
        ("scores/All_assignments.csv", "ka_activity", "SKIPPED", 0, 0),
        ("scores/All_assignments.csv", "scores", "SKIPPED", 0, 0),
        ("scores/autumn.csv", "scores", "PARTIAL", 1, 1),
        ("scores/learner_activity.csv", "ka_activity", "SUCCESS", 1, 0),
        ("scores/learner_activity.csv", "scores", "SKIPPED", 0, 0),
        ("scores/spring.csv", "scores", "SUCCESS", 1, 0),
    ]
    expected_programs = [("Engineering_Basics",), ("Medicine_Basics",), ("SE_Basics",)]
    assert read_rows(tables.REGISTRATIONS, "program_selection") == expected_programs
    assert read_rows(tables.IDENTITY_MAP, "email_canonical") == [
        ("ana@x.example",),
        ("bo@x.example",),
    ]
    assert read_rows(tables.SCORES, "learner_identifier", "ka_score") == [
        ("ana@x.example", 90.0),
        ("bo9", 1200.5),
    ]
    assert read_rows(tables.REJECTS["scores"], "reject_reason") == [("incomplete",)]
    assert read_rows(tables.REJECTS["registrations"], "reject_reason") == [
        ("invalid_email",),
        ("parse_error",),
    ]
    assert read_rows(
        tables.ACTIVITY, "learner_identifier", "total_learning_minutes"
    ) == [("ana", 95)]
    assert read_rows(tables.FEEDBACK, "feedback_type", "rating", "sentiment_label") == [
        ("expert", "Good", None),
        ("mentor", None, None),
        ("trainee", "Excellent", "Positive"),
    ]

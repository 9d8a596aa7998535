"""Test the daily CLI workflow end to end, from file ingestion to a dashboard query."""

from __future__ import annotations

from rollbook.cli import main

# Synthetic exports.
FIRST_FILES = {
    "forms/2025-05/Law Basics.csv": "Id,Start time,Email,Full Name\n1,5/2/2025,ana@school.example,Ana Ro\n",
    "scores/2025-05/law.csv": (
        "Name,Cohort,Quiz score,Quiz percentage,KA Score\nana ro,Law Basics,8,80%,120\n"
    ),
    "feedback/2025-05/mentors.csv": "Liked\nThe pace\n",
    "analytics/7/2025-04-28/countries.csv": 'name,requests\nNorland,"1,200"\n',
}
LATER_FILES = {
    "scores/2025-05/learner_activity.csv": "student,Total Learning minutes\nAna Ro,95\n"
}


def test_cli_workflow_from_ingestion_to_dashboard(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr("rollbook.cli.build_session", lambda: spark)
    landing_dir = tmp_path / "landing"

    def write_landing_files(files: dict[str, str]) -> None:
        for name, text in files.items():
            (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (landing_dir / name).write_text(text)

    def run_cli(*args) -> str:
        main(["--warehouse", str(tmp_path / "tables"), *map(str, args)])
        return capsys.readouterr().out.replace(" ", "")

    write_landing_files(FIRST_FILES)
    dry_run_output = run_cli("ingest", landing_dir, "--dry-run")
    assert not (tmp_path / "tables").exists()
    assert "|registrations|0|" in run_cli("create")
    assert run_cli("ingest", landing_dir) == dry_run_output

    write_landing_files(LATER_FILES)
    watch_output = run_cli("watch", landing_dir, "--checkpoint", tmp_path / "progress")
    assert "|ka_activity|1|" in watch_output and "|registrations|1|" in watch_output
    assert "|scores_raw|1|1|" in run_cli("compact")
    assert "|bridge_learner_field|1|" in run_cli("gold", "--fill-sentiment")
    assert "|fact_web_traffic|SUCCESS|" in run_cli("marketing", landing_dir)
    assert "|analytics|1|1|0|" in run_cli("health")

    query = """SELECT full_name_raw, best_total_points, learning_minutes,
        (SELECT sum(reach) FROM dash_marketing) AS reach,
        (SELECT max(sentiment_label) FROM fact_feedback) AS mood, (SELECT count(*) FROM feedback) AS answers
        FROM dash_admin_authorised"""
    assert "|AnaRo|90.0|95|1200|Neutral|1|" in run_cli("sql", query, "--restricted")
    run_cli(
        "sql",
        "SELECT * FROM dim_date",
        "--output",
        tmp_path / "days",
        "--format",
        "csv",
    )
    assert (
        spark.read.csv(str(tmp_path / "days"), header=True)
        .filter("year = 2024")
        .count()
        == 366
    )
    assert run_cli("reconcile").count("|ok|") == 5

    write_landing_files(
        {
            "forms/2025-05/Law Basics.csv": "Id,Email\n1,bo@school.example\n2,cy@school.example\n"
        }
    )
    assert "|registrations|SUCCESS|1|2|0|0|2|1|" in run_cli("replace", landing_dir)
    assert "|2|" in run_cli("sql", "SELECT count(*) FROM dim_learner")

"""Generate a small edge-case dataset with ties, nulls, duplicates, malformed text and skewed keys.

All names, addresses and answers are synthetic.
"""

from __future__ import annotations

import math
from datetime import date, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as parquet

from rollbook.marketing.load import METRICS
from rollbook.sources import dataset, tables
from tests.support import make_arrow_table, sha256, utc

NBSP = "\N{NO-BREAK SPACE}"
BLANKS = [None, "", " ", f"{NBSP}\t", "N/A", "null", " NA ", "\N{IDEOGRAPHIC SPACE}"]

EMAILS = [f"pupil{i}@school.example" for i in range(14)]
NAMES = [
    "Abel Tor",
    "Abél Tor",
    "Bea Lun",
    "Cy 🙂 Ode",
    "Dara Ix",
    "Eno",
    "Fay Quill",
    "Anonymous",
]
MISSPELT_NAMES = [
    "Abl Tor",
    "bea  lun",
    "Cy  Ode",
    "Dara Iz",
    "En",
    "Enoo",
    "fay quil",
    "Abul Tor",
    "x",
]
RAW_EMAILS = [
    *EMAILS,
    f" {EMAILS[0].upper()}{NBSP}",
    "anonymous",
    "a@b",
    "a b@c.d",
    "a@.c",
    "a@b.@c",
]
SCHOOLS = [
    "Hill School",
    " hill school",
    "Hill-Schol",
    "Hil Schol",
    "Höll School",
    "???",
    "!",
    "A",
    "B",
]
NUMBERS = [
    *(
        "5",
        "5.",
        "-.5",
        "1e2",
        "2,561.00",
        " 94.29% ",
        "1 200",
        "7.8",
        "-2.6",
        "0",
        "6d",
        "inf",
    ),
    *("1e999", "0.00001", "12345678.5", "１２", "+3", "1_000", "."),
]
GPAS = [
    "3.52",
    "95",
    "80%",
    "3,5",
    "10",
    "11",
    "2.675",
    "-2",
    ".9",
    "3.2-3.9",
    "good",
    "150",
    "4.",
]
TIMES = [
    *(
        "6/30/2025 19:24",
        "06/01/25",
        "1/2/2026 12:05 AM",
        "1/2/2026 12:05:09 PM",
        " 3/9/25 2:30 ",
    ),
    *(
        "2025-07-01T01:24:05+03:00",
        "2025-06-30 23:59:59.999Z",
        "2025-11-02 01:30:00.5",
        "2026-01-05",
    ),
    *(
        "2/30/2025",
        "1/2/2026 13:05 PM",
        "1/2/2026 24:00",
        "2025",
        "2025-06-30 19:24",
        "soon",
    ),
]
ANSWERS = [
    *(
        "Excellent",
        " very LIKELY ",
        "3",
        "7",
        "No",
        "Poor",
        'said "hi" \\ bye\nthen left',
    ),
    *(
        "It_x0092_s fine_x000D_",
        "_x0081__xD83D__x0000_x0041_",
        "_x005F_x0041_",
        "write to a@b.example",
    ),
]
FOLDERS = ["2025-05", "2025-05", "2025-07", "2026-01", "misc", "2025-13"]
PROGRAM_FILES = [
    *(
        "Software Engineering",
        "Enginerring_Basics",
        "medicine basics",
        "SE-basics",
        "base basics",
    ),
    *("Law_Basics khan", "Mentor trainee", "anonymous_rating"),
]
TIMESTAMPS = [
    utc(text)
    for text in (
        "2025-03-01",
        "2025-06-30 23:59:59",
        "2025-07-01",
        "2026-01-01",
        "2026-02-03 04:05:06.7",
    )
]

# One entry per export type: a path template and the candidate values for each column.
_REPORT = "{account}/{day}"
SHEETS = [
    (
        "forms/{folder}/{n}/{program}.{extension}",
        {
            "ID": ["1", "2", " 3 "],
            "Start time": TIMES,
            "Completion time": TIMES,
            "Last modified time": TIMES,
            "Email2": RAW_EMAILS,
            "Full Name": NAMES,
            "Highschool Name": [*SCHOOLS, "long " * 2100],
            "GPA (100)?": GPAS,
            "Where did you hear about this program?": [
                "A friend on Telegram",
                "HighSCHOOL",
                "radio",
            ],
            "Do you follow us on LinkedIn?": ["Yes", "Not yet, but soon"],
        },
    ),
    (
        "scores/{folder}/{n}/{program}.csv",
        {
            "Name": NAMES[:2],
            "Email Address": RAW_EMAILS,
            "User name": [
                "shared",
                "shared",
                "Shared ",
                "u1",
                "u2",
                "u3",
                "u4",
                "u5",
                "u6",
                "u7",
            ],
            "Cohort": ["Law Basics", "Both Basics", "BasicsBasics", "basics"],
            "Quiz score": NUMBERS,
            "Quiz percentage": NUMBERS,
            "Khan Academy score": [*NUMBERS, "2e23", "1e16"],
            "KA Score": NUMBERS,
            "Learning Minutes": NUMBERS,
        },
    ),
    (
        "scores/{folder}/{n}/few.csv",
        {"Name": NAMES[:2], "Cohort": ["Both"], "Quiz score": ["5", "5.0"]},
    ),
    (
        "scores/{folder}/{n}/Learner_Activity.csv",
        {
            "Note": ["first"],
            "student": NAMES,
            "total_learning_minutes": [*NUMBERS, "1e19"],
        },
    ),
    (
        "feedback/{folder}/{n}/{program}.{extension}",
        {
            "ID": ["1", "2"],
            "Name": NAMES,
            "Your general experience?.Rating": ANSWERS[:2],
            "Rating2": ANSWERS,
            "Was it convenient?": ANSWERS,
            "Sentiment score": NUMBERS,
            "Attribute": ["Overall Sentiment", " Wish Sentiment ", "wish sentiment"],
            "Value": ["Positive", "Negative"],
        },
    ),
    (
        "cohort/{n}.csv",
        {
            "Cohort": ["May", " may"],
            "Training Type": ["SE", "Law"],
            "Total Registrations": NUMBERS,
            "Total Enrolled": NUMBERS,
        },
    ),
    (
        f"youtube/{_REPORT}/{{n}}.csv",
        {
            "Metric": ["Total Views", " subscribers", "Watch Time (hours)"],
            "Value": NUMBERS,
        },
    ),
    (
        f"youtube/{_REPORT}/{{n}}.csv",
        {"Content": ["a", "A", " a", "b", "c"], "Views": NUMBERS},
    ),
    (
        f"youtube/{_REPORT}/{{n}} Last 48 Hours.csv",
        {"Content": ["a", "b"], "Views": NUMBERS},
    ),
    (
        f"youtube/{_REPORT}/{{n}}.csv",
        {"Search Term": ["a - b"], "Views": ["1,234", "< 15", "<", "1.5"]},
    ),
    (
        f"youtube/{_REPORT}/{{n}}.csv",
        {
            "Platform & Device": ["Maps - web - phone", "Maps", "a - - b", "a -"],
            "Views (%)": ["561 (67%)", "4(12.5%)", "<4(1%)", "4(%)", "9"],
        },
    ),
    (
        f"linkedin/{_REPORT}/{{n}}.csv",
        {
            "Date": TIMES,
            "Impressions (total)": NUMBERS,
            "impressions-total": NUMBERS,
            "%": NUMBERS,
        },
    ),
    (
        f"linkedin/{_REPORT}/{{n}}.csv",
        {
            "Competitor": ["Zed", " zed", "Éa"],
            "Metric": ["Posts"],
            "1/5/2026": NUMBERS,
            "2026-01-05": NUMBERS,
            "2/30/2026": NUMBERS,
        },
    ),
    (
        f"analytics/{_REPORT}/{{n}}.csv",
        {"name": ["Norland", " NORLAND"], "requests": NUMBERS},
    ),
]


def write_edge_case_dataset(output_dir: Path, seed: int = 1) -> str:
    generator = _DataGenerator(seed)
    files, rows = generator.exports()
    input_tables = {
        "bronze_files": (dataset.FILES_DDL, files),
        "bronze_rows": (dataset.ROWS_DDL, rows),
        "schema_manifest": (dataset.MANIFEST_DDL, generator.manifest()),
        "rejects": (dataset.REJECTS_DDL, generator.many(generator.reject, 60)),
        "marketing_metrics": (
            METRICS.without(*tables.LINEAGE_COLUMNS).ddl,
            generator.many(generator.metric, 900),
        ),
    }
    history_tables = {
        tables.REGISTRATIONS: generator.many(generator.registration, 400),
        tables.IDENTITY_MAP: generator.identity_map(),
        tables.SCORES: generator.many(generator.score, 300),
        tables.ACTIVITY: generator.many(generator.activity, 120),
        tables.FEEDBACK: generator.many(generator.response, 150),
        tables.RUN_LOG: generator.many(
            lambda: generator.run([file[0] for file in files[::5]]), 120
        ),
    }
    for table, records in history_tables.items():
        input_tables[table.name] = (table.without(*tables.LINEAGE_COLUMNS).ddl, records)
    for name, (ddl, records) in input_tables.items():
        parquet.write_table(
            make_arrow_table(ddl, records), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


class _DataGenerator(Random):
    def many(self, row_factory, count: int) -> list:
        rows = [row_factory() for _ in range(count)]
        return rows + self.sample(rows, count // 5)

    def messy(self, values: list):
        return self.choice(BLANKS if self.random() < 0.2 else values)

    def path(self, prefix: str) -> str:
        return f"{prefix}/{self.choice(FOLDERS)}/{self.choice(PROGRAM_FILES)}.csv"

    def exports(self) -> tuple[list, list]:
        files = []
        rows = [("forms/2025-05/unlisted.csv", 0, ["x"])]
        for file_index in range(len(SHEETS) * 12):
            template, columns = SHEETS[file_index % len(SHEETS)]
            path = template.format(
                n=file_index,
                folder=self.choice(FOLDERS),
                program=self.choice(PROGRAM_FILES),
                extension=self.choice(["csv", "csv", "csv", "xlsx", "xls", "CSV"]),
                account=self.choice(["7", "7", "007", "8", "8", "x"]),
                day=self.choice(
                    ["2026-01-01", "2026-01-01", "2027-01-01", "2026-02-30"]
                ),
            )
            names = [name for name in columns if self.random() < 0.9]
            names += self.choices(list(columns), k=self.choice([0, 0, 1, 2]))
            self.shuffle(names)
            header = [self.choice([name] * 12 + _name_variants(name)) for name in names]
            is_readable = self.random() < 0.92
            arrived_at = utc("2026-06-13") + timedelta(days=self.randrange(4))
            files.append(
                (
                    path,
                    arrived_at,
                    header if is_readable else None,
                    self.choice(["bad", None]),
                )
            )
            for row_index in range(self.choice([0, 3, 9, 16])):
                cells = [*(self.messy(columns[name]) for name in names), "surplus"]
                rows.append(
                    (
                        path,
                        row_index,
                        cells[: self.choice([0, 2, *[len(names)] * 9, 99])],
                    )
                )
        self.shuffle(rows)
        return files, rows

    def manifest(self) -> list:
        return [
            (f"layout_{i}", template.split("/")[0] + "/", list(columns))
            for i, (template, columns) in enumerate(SHEETS[:-1])
        ]

    def identity_map(self) -> list:
        names = [*NAMES, NAMES[2].upper(), "", None, EMAILS[1], "Abul Tor", "Abul Tor"]
        emails = [*EMAILS[:-2], EMAILS[2].upper(), "anonymous"]
        return [
            (
                sha256(email),
                email,
                name,
                TIMESTAMPS[0],
                TIMESTAMPS[1],
                self.choice(["old.csv", None]),
            )
            for email, name in zip(emails, names)
        ]

    def identifier(self) -> str:
        return self.choice([*RAW_EMAILS, *NAMES, *MISSPELT_NAMES, " "])

    def registration(self) -> dict:
        start_time = utc("2025-04-25 23:30") + timedelta(days=self.randrange(25))
        return {
            "registration_id": self.choice(["9", "10", "11"]),
            "learner_id": self.choice(
                [sha256("anonymous"), sha256(self.choice(EMAILS)), self.newcomer()]
            ),
            "start_time": self.choice([start_time, start_time, None]),
            "highschool_name": self.messy(SCHOOLS),
            "citizenship": self.choice(["Norland", " norland", "NORLAND", None]),
            "grade": self.messy(["Grade 12", "09", "11th of 12", "120"]),
            "gpa_4_scale": self.choice(
                [None, 3.5, 4.0, 4.01, -0.0, 2.25, math.nan, math.inf]
            ),
            "telegram_username": self.messy(["@pupil", *EMAILS[:2], *NAMES[:2]]),
            "where_heard_category": self.choice(["social_media", "other", None]),
            "linkedin_follow": self.messy(["Yes", " NO", "1"]),
            "program_selection": self.choice(
                ["SE_Basics"] * 4 + ["_law basics", "Other", "Art_Basics"]
            ),
            "cohort_name": self.choice(
                [*FOLDERS, "Unknown", "unknown", " 2025-05", None]
            ),
            "source_file": self.path("forms"),
            "ingestion_time": self.choice(TIMESTAMPS),
        }

    def newcomer(self) -> str:
        return f"id{self.randrange(70)}"

    def score(self) -> dict:
        values = [None, None, 0.0, -0.0, 50.0, 50.0, 80.5, -3.0, math.nan, math.inf]
        return {
            "learner_identifier": self.identifier(),
            "cohort": self.choice(["Both", "Both "]),
            "field": self.choice(
                ["Engineering", "SE", "Medicine", "Law", "Both", "both", None]
            ),
            **{name: self.choice(values) for name in tables.MEASURES},
            "source_file": self.path("scores"),
            "ingestion_time": self.choice(TIMESTAMPS[:2]),
        }

    def activity(self) -> dict:
        return {
            "learner_identifier": self.identifier(),
            "provider_id": self.choice(
                ["khan_academy", " Khan Academy", "other tutor"]
            ),
            **{name: self.choice([None, 0, -4, 3, 9]) for name in tables.COUNTERS},
            "source_file": self.path("scores"),
            "ingestion_time": self.choice(TIMESTAMPS),
        }

    def response(self) -> dict:
        return {
            "feedback_id": "1",
            "learner_identifier": self.choice(["anonymous", None, self.identifier()]),
            "feedback_type": self.choice(["expert", "expert", "Expert", "mentor"]),
            "rating": self.messy(ANSWERS[:3]),
            "rating2": self.messy(ANSWERS[:3]),
            "feedback_text": self.messy(ANSWERS),
            "sentiment_label": self.messy(
                ["Positive", " NEGATIVE", "neutral", "Mixed"]
            ),
            "sentiment_score": self.choice([None, 0.5, math.nan]),
            "source_file": self.path("feedback"),
            "ingestion_time": self.choice(TIMESTAMPS),
        }

    def run(self, landed_paths: list[str]) -> tuple:
        path = self.choice(
            [self.choice(landed_paths), self.path("scores"), "no-folder.csv"]
        )
        return (
            self.choice(["run_a", "run_b"]),
            path,
            self.choice(
                ["SUCCESS", "PARTIAL", "FAILED", "FAILED", "SKIPPED", "success"]
            ),
            self.choice([None, 0, 7]),
            self.choice([None, 0, 1]),
            self.choice([None, " timeout : 3 s: again", ": no cause", "plain"]),
            self.choice(TIMESTAMPS),
        )

    def reject(self) -> tuple:
        raw_rows = [
            '{"ID":"7","Email1":null,"Email":" New@school.example "}',
            '{"ID":null,"Id":" 8 ","Email2":"none","Email Address":"pupil1@school.example"}',
            '{"Id":9,"Email":["a@b"],"email":"a@b"}',
            '{"ID":"7","Email":"cut@off',
            '{"Email":"a@b"} and more',
            '[{"Email":"a@b"}]',
            *("{}", "null", "", None),
        ]
        return (
            self.choice(["forms/2025-05/SE-basics.csv", "forms/gone.csv", None]),
            self.choice(["registrations"] * 4 + ["scores", "unheard_of"]),
            self.choice(TIMESTAMPS),
            self.choice(["invalid_email"] * 4 + ["parse_error"]),
            self.choice(raw_rows),
        )

    def metric(self) -> tuple:
        channel, metric = self.choice(
            [("YouTube", "views"), ("LinkedIn", "impressions"), ("Web", "requests")] * 2
            + [
                ("LinkedIn", "clicks"),
                ("YouTube", "new_followers"),
                ("youtube", "views"),
            ]
        )
        day = date(2025, 4, 15) + timedelta(days=self.randrange(35))
        return (
            self.choice([1, 1, 1, 2]),
            channel,
            self.choice([day] * 20 + [date(2025, 8, 1), None]),
            self.choice([None, None, " Clip", "Clip", "clip", " "]),
            metric,
            self.choice([None, 0, 10, 10, 20, 500]),
            "weekly.csv",
            self.choice(TIMESTAMPS),
        )


def _name_variants(name: str) -> list[str | None]:
    return [f" {name}\t", name.replace(" ", NBSP), name.upper(), None]

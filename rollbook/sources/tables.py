"""The ``Table`` specification and the core warehouse table definitions."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

SECURE = "secure_core"
BRONZE = "bronze"
SILVER = "silver_trainings"
GOLD = "gold_trainings"


@dataclass(frozen=True)
class Table:
    """A table's namespace, name, DDL schema and file layout.

    ``key`` is required for merges. Files are partitioned by ``partition_by`` and sorted by
    ``cluster_by``. If set, ``dated_by`` names the load timestamp column used for monthly partitioning.
    """

    namespace: str
    name: str
    ddl: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    dated_by: str | None = None

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def without(self, *columns: str) -> Table:
        pruned_schema = StructType(
            [field for field in self.schema if field.name not in columns]
        )
        return replace(self, ddl=pruned_schema.toDDL())

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match the schema, filling missing nullable columns with null.

        Parquet does not enforce ``NOT NULL``, so a null in a required column fails the job here.
        """
        input_columns = set(df.columns)
        return df.selectExpr(
            *(self._conformed(field, input_columns) for field in self.schema)
        )

    def _conformed(self, field: StructField, input_columns: set[str]) -> str:
        source_expr = (
            f"`{field.name}`"
            if field.name in input_columns or not field.nullable
            else "NULL"
        )
        expr = f"CAST({source_expr} AS {field.dataType.simpleString()})"
        if isinstance(field.dataType, DoubleType):
            expr = f"IF(abs({expr}) < double('inf'), {expr}, NULL)"
        if not field.nullable:
            expr = f"coalesce({expr}, raise_error('{self.name}.{field.name} must not be null'))"
        return f"{expr} AS `{field.name}`"


IDENTITY_MAP = Table(
    SECURE,
    "secure_id_map",
    """learner_id STRING NOT NULL, email_canonical STRING NOT NULL, full_name_raw STRING,
    created_at TIMESTAMP NOT NULL, updated_at TIMESTAMP NOT NULL, source_file STRING""",
    key=("learner_id",),
)

# Lineage columns populated by the loaders. They are null in imported historical data.
LINEAGE_COLUMNS = ("row_idx", "loader")

REGISTRATIONS = Table(
    SILVER,
    "registrations",
    """registration_id STRING NOT NULL, learner_id STRING NOT NULL, start_time TIMESTAMP,
    completion_time TIMESTAMP, last_modified_time TIMESTAMP, highschool_name STRING,
    citizenship STRING, commitment_per_week STRING, grade STRING, gpa_4_scale DOUBLE,
    telegram_username STRING, where_heard_category STRING, linkedin_follow STRING,
    program_selection STRING NOT NULL, cohort_name STRING, source_file STRING NOT NULL,
    ingestion_time TIMESTAMP NOT NULL, schema_version STRING, row_idx BIGINT""",
    dated_by="ingestion_time",
)

MEASURES = ("quiz_score", "quiz_pct", "ka_score", "learning_minutes")
MEASURES_DDL = ", ".join(f"{name} DOUBLE" for name in MEASURES)

SCORES = Table(
    SILVER,
    "scores_raw",
    f"""learner_identifier STRING NOT NULL, cohort STRING NOT NULL, field STRING, {MEASURES_DDL},
    source_file STRING NOT NULL, ingestion_time TIMESTAMP NOT NULL, row_hash STRING,
    row_idx BIGINT""",
    dated_by="ingestion_time",
)

COUNTERS = (
    "total_learning_minutes",
    "skills_worked_on",
    "skills_leveled_up",
    "skills_to_improve",
    "attempted",
    "familiar",
    "proficient",
    "mastered",
)
COUNTERS_DDL = ", ".join(f"{name} BIGINT" for name in COUNTERS)

ACTIVITY = Table(
    SILVER,
    "ka_activity",
    f"""learner_identifier STRING NOT NULL, provider_id STRING NOT NULL, {COUNTERS_DDL},
    source_file STRING NOT NULL, ingestion_time TIMESTAMP NOT NULL, row_idx BIGINT""",
    dated_by="ingestion_time",
)

FEEDBACK = Table(
    SILVER,
    "feedback",
    """feedback_id STRING NOT NULL, learner_identifier STRING, feedback_type STRING NOT NULL,
    rating STRING, rating2 STRING, feedback_text STRING, sentiment_label STRING,
    sentiment_score DOUBLE, model_version STRING, source_file STRING NOT NULL,
    ingestion_time TIMESTAMP NOT NULL, row_idx BIGINT""",
    dated_by="ingestion_time",
)

RUN_LOG = Table(
    SILVER,
    "run_log",
    """run_id STRING NOT NULL, source_file STRING NOT NULL, status STRING NOT NULL,
    row_count BIGINT, error_count BIGINT, message STRING, logged_at TIMESTAMP NOT NULL,
    loader STRING""",
)


def rejects_table(name_prefix: str) -> Table:
    """Return the quarantine table definition for a loader or data quality check."""
    return Table(
        SILVER,
        f"{name_prefix}_rejects",
        """source_file STRING, ingestion_time TIMESTAMP NOT NULL, reject_reason STRING NOT NULL,
        raw_row STRING, row_idx BIGINT""",
    )


REJECTS = {
    loader: rejects_table(loader)
    for loader in ("registrations", "scores", "ka_activity", "feedback")
}

DIM_DATE = Table(
    GOLD,
    "dim_date",
    """date_id DATE NOT NULL, year BIGINT NOT NULL, month BIGINT NOT NULL, day BIGINT NOT NULL,
    week BIGINT, quarter BIGINT NOT NULL, day_of_week BIGINT, is_weekend BOOLEAN""",
    key=("date_id",),
)

DIM_FIELD = Table(
    GOLD,
    "dim_field",
    "field_id BIGINT NOT NULL, field_name STRING NOT NULL",
    key=("field_id",),
)

DIM_PROVIDER = Table(
    GOLD,
    "dim_learning_provider",
    "provider_id BIGINT NOT NULL, provider_name STRING NOT NULL",
    key=("provider_id",),
)

DIM_COHORT = Table(
    GOLD,
    "dim_cohort",
    "cohort_id STRING NOT NULL, cohort_name STRING, start_date DATE, end_date DATE",
    key=("cohort_id",),
)

DIM_INSTITUTION = Table(
    GOLD,
    "dim_institution",
    "institution_id BIGINT NOT NULL, institution_name STRING NOT NULL",
    key=("institution_id",),
)

# counted_until is a high-water mark: the latest load time of the registrations aggregated into a row.
DIM_LEARNER = Table(
    GOLD,
    "dim_learner",
    """learner_id STRING NOT NULL, first_seen_date DATE, latest_cohort_id STRING,
    registration_count BIGINT, counted_until TIMESTAMP""",
    key=("learner_id",),
)

BRIDGE = Table(
    GOLD,
    "bridge_learner_field",
    """learner_id STRING NOT NULL, field_id BIGINT NOT NULL, cohort_id STRING NOT NULL,
    source STRING""",
    key=("learner_id", "field_id", "cohort_id"),
)

SILVER_TABLES = (REGISTRATIONS, SCORES, ACTIVITY, FEEDBACK)
STAR_TABLES = (
    DIM_DATE,
    DIM_FIELD,
    DIM_PROVIDER,
    DIM_COHORT,
    DIM_INSTITUTION,
    DIM_LEARNER,
    BRIDGE,
)
CORE_TABLES = (IDENTITY_MAP, *SILVER_TABLES, RUN_LOG, *REJECTS.values(), *STAR_TABLES)

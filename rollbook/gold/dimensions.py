"""Derive dimension and enrollment bridge rows from registrations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import filled, fold, replace_literal, lookup_value
from rollbook.functions.times import month_start, utc_date
from rollbook.operators.frames import create_literal_df
from rollbook.silver.duplicates import submitted_at
from rollbook.silver.registrations import UNKNOWN_COHORT
from rollbook.sources.tables import DIM_FIELD

# Registration columns required to build the dimensions.
SOURCE_COLUMNS = (
    "learner_id",
    "start_time",
    "highschool_name",
    "program_selection",
    "cohort_name",
    "ingestion_time",
)

CALENDAR_START_DATE = date(2020, 1, 1)
COHORT_MONTHS = 2

# Values of the enrollment bridge's source column.
SOURCE_REGISTRATION = "registration"
SOURCE_SCORES = "scores"

# Static members of the field and provider dimensions, keyed by id.
OTHER_FIELD_ID = 99
FIELDS = {
    1: "Engineering Basics",
    2: "SE Basics",
    3: "Medicine Basics",
    4: "Law Basics",
    OTHER_FIELD_ID: "Other",
}
PROVIDERS = {1: "Khan Academy"}

# Display name overrides, keyed by cohort id.
COHORT_NAMES = {
    "2024-11": "November 2024",
    "2025-05": "May 2025",
    "2025-07": "July 2025",
    "2025-09": "September 2025",
}


def build_field_dimension(spark: SparkSession) -> DataFrame:
    return create_literal_df(spark, FIELDS.items(), DIM_FIELD.ddl)


def date_attributes(date_col: Column | str) -> dict[str, Column]:
    """Return the date dimension attributes. Weeks are ISO weeks, and ``day_of_week`` starts at 1 for Sunday."""
    date_parts = {
        "year": F.year(date_col),
        "month": F.month(date_col),
        "day": F.dayofmonth(date_col),
        "week": F.weekofyear(date_col),
        "quarter": F.quarter(date_col),
        "day_of_week": F.dayofweek(date_col),
    }
    attributes = {name: part.cast("long") for name, part in date_parts.items()}
    return {**attributes, "is_weekend": F.dayofweek(date_col).isin(1, 7)}


def calendar(
    registrations: DataFrame, first_day: date = CALENDAR_START_DATE
) -> DataFrame:
    """Build the date dimension, with one row per day from ``first_day`` through the latest ingestion date."""
    start_date = F.lit(first_day)
    end_date = F.col("last_day")
    return (
        registrations.agg(utc_date(F.max("ingestion_time")).alias("last_day"))
        .select(
            F.explode(
                F.when(end_date >= start_date, F.sequence(start_date, end_date))
            ).alias("date_id")
        )
        .withColumns(date_attributes("date_id"))
    )


def filter_known_cohorts(registrations: DataFrame) -> DataFrame:
    """Keep registrations with a known cohort and rename ``cohort_name`` to ``cohort_id``."""
    filtered = registrations.filter(F.col("cohort_name") != UNKNOWN_COHORT)
    return filtered.withColumnRenamed("cohort_name", "cohort_id")


def cohorts(registrations: DataFrame) -> DataFrame:
    """Return the known cohorts with display names, plus start and end dates when the id is a valid month."""
    cohort_id = F.col("cohort_id")
    display_name = F.coalesce(
        lookup_value(cohort_id, COHORT_NAMES), F.concat(F.lit("Cohort "), cohort_id)
    )
    return (
        filter_known_cohorts(registrations)
        .select("cohort_id")
        .distinct()
        .withColumns(
            {"cohort_name": display_name, "start_date": month_start(cohort_id)}
        )
        .withColumn("end_date", F.add_months("start_date", COHORT_MONTHS))
    )


def extract_school_names(registrations: DataFrame) -> DataFrame:
    """Return the trimmed school name of each registration, dropping nulls and blanks."""
    return registrations.select(
        filled("highschool_name").alias("institution_name")
    ).dropna()


def learners(registrations: DataFrame) -> DataFrame:
    """Aggregate first seen date, latest known cohort and registration count per learner. Supports streaming."""
    known_cohort = F.nullif("cohort_name", F.lit(UNKNOWN_COHORT))
    return registrations.groupBy("learner_id").agg(
        utc_date(F.min(submitted_at())).alias("first_seen_date"),
        F.max(known_cohort).alias("latest_cohort_id"),
        F.count("*").alias("registration_count"),
        F.max("ingestion_time").alias("counted_until"),
    )


def enrollments(
    registrations: DataFrame, dim_field: DataFrame | None = None
) -> DataFrame:
    """Return distinct (learner, field, cohort) enrollments, dropping programs with no matching field.

    Program names use underscores in Silver and spaces in the dimension; the join key is normalized to match both.
    """
    dim_field = (
        build_field_dimension(registrations.sparkSession)
        if dim_field is None
        else dim_field
    )
    program_selections = filter_known_cohorts(registrations).select(
        "learner_id",
        "cohort_id",
        fold(replace_literal("program_selection", "_", " ")).alias("program"),
    )
    # Safe to broadcast: the dimension holds only the few rows in FIELDS.
    field_lookup = F.broadcast(
        dim_field.select("field_id", fold("field_name").alias("program"))
    )
    return (
        program_selections.join(field_lookup, "program")
        .select("learner_id", "field_id", "cohort_id")
        .distinct()
        .withColumn("source", F.lit(SOURCE_REGISTRATION))
    )

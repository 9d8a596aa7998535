"""Opt-in validation that rejects rows the standard load would accept with null values."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.bronze.exports import Exports
from rollbook.functions.answers import MAX_GPA
from rollbook.functions.text import is_blank, strip
from rollbook.functions.times import utc_timestamp_literal
from rollbook.session import cached
from rollbook.silver.loader import INCOMPLETE, INVALID_EMAIL
from rollbook.silver.registrations import (
    FORM,
    clean_submissions,
    extract_raw_submissions,
)
from rollbook.silver.scores import SCORE_SHEET, clean_scores
from rollbook.sources.tables import MEASURES, REGISTRATIONS, SCORES, SILVER, Table
from rollbook.sources.warehouse import Warehouse

NUMERIC_PARSE_ERROR = "numeric_parse_error"
INVALID_TIME = "invalid_time"
OUT_OF_RANGE = "out_of_range"

# Requires no whitespace, exactly one "@", a non-empty local part, and a domain with text on both sides of a dot.
_WELL_FORMED_EMAIL = r"(?U)\A[^@\s]++@(?=[^@\s]++\z).+\.."


class CheckedTables(NamedTuple):
    passing: Table
    quarantine: Table


def _define_checked_tables(table: Table) -> CheckedTables:
    """Define a table with the Silver schema for valid rows and a nullable one with failure details for rejects."""
    failure_ddl = """raw_row STRING NOT NULL,
        failures ARRAY<STRUCT<check_name: STRING, reject_reason: STRING, raw_value: STRING>>"""
    return CheckedTables(
        Table(SILVER, f"{table.name}_checked", table.ddl),
        Table(
            SILVER,
            f"{table.name}_checked_rejects",
            f"{table.ddl.replace(' NOT NULL', '')}, {failure_ddl}",
        ),
    )


CHECKED_SCORES = _define_checked_tables(SCORES)
CHECKED_REGISTRATIONS = _define_checked_tables(REGISTRATIONS)

_PASSTHROUGH_COLUMNS = ("source_file", "row_idx", "raw")


def check_scores(exports: Exports) -> DataFrame:
    """Validate score rows and return each with its parsed values and ``failures``.

    A row must have a learner identifier and at least one measure. Non-blank measures must be numeric.
    """
    raw_df = (
        exports.of(SCORE_SHEET).read().withColumn("raw", F.struct(*SCORE_SHEET.roles))
    )
    parsed_df = clean_scores(raw_df, _PASSTHROUGH_COLUMNS)
    has_no_measures = is_blank(F.concat_ws("", *map(_raw, MEASURES)))
    return _with_failures(
        parsed_df,
        [
            _row_check(
                "identifier", F.when(F.col("learner_identifier").isNull(), INCOMPLETE)
            ),
            _row_check("measures", F.when(has_no_measures, INCOMPLETE)),
            *(
                _cell_check(
                    name, F.when(_is_unparseable(name, name), NUMERIC_PARSE_ERROR)
                )
                for name in MEASURES
            ),
        ],
    )


def check_registrations(exports: Exports, source_zone: str = "UTC") -> DataFrame:
    """Validate submissions and return each with its parsed values and ``failures``.

    A submission must have a well-formed email, a name, and valid start and completion times. The GPA
    is optional but must be in range if present.
    """
    time_columns = ("start_time", "completion_time")
    raw_df = extract_raw_submissions(exports, source_zone).withColumn(
        "raw", F.struct(*FORM.roles)
    )
    parsed_df = clean_submissions(raw_df, source_zone, _PASSTHROUGH_COLUMNS).drop(
        "email_canonical", "full_name_raw"
    )

    def get_time_reject_reason(name: str) -> Column:
        return F.when(is_blank(_raw(name)), INCOMPLETE).when(
            F.col(name).isNull(), INVALID_TIME
        )

    is_valid_email = F.coalesce(
        strip(_raw("email")).rlike(_WELL_FORMED_EMAIL), F.lit(False)
    )
    gpa_reject_reason = F.when(
        _is_unparseable("gpa", "gpa_4_scale"), NUMERIC_PARSE_ERROR
    ).when(F.col("gpa_4_scale") > MAX_GPA, OUT_OF_RANGE)
    return _with_failures(
        parsed_df,
        [
            _cell_check("email", F.when(~is_valid_email, INVALID_EMAIL)),
            _cell_check("full_name", F.when(is_blank(_raw("full_name")), INCOMPLETE)),
            *(_cell_check(name, get_time_reject_reason(name)) for name in time_columns),
            _cell_check("gpa", gpa_reject_reason),
        ],
    )


def store_checked(
    checked_df: DataFrame,
    tables: CheckedTables,
    warehouse: Warehouse,
    run_time: datetime,
) -> DataFrame:
    """Write valid rows, quarantine each invalid row once, and return one row per failed check."""
    has_failures = F.size("failures") > 0
    output_df = checked_df.withColumn("ingestion_time", utc_timestamp_literal(run_time))
    with cached(output_df):
        warehouse.replace(tables.passing, output_df.filter(~has_failures))
        quarantined_df = warehouse.replace(
            tables.quarantine, output_df.filter(has_failures)
        )
    return quarantined_df.select("source_file", "row_idx", F.inline("failures"))


def _raw(role: str) -> Column:
    return F.col(f"raw.{role}")


def _is_unparseable(role: str, parsed_column: str) -> Column:
    return ~is_blank(_raw(role)) & F.col(parsed_column).isNull()


def _row_check(
    check_name: str, reject_reason: Column, raw_value: Column | None = None
) -> Column:
    return F.struct(
        F.lit(check_name).alias("check_name"),
        reject_reason.alias("reject_reason"),
        F.lit(raw_value).cast("string").alias("raw_value"),
    )


def _cell_check(role: str, reject_reason: Column) -> Column:
    return _row_check(role, reject_reason, _raw(role))


def _with_failures(parsed_df: DataFrame, checks: Sequence[Column]) -> DataFrame:
    failures = F.filter(
        F.array(*checks), lambda check: check["reject_reason"].isNotNull()
    )
    raw_row = F.to_json("raw", {"ignoreNullFields": "false"})
    return (
        parsed_df.withColumn("failures", failures)
        .withColumn("raw_row", F.when(F.size("failures") > 0, raw_row))
        .drop("raw")
    )

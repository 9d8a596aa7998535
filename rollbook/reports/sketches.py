"""Approximate aggregates from bounded-size sketches, for low-latency dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.numbers import total
from rollbook.functions.paths import folder_cohort
from rollbook.operators.frames import union_all
from rollbook.silver.registrations import UNKNOWN_COHORT
from rollbook.sources.tables import GOLD, MEASURES, Table

# 2^14 registers: at most 16 KiB per sketch, for a standard error of 0.8%.
SKETCH_PRECISION = 14

# The relative rank error of an approximate percentile is at most 1/2000.
PERCENTILE_ACCURACY = 2_000
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}

LEARNER_SKETCHES = Table(
    GOLD,
    "learner_sketches",
    """cohort_id STRING NOT NULL, program_selection STRING NOT NULL, submissions BIGINT NOT NULL,
    learners BINARY NOT NULL""",
)


def learner_sketches(registrations: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of learner ids for each cohort and programme."""
    cohort_id = F.coalesce("cohort_name", F.lit(UNKNOWN_COHORT)).alias("cohort_id")
    return registrations.groupBy(cohort_id, "program_selection").agg(
        F.count("*").alias("submissions"),
        F.hll_sketch_agg("learner_id", SKETCH_PRECISION).alias("learners"),
    )


def estimate_distinct_learners(sketches: DataFrame) -> DataFrame:
    """Estimate distinct learners per cohort and programme, with subtotals for each and a grand total."""
    merged_sketch = F.hll_union_agg("learners")
    # A sketch's estimate depends on update order until it has been through a union of two full
    # sketches. A self-union makes the estimate depend only on the set of learners.
    aggregates = (
        total("submissions").alias("submissions"),
        F.hll_sketch_estimate(F.hll_union(merged_sketch, merged_sketch)).alias(
            "approx_learners"
        ),
    )
    group_keys = ["cohort_id", "program_selection"]
    grouped_df = sketches.groupingSets(
        [group_keys, group_keys[:1], group_keys[1:]], *group_keys
    ).agg(*aggregates)
    return union_all([grouped_df, sketches.agg(*aggregates)])


def compute_score_percentiles(scores: DataFrame) -> DataFrame:
    """Estimate the quartiles and 90th percentile of each measure per cohort, without interpolation."""
    percentiles = F.percentile_approx(
        "value", list(QUANTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        scores.withColumn(
            "cohort_id", F.coalesce(folder_cohort("source_file"), F.lit(UNKNOWN_COHORT))
        )
        .unpivot("cohort_id", list(MEASURES), "measure", "value")
        .dropna(subset="value")
        .groupBy("cohort_id", "measure")
        .agg(
            F.count("*").alias("n"),
            *(percentiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )

"""Estimate by linear regression how teachers weight platform score and minutes in ``KA Score``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.bronze.exports import Exports
from rollbook.bronze.layouts import Layout, match_ignore_case
from rollbook.functions.numbers import parse_number
from rollbook.functions.text import strip
from rollbook.session import materialize
from rollbook.silver.scores import BLENDED_SCORE_NAME, PLATFORM_SCORE_NAMES, SCORE_SHEET
from rollbook.sources.tables import Table

BLEND_WEIGHTS = Table(
    "models",
    "score_blend",
    "n BIGINT NOT NULL, intercept DOUBLE, score_weight DOUBLE, minutes_weight DOUBLE, rmse DOUBLE",
)

BLENDED_SHEET = Layout(
    at_path=SCORE_SHEET.at_path,
    roles={
        "blend": match_ignore_case(BLENDED_SCORE_NAME),
        "score": match_ignore_case(*PLATFORM_SCORE_NAMES),
        "minutes": SCORE_SHEET.roles["learning_minutes"],
    },
)

# Score and minutes count as collinear if 1 - r² is within rounding error of zero.
_COLLINEARITY_TOLERANCE = 1e-12


def extract_blend_observations(exports: Exports) -> DataFrame:
    """Extract ``blend``, ``score`` and ``minutes`` from every score row that has all three."""
    df = exports.of(BLENDED_SHEET).read(clean=strip)
    return df.select(
        *(parse_number(role).alias(role) for role in BLENDED_SHEET.roles)
    ).dropna()


def fit_blend(observations: DataFrame) -> DataFrame:
    """Return one row with the least-squares coefficients and RMSE, which are null unless the fit is unique.

    The normal equations are solved from centred moments. RMSE takes a second pass, since deriving
    it from the moments would cause catastrophic cancellation when the residuals are small.
    """
    observations = materialize(observations)
    coefficients = observations.agg(_solve_normal_equations()).scalar()
    predicted = (
        F.col("intercept")
        + F.col("score_weight") * F.col("score")
        + F.col("minutes_weight") * F.col("minutes")
    )
    return (
        observations.withColumn("fit", coefficients)
        .select("*", "fit.*")
        .agg(
            F.count("*").alias("n"),
            *(
                F.max(name).alias(name)
                for name in ("intercept", "score_weight", "minutes_weight")
            ),
            F.sqrt(F.avg((F.col("blend") - predicted) ** 2)).alias("rmse"),
        )
    )


def _solve_normal_equations() -> Column:
    score_var = F.var_pop("score")
    minutes_var = F.var_pop("minutes")
    score_minutes_cov = F.covar_pop("score", "minutes")
    blend_score_cov = F.covar_pop("blend", "score")
    blend_minutes_cov = F.covar_pop("blend", "minutes")

    determinant = score_var * minutes_var - score_minutes_cov * score_minutes_cov
    is_unique = (F.count("*") >= 3) & (
        determinant > _COLLINEARITY_TOLERANCE * score_var * minutes_var
    )
    divisor = F.when(is_unique, determinant)
    score_weight = (
        blend_score_cov * minutes_var - blend_minutes_cov * score_minutes_cov
    ) / divisor
    minutes_weight = (
        blend_minutes_cov * score_var - blend_score_cov * score_minutes_cov
    ) / divisor
    intercept = (
        F.avg("blend")
        - score_weight * F.avg("score")
        - minutes_weight * F.avg("minutes")
    )
    return F.struct(
        intercept.alias("intercept"),
        score_weight.alias("score_weight"),
        minutes_weight.alias("minutes_weight"),
    )

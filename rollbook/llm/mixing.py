"""Corpus sampling that matches target token proportions across several dimensions at once.

Token counts are aggregated into cells, one per combination of levels. Iterative proportional fitting (raking)
finds one factor per level such that sampling each document with the product of its factors, capped at 1, matches
all marginals in expectation. Small cell tables are fitted on the driver and large ones in Spark, with the same
algorithm. The factors are joined back, so documents are shuffled only if the factors are too large to broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.tasks import map_text_column, temp_column_name
from rollbook.llm.words import TokenizedTexts
from rollbook.operators.joins import lookup_join
from rollbook.session import materialize

# Either weights by level, with None covering all unlisted levels, or an exponent applied to the observed
# proportions: 1 preserves them and 0 makes them uniform.
Target = Mapping[str | None, float] | float

FLATTER_MIX: Mapping[str, Target] = {"source": 0.5, "lang": 0.5, "topic": 0.5}

_TOPIC_BITS = 3
_CONTENT_WORD_CHARS = 6
_MAX_ITERATIONS = 1000
_TOLERANCE = 1e-9
# Keeps the factor finite when a level is fully sampled or its target is infeasible.
_MAX_FACTOR = 1e12
# Memory overhead per cell and dimension, excluding the level name.
_CELL_BYTES = 32


@dataclass(frozen=True)
class Marginal:
    """Fitted sampling factors for one dimension.

    ``table`` lists each ``level`` with its ``available``, ``wanted`` and ``expected`` tokens and its ``factor``.
    ``other_factor`` is the null level's factor, which is also the fallback for levels missing from the table.
    Each property collects one column to the driver, sorted by level with null first.
    """

    column: str
    table: DataFrame
    other_factor: float

    levels = property(lambda self: self._collected("level"))
    available = property(lambda self: self._collected("available"))
    wanted = property(lambda self: self._collected("wanted"))
    expected = property(lambda self: self._collected("expected"))
    factors = property(lambda self: self._collected("factor"))

    def _collected(self, name: str) -> list:
        return (
            self.table.toArrow()
            .sort_by("level", null_placement="at_start")[name]
            .to_pylist()
        )


def calibrate(
    df: DataFrame,
    targets: Mapping[str, Target],
    budget: float,
    min_share: float = 0.0,
    local_bytes: int = 64 * 1024**2,
) -> list[Marginal]:
    """Fit factors that sample the fraction ``budget`` of ``n_tokens`` and match the per-column targets.

    Every level, including null, gets its own allocation and factor regardless of cardinality. Levels missing from
    explicit weights are treated as null. For exponent targets, so are levels with less than ``min_share`` of
    the tokens. A level with fewer tokens than its target is fully sampled, and the shortfall is redistributed
    proportionally to the others. If targets conflict, ``expected`` shows how close the fit came.

    Aggregates larger than ``local_bytes`` stay on the executors. The result is the same, but fitting is slower.
    """

    def aggregate_tokens(input_df: DataFrame) -> DataFrame:
        group_keys = [F.col(column).cast("string").alias(column) for column in targets]
        return materialize(
            input_df.groupBy(*group_keys).agg(
                F.zeroifnull(F.sum("n_tokens")).alias("n_tokens")
            )
        )

    targets = {column: _stringify_levels(target) for column, target in targets.items()}
    cells = aggregate_tokens(df)
    retained_levels = (
        _common_levels(cells, list(targets), min_share) if min_share else {}
    )
    retained_levels |= {
        column: list(set(target) - {None})
        for column, target in targets.items()
        if isinstance(target, Mapping)
    }
    if retained_levels:
        cells = aggregate_tokens(_collapse_rare_levels(cells, retained_levels))
    cell_bytes = sum(
        F.zeroifnull(F.octet_length(column)) + _CELL_BYTES for column in targets
    )
    total_bytes, total_tokens = cells.agg(
        F.zeroifnull(F.sum(cell_bytes)), F.sum("n_tokens").cast("double")
    ).first()
    if total_bytes <= local_bytes:
        return _fit_locally(cells, targets, budget)
    return _fit_in_spark(cells, targets, budget, total_tokens)


def with_sampling_decision(
    df: DataFrame, marginals: Sequence[Marginal], seed: int = 0
) -> DataFrame:
    """Add each row's sampling ``probability`` and a ``sampled`` flag.

    Sampling uses a hash of ``doc_id``, so the draw is identical across runs and for rows that share an ID.
    """
    uniform_draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / 2.0**53
    return _with_probability(df, marginals, ["doc_id"]).withColumn(
        "sampled", uniform_draw < F.col("probability")
    )


def with_profile(docs: DataFrame) -> DataFrame:
    """Add ``n_tokens``, the word count of ``text``, and a ``topic`` for a corpus without topic labels.

    The topic is a SimHash of the bag of longer words, using three fixed random hyperplanes, so
    texts with similar vocabulary tend to share a topic. Null or blank text gets zero tokens and topic 0.
    """
    temp_col = temp_column_name()
    profile = map_text_column(
        docs.sparkSession, "text", _compute_profiles, "n_tokens BIGINT, topic BIGINT"
    )
    fields = {field: F.col(temp_col)[field] for field in ("n_tokens", "topic")}
    return docs.withColumn(temp_col, profile).withColumns(fields).drop(temp_col)


def compute_mixing_decisions(
    docs: DataFrame,
    targets: Mapping[str, Target] = FLATTER_MIX,
    budget: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Return each document's levels, ``n_tokens``, ``probability`` and ``sampled`` flag. Scans the texts once."""
    profiles = materialize(with_profile(docs).select("doc_id", *targets, "n_tokens"))
    return with_sampling_decision(profiles, calibrate(profiles, targets, budget), seed)


def mix(
    docs: DataFrame,
    targets: Mapping[str, Target] = FLATTER_MIX,
    budget: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Return the documents that ``compute_mixing_decisions`` samples. Scans the texts twice without storing them.

    Duplicate rows all count and are kept or dropped together. Null is a level, texts are never truncated, and
    null or blank texts are sampled like any other. All columns pass through unchanged, including an existing
    ``topic``, which is ignored for sampling. Input with no rows or no words yields empty output.
    """
    temp_col = temp_column_name()
    profiles = with_profile(docs.withColumn(temp_col, F.struct("*")))
    return (
        with_sampling_decision(profiles, calibrate(profiles, targets, budget), seed)
        .filter("sampled")
        .select(f"{temp_col}.*")
    )


def _compute_profiles(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts.lower_cased(texts)
    is_content_word = pc.utf8_length(words.distinct).to_numpy() >= _CONTENT_WORD_CHARS
    hashes = words.hashes().view(np.int64)
    signs = (
        words.total(is_content_word * (2 * (hashes >> bit & 1) - 1)) > 0
        for bit in range(_TOPIC_BITS)
    )
    topics = sum(sign.astype(np.int64) << bit for bit, sign in enumerate(signs))
    return pa.StructArray.from_arrays([words.counts, topics], ["n_tokens", "topic"])


def _stringify_levels(target: Target) -> Target:
    """Cast weight keys, including numeric ones, to strings, since levels are compared as strings."""
    if not isinstance(target, Mapping):
        return target
    return {
        pa.scalar(level).cast(pa.string()).as_py(): float(weight)
        for level, weight in target.items()
    }


def _common_levels(
    cells: DataFrame, columns: Sequence[str], min_share: float
) -> dict[str, list[str]]:
    """Collect the levels with at least ``min_share`` of the tokens, at most ``1 / min_share`` per column."""
    min_tokens = cells.agg(F.greatest(F.sum("n_tokens") * min_share, F.lit(1))).scalar()
    grouped = cells.unpivot("n_tokens", columns, "column", "level").groupBy(
        "column", "level"
    )
    common_rows = (
        grouped.agg(F.sum("n_tokens").alias("size"))
        .filter(F.col("size") >= min_tokens)
        .dropna()
        .collect()
    )
    return {
        column: [row.level for row in common_rows if row.column == column]
        for column in columns
    }


def _collapse_rare_levels(
    cells: DataFrame, retained_levels: Mapping[str, list[str]]
) -> DataFrame:
    """Replace levels outside ``retained_levels`` with null, and add an empty cell for null and each retained level."""
    for column, levels in retained_levels.items():
        level_col = F.explode(F.lit([None, *levels]).cast("array<string>")).alias(
            column
        )
        cells = cells.withColumn(
            column, F.when(F.col(column).isin(levels), F.col(column))
        )
        cells = cells.unionByName(
            cells.sparkSession.range(1).select(level_col), allowMissingColumns=True
        )
    return cells


def _with_probability(
    df: DataFrame, marginals: Sequence[Marginal], salt_cols: Sequence[str]
) -> DataFrame:
    """Add ``probability``, the product of each row's factors capped at 1. ``salt_cols`` salt skewed levels."""
    levels = (
        F.col(marginal.column).cast("string").alias(f"level_{i}")
        for i, marginal in enumerate(marginals)
    )
    # Wrap the row in an array so columns of any name and type pass through the joins unchanged.
    keyed = df.select(
        F.array(F.struct("*")).alias("row"),
        F.xxhash64(*salt_cols).alias("lot"),
        *levels,
    )
    for i, marginal in enumerate(marginals):
        lookup = marginal.table.select("level", "factor").toDF(
            f"level_{i}", f"factor_{i}"
        )
        keyed = lookup_join(keyed, lookup, [f"level_{i}"], "left")
    factors = (
        F.coalesce(f"factor_{i}", F.lit(marginal.other_factor))
        for i, marginal in enumerate(marginals)
    )
    temp_col = temp_column_name()
    weighted = keyed.select(
        F.inline("row"), F.least(math.prod(factors), F.lit(1.0)).alias(temp_col)
    )
    return weighted.withColumn("probability", F.col(temp_col)).drop(temp_col)


def _fit_locally(
    cells: DataFrame, targets: Mapping[str, Target], budget: float
) -> list[Marginal]:
    cell_table = cells.toArrow().sort_by([(column, "ascending") for column in targets])
    encoded = [
        cell_table[column].combine_chunks().dictionary_encode(null_encoding="encode")
        for column in targets
    ]
    levels = [array.dictionary for array in encoded]
    codes = [array.indices.to_numpy() for array in encoded]
    tokens = cell_table["n_tokens"].to_numpy().astype(float)

    def sum_by_level(values: np.ndarray) -> list[np.ndarray]:
        return [
            np.bincount(code, values, len(level_names)).astype(float)
            for code, level_names in zip(codes, levels)
        ]

    weights = list(map(_weights, targets.values(), levels, sum_by_level(tokens)))
    eligible_tokens = tokens * math.prod(
        weight[code] > 0 for weight, code in zip(weights, codes)
    )
    allocations = [
        _allocate_budget(weight, capacity, budget * tokens.sum())
        for weight, capacity in zip(weights, sum_by_level(eligible_tokens))
    ]
    factors = _rake(tokens, codes, allocations)
    dimension_stats = zip(
        levels,
        sum_by_level(tokens),
        allocations,
        sum_by_level(tokens * _sampling_probabilities(factors, codes)),
        factors,
    )
    tables = [
        pa.table(list(stats), ["level", "available", "wanted", "expected", "factor"])
        for stats in dimension_stats
    ]
    other_factors = [
        pc.sum(stats["factor"].filter(stats["level"].is_null()), min_count=0).as_py()
        for stats in tables
    ]
    return list(
        map(
            Marginal,
            targets,
            map(cells.sparkSession.createDataFrame, tables),
            other_factors,
        )
    )


def _weights(target: Target, levels: pa.Array, available: np.ndarray) -> np.ndarray:
    if isinstance(target, Mapping):
        return np.array([target.get(level, 0.0) for level in levels.to_pylist()]) * (
            available > 0
        )
    return np.power(
        available, target, out=np.zeros_like(available), where=available > 0
    )


def _allocate_budget(
    weights: np.ndarray, capacity: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate the budget in proportion to the weights, capping each level at its capacity."""
    is_saturated = capacity == 0
    while not is_saturated.all():
        allocations = (
            (budget - capacity[is_saturated].sum())
            * weights
            / weights[~is_saturated].sum()
        )
        exceeds_capacity = ~is_saturated & (allocations > capacity)
        if not exceeds_capacity.any():
            return np.where(is_saturated, capacity, allocations)
        is_saturated |= exceeds_capacity
    return capacity


def _rake(
    tokens: np.ndarray, codes: Sequence[np.ndarray], allocations: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Fit factors by raking. Updates for under-target levels use only unsaturated cells, as the rest cannot grow."""
    factors = [(allocation > 0).astype(float) for allocation in allocations]
    for _ in range(_MAX_ITERATIONS):
        error = 0.0
        for factor, code, allocation in zip(factors, codes, allocations):
            probabilities = _sampling_probabilities(factors, codes)
            expected = np.bincount(code, tokens * probabilities, allocation.size)
            unsaturated = np.bincount(
                code, tokens * probabilities * (probabilities < 1), allocation.size
            )
            error = max(error, np.abs(expected - allocation).max(initial=0))
            scale = np.divide(
                allocation, expected, out=np.ones_like(allocation), where=expected > 0
            )
            np.divide(
                allocation - expected + unsaturated,
                unsaturated,
                out=scale,
                where=(allocation > expected) & (unsaturated > 0),
            )
            np.minimum(factor * scale, _MAX_FACTOR, out=factor)
        if error <= _TOLERANCE * tokens.sum():
            break
    return factors


def _sampling_probabilities(
    factors: Sequence[np.ndarray], codes: Sequence[np.ndarray]
) -> np.ndarray:
    return np.minimum(
        math.prod(factor[code] for factor, code in zip(factors, codes)), 1.0
    )


def _fit_in_spark(
    cells: DataFrame, targets: Mapping[str, Target], budget: float, total_tokens: float
) -> list[Marginal]:
    """Run the same algorithm as ``_fit_locally``, keeping the tables on the executors."""
    initial_marginals = [
        _build_marginal(column, _build_weight_table(cells, column, target))
        for column, target in targets.items()
    ]
    marginals = [
        _build_marginal(
            marginal.column,
            _build_allocation_table(
                _aggregate_expected_tokens(cells, initial_marginals, marginal),
                budget * total_tokens,
            ),
        )
        for marginal in initial_marginals
    ]
    shortfall = F.col("wanted") - F.col("expected")
    unsaturated = F.col("partial")
    scale = F.coalesce(
        F.when(shortfall > 0, F.try_divide(shortfall + unsaturated, unsaturated)),
        F.try_divide("wanted", "expected"),
        F.lit(1.0),
    )
    factor = F.least(F.col("factor") * scale, F.lit(_MAX_FACTOR))
    for _ in range(_MAX_ITERATIONS):
        for i, marginal in enumerate(marginals):
            marginals[i] = _build_marginal(
                marginal.column,
                _aggregate_expected_tokens(cells, marginals, marginal).withColumn(
                    "factor", factor
                ),
            )
        if all(
            marginal.table.filter(
                F.abs(shortfall) > _TOLERANCE * total_tokens
            ).isEmpty()
            for marginal in marginals
        ):
            break
    columns = ("level", "available", "wanted", "expected", "factor")
    return [
        replace(
            marginal,
            table=materialize(
                _aggregate_expected_tokens(cells, marginals, marginal).select(*columns)
            ),
        )
        for marginal in marginals
    ]


def _build_marginal(column: str, table: DataFrame) -> Marginal:
    table = materialize(table)
    return Marginal(
        column,
        table,
        sum((row.factor for row in table.filter("level IS NULL").collect()), 0.0),
    )


def _aggregate_expected_tokens(
    cells: DataFrame, marginals: Sequence[Marginal], marginal: Marginal
) -> DataFrame:
    """Recompute one dimension's ``expected`` tokens and ``partial``, the portion from cells with probability < 1."""
    expected_tokens = F.col("n_tokens") * F.col("probability")
    contributions = _with_probability(cells, marginals, cells.columns).select(
        F.col(marginal.column).alias("level"),
        expected_tokens.alias("expected"),
        F.when(F.col("probability") < 1, expected_tokens)
        .otherwise(0.0)
        .alias("partial"),
    )
    level_stats = marginal.table.drop("expected", "partial")
    agg_exprs = [
        F.sum(name).alias(name)
        for name in (*level_stats.drop("level").columns, "expected", "partial")
    ]
    return (
        level_stats.unionByName(contributions, allowMissingColumns=True)
        .groupBy("level")
        .agg(*agg_exprs)
    )


def _build_weight_table(cells: DataFrame, column: str, target: Target) -> DataFrame:
    """Compute each level's ``weight`` and initial ``factor``: 1 if the weight is positive, otherwise 0."""
    level_totals = cells.groupBy(F.col(column).alias("level")).agg(
        F.sum("n_tokens").cast("double").alias("available")
    )
    if isinstance(target, Mapping):
        target_weights = cells.sparkSession.createDataFrame(
            list(target.items()), "named STRING, given DOUBLE"
        )
        level_totals = level_totals.join(
            F.broadcast(target_weights),
            F.col("level").eqNullSafe(F.col("named")),
            "left",
        )
        weight = F.zeroifnull("given")
    else:
        weight = F.pow("available", F.lit(target))
    weight = F.when(F.col("available") > 0, weight).otherwise(0.0)
    return level_totals.select(
        "level",
        "available",
        weight.alias("weight"),
        (weight > 0).cast("double").alias("factor"),
    )


def _build_allocation_table(levels: DataFrame, budget: float) -> DataFrame:
    """Allocate the budget as in ``_allocate_budget``, using each level's ``expected`` tokens as its capacity."""
    levels = materialize(levels)
    capacity = F.col("expected")
    weight = F.col("weight")
    rate = 0.0
    while True:
        is_saturated = (capacity == 0) | (weight * rate > capacity)
        saturated_tokens, remaining_weight = levels.agg(
            F.zeroifnull(F.sum(F.when(is_saturated, capacity))),
            F.sum(F.when(~is_saturated, weight)),
        ).first()
        if (
            not remaining_weight
            or (budget - saturated_tokens) / remaining_weight <= rate
        ):
            break
        rate = (budget - saturated_tokens) / remaining_weight
    allocation = F.least(weight * rate, capacity)
    return levels.select(
        "level",
        "available",
        allocation.alias("wanted"),
        (allocation > 0).cast("double").alias("factor"),
    )

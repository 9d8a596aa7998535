"""Route incoming files to loaders and resolve each loader's columns against the file headers."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.frames import union_all
from rollbook.silver.activity import ACTIVITY_LOADER
from rollbook.silver.feedback import FEEDBACK_LOADER
from rollbook.silver.loader import Loader
from rollbook.silver.registrations import REGISTRATIONS_LOADER
from rollbook.silver.run_log import get_loaded_paths
from rollbook.silver.scores import SCORES_LOADER

LOADERS = (REGISTRATIONS_LOADER, SCORES_LOADER, ACTIVITY_LOADER, FEEDBACK_LOADER)


def override_loader(custom_loader: Loader) -> tuple[Loader, ...]:
    """Return the default loaders, with ``custom_loader`` replacing the one of the same name."""
    return tuple(
        custom_loader if loader.name == custom_loader.name else loader
        for loader in LOADERS
    )


def is_routed(loaders: Sequence[Loader] = LOADERS) -> Column:
    """Return whether a file is routed to any of the loaders."""
    return reduce(or_, (loader.receives() for loader in loaders))


def map_matching_loaders(
    loaders: Sequence[Loader], build_fields: Callable[[Loader], Sequence[Column]]
) -> Column:
    """Return an array with one struct per matching loader, holding its name and ``build_fields(loader)``."""
    entries = (
        F.when(
            loader.receives(),
            F.struct(F.lit(loader.name).alias("loader"), *build_fields(loader)),
        )
        for loader in loaders
    )
    return F.array_compact(F.array(*entries))


def routes(
    files_df: DataFrame, run_log: DataFrame, loaders: Sequence[Loader] = LOADERS
) -> DataFrame:
    """Return one row per file and matching loader, with the action the next load will take.

    Activity exports are matched by file name alone, so a file can match two loaders.
    """
    loaded_df = get_loaded_paths(run_log).withColumn("loaded", F.lit(True))
    action = (
        F.when(F.col("loader").isNull(), "ignore")
        .when(F.col("loaded"), "already_loaded")
        .when(F.col("is_own"), "load")
        .otherwise("skip")
    )
    matching_loaders = map_matching_loaders(
        loaders, lambda loader: [loader.layout.has_path().alias("is_own")]
    )
    return (
        files_df.join(loaded_df, "source_file", "left")
        .select("source_file", "loaded", F.inline_outer(matching_loaders))
        .select(
            "source_file",
            F.coalesce("loader", F.lit("none")).alias("loader"),
            action.alias("action"),
        )
    )


def resolve_loader_columns(
    files_df: DataFrame, loaders: Sequence[Loader] = LOADERS
) -> DataFrame:
    """Return the header position and name matched to each loader column in every readable file."""

    def resolve_columns(loader: Loader) -> DataFrame:
        layout = loader.layout
        positions_by_role = F.map_from_arrays(
            F.lit(list(layout.roles)), layout.positions()
        )
        readable_df = layout.readable(files_df).withColumn(
            "accepted", layout.accepts_header()
        )
        return readable_df.select(
            "source_file",
            F.lit(loader.name).alias("loader"),
            F.explode(positions_by_role).alias("column_role", "header_position"),
            "header",
            "accepted",
        )

    return union_all(map(resolve_columns, loaders)).select(
        "source_file",
        "loader",
        "column_role",
        "header_position",
        F.get("header", "header_position").alias("header_name"),
        "accepted",
    )

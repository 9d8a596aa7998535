"""Export layouts: landing paths and column matching rules that tolerate schema drift."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import sql_literals, strip, replace_literal

_SNAKE_HEADER = "transform(lower_header, name -> replace(name, ' ', '_'))"


class ColumnMatcher(NamedTuple):
    """SQL expressions over a cleaned header for a column's zero-based position (null if absent) and presence."""

    position: str
    present: str


def match_exact(*names: str) -> ColumnMatcher:
    """Match the first of ``names`` found in the header, using the leftmost column if it is duplicated."""
    return _match_by_name("header", names)


def match_ignore_case(*names: str) -> ColumnMatcher:
    """Like ``match_exact``, but case-insensitive."""
    return _match_by_name("lower_header", [name.lower() for name in names])


def match_snake_case(*names: str) -> ColumnMatcher:
    """Like ``match_ignore_case`` for snake_case names, treating spaces in the header as underscores."""
    return _match_by_name(_SNAKE_HEADER, names)


def match_substring(*substrings: str, but_not: str | None = None) -> ColumnMatcher:
    """Match the leftmost column whose lowercased name contains any of ``substrings`` and not ``but_not``."""
    predicate = " OR ".join(
        f"contains(name, {sql_literals(substring)})" for substring in substrings
    )
    if but_not:
        predicate = f"({predicate}) AND NOT contains(name, {sql_literals(but_not)})"
    return ColumnMatcher(
        _first_position(f"transform(lower_header, name -> {predicate})", ["true"]),
        f"exists(lower_header, name -> {predicate})",
    )


def _match_by_name(header_sql: str, names: Sequence[str]) -> ColumnMatcher:
    return ColumnMatcher(
        _first_position(header_sql, map(sql_literals, names)),
        f"arrays_overlap({header_sql}, array({sql_literals(*names)}))",
    )


def _first_position(array_sql: str, candidates: Iterable[str]) -> str:
    positions_sql = ", ".join(
        f"nullif(array_position({array_sql}, {value}), 0)" for value in candidates
    )
    return f"int(coalesce({positions_sql}) - 1)"


def with_clean_header(files: DataFrame) -> DataFrame:
    """Trim the names in ``header`` and add a lowercased copy as ``lower_header``."""

    def clean_name(name: Column) -> Column:
        return F.coalesce(
            replace_literal(strip(name), "\N{NO-BREAK SPACE}", " "), F.lit("")
        )

    return files.withColumn("header", F.transform("header", clean_name)).selectExpr(
        "*", "transform(header, name -> lower(name)) AS lower_header"
    )


@dataclass(frozen=True, eq=False)
class Layout:
    """An export type, defined by its landing paths and a column matcher for each role (logical column).

    ``at_path`` is a SQL predicate on ``source_file``. A header is accepted if it matches all of ``needs``
    (every role by default), but rejected if it also matches all of a non-empty ``unless``.
    """

    at_path: str
    roles: Mapping[str, ColumnMatcher]
    needs: Sequence[ColumnMatcher] | None = None
    unless: Sequence[ColumnMatcher] = ()

    def has_path(self) -> Column:
        return F.expr(self.at_path)

    def accepts_header(self) -> Column:
        required = self.roles.values() if self.needs is None else self.needs
        exclusion_sql = f" AND NOT ({_all_present(self.unless)})" if self.unless else ""
        return F.expr(_all_present(required) + exclusion_sql)

    def positions(self) -> Column:
        """Return each role's position in the cleaned header, in role order."""
        positions_sql = ", ".join(matcher.position for matcher in self.roles.values())
        return F.expr(f"CAST(array({positions_sql}) AS ARRAY<INT>)")

    def readable(self, files: DataFrame) -> DataFrame:
        """Select the files that match this layout's path and have a header, and clean their headers."""
        return with_clean_header(
            files.filter(self.has_path()).filter("header IS NOT NULL")
        )

    def any_header(self, *roles: str) -> Layout:
        """Return a layout with the same paths, only the given roles and no header validation."""
        return Layout(
            self.at_path, {role: self.roles[role] for role in roles}, needs=()
        )


def _all_present(matchers: Iterable[ColumnMatcher]) -> str:
    return " AND ".join(matcher.present for matcher in matchers) or "true"

"""Definitions shared by the four Silver loaders."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.bronze.exports import Exports
from rollbook.bronze.layouts import Layout
from rollbook.silver.run_log import SKIPPED
from rollbook.sources.tables import REJECTS, Table

INVALID_EMAIL = "invalid_email"
INCOMPLETE = "incomplete"
DUPLICATE = "duplicate"

# A row's lineage and raw values, needed to quarantine it if it is rejected.
SOURCE_COLUMNS = ("source_file", "row_idx", "cells")


@dataclass(frozen=True, eq=False)
class Loader:
    """Configuration for loading one type of export into a Silver table.

    ``transform`` returns one row per input row of the accepted files, with the ``SOURCE_COLUMNS``,
    the table's columns, and a ``reject_reason`` that is null for valid rows.

    A file that fails header validation is logged with ``refusal_status`` and ``refusal_message``.
    ``watches`` is an optional, broader path filter. Files that match it but not the layout's filter
    are logged as skipped, with ``hand_over_message``.
    """

    name: str
    layout: Layout
    table: Table
    transform: Callable[[Exports], DataFrame]
    refusal_status: str = SKIPPED
    refusal_message: str | None = None
    watches: str | None = None
    hand_over_message: str | None = None

    @property
    def rejects_table(self) -> Table:
        return REJECTS[self.name]

    def receives(self) -> Column:
        return F.expr(self.watches or self.layout.at_path)

"""Input to the cleaner: the cell grids of multiple editions and their dataset specs."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from rxlists.operators.common.joins import salted_join
from rxlists.sources.scratch import stage_as_parquet
from rxlists.sources.workbooks import decode_workbooks
from rxlists.specs import DatasetSpec, spec_table


@dataclass(frozen=True)
class Grid:
    """Editions as rows of cells. An edition is one workbook, or one archived issue of a list.

    Attributes:
        edition_key: The columns that identify an edition.
        lists: The ``raw_name`` used to look up an edition's specs, and its read ``error``, if any.
            One row per edition, or one per source for an archive.
        rows: The editions' ``sheet``, ``row_idx`` and ``cells``. Blank rows may be absent.
        has_copies: Whether ``rows`` may contain duplicates from repeated loads.
        specs: The dataset specs. Each applies to every edition with a matching ``raw_name``.
    """

    edition_key: Sequence[str]
    lists: DataFrame
    rows: DataFrame
    has_copies: bool
    specs: Sequence[DatasetSpec]

    @property
    def key(self) -> list[str]:
        """The key columns of an (edition, spec) pair, which is the unit of cleaning."""
        return [*self.edition_key, "dataset"]

    @property
    def is_archive(self) -> bool:
        """Whether editions must be derived from ``rows`` because ``lists`` lacks the full key."""
        return not set(self.edition_key) <= set(self.lists.columns)

    @cached_property
    def spec_table(self) -> DataFrame:
        return spec_table(self.rows.sparkSession, self.specs)

    def assignments(self, seen: DataFrame | None = None) -> DataFrame:
        """Return one row per edition and applicable spec.

        For an archive, edition keys come from ``rows``, or from ``seen`` if given: a smaller
        DataFrame that must cover every edition.
        """
        editions = self.lists
        if self.is_archive:
            edition_keys = (
                (self.rows if seen is None else seen)
                .select(*self.edition_key)
                .distinct()
            )
            editions = salted_join(
                edition_keys, self.lists, ["source_id"], spread_by=["fetched_at"]
            )
        return editions.join(self.spec_table, "raw_name")

    def data_rows(self) -> DataFrame:
        """Return the rows below each spec's header with its ``dataset``, including duplicates."""
        sheets = self.spec_table.select("dataset", "sheet", "header_row")
        rows = self.rows.join(sheets, "sheet").filter("row_idx > header_row")
        return rows.select(*self.key, "row_idx", "cells")


def build_archive_grid(
    sheet_rows: DataFrame, catalog: DataFrame, specs: Sequence[DatasetSpec]
) -> Grid:
    """Build a grid from the archived editions of sources that are still in the catalog."""
    lists = catalog.select(
        "source_id", "raw_name", lit(None).cast("string").alias("error")
    )
    return Grid(
        ["source_id", "fetched_at"], lists, sheet_rows, has_copies=True, specs=specs
    )


def build_workbook_grid(
    workbooks: DataFrame, specs: Sequence[DatasetSpec], key: str = "file_id"
) -> Grid:
    """Build a grid from the sheets named in ``specs``, staging them so each is decoded only once."""
    decoded = stage_as_parquet(
        decode_workbooks(
            workbooks.select(key, "raw_name", "content"),
            sheets={spec.sheet for spec in specs},
            check_other_sheets=True,
        )
    )
    editions = decoded.filter("sheet IS NULL").select(key, "raw_name", "error")
    rows = decoded.filter("sheet IS NOT NULL").select(key, "sheet", "row_idx", "cells")
    return Grid([key], editions, rows, has_copies=False, specs=specs)

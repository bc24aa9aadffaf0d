"""Ledgers that track which rows of each monthly source file a stored table includes.

A ledger holds a trip count and checksum per file month and pickup month, so its size is bounded by the
calendar. Comparing two ledgers identifies new or re-downloaded files and the pickup months they affect.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcast.columns import FILE_MONTH, PICKUP, ZONE
from curbcast.functions.wallclock import month_start
from curbcast.session import run_concurrently
from curbcast.sources import files
from curbcast.sources.inputs import (
    TRIPS_WITH_FILE_MONTH,
    InputTable,
    rename_trip_columns,
    get_yearly_paths,
)
from curbcast.sources.tables import Partitions
from curbcast.sources.workspace import Workspace

Month = date | None

# Sentinel for entries with an update in progress, so the next run detects them as changed.
DIRTY_ENTRY = (-1, 0)


@dataclass(frozen=True)
class Ledger:
    """Row counts and checksums keyed by file month and pickup month."""

    entries: dict[tuple[Month, Month], tuple[int, int]]

    @classmethod
    def of(cls, trips: DataFrame) -> Ledger:
        checksum = F.sum(F.hash(PICKUP, F.col(ZONE).cast("string")))
        rows = (
            trips.groupBy(FILE_MONTH, month_start(PICKUP))
            .agg(F.count("*"), checksum)
            .collect()
        )
        return cls({row[:2]: row[2:] for row in rows})

    @classmethod
    def from_json(cls, records: Iterable[list]) -> Ledger:
        """Build a ledger from JSON records, summing duplicate keys so that multiple ledgers can be merged."""
        entries = {}
        for *months, n_rows, checksum in records:
            key = tuple(
                date.fromisoformat(month) if month else None for month in months
            )
            previous_count, previous_checksum = entries.get(key, (0, 0))
            entries[key] = previous_count + n_rows, previous_checksum + checksum
        return cls(entries)

    def to_json(self) -> list[list]:
        return sorted(
            [str(file_month or ""), str(month or ""), *stats]
            for (file_month, month), stats in self.entries.items()
        )

    @property
    def file_months(self) -> set[Month]:
        return {file_month for file_month, _ in self.entries}

    @property
    def pickup_months(self) -> set[Month]:
        return {month for _, month in self.entries}

    def only(self, file_months: Partitions) -> Ledger:
        return Ledger(
            {key: stats for key, stats in self.entries.items() if key[0] in file_months}
        )

    def amended(self, other: Ledger) -> Ledger:
        return Ledger(self.entries | other.entries)

    def differences(self, other: Ledger) -> Ledger:
        """Return the entries that differ between the two ledgers, each marked as dirty."""
        return Ledger(
            {
                key: DIRTY_ENTRY
                for key, _ in self.entries.items() ^ other.entries.items()
            }
        )


def read_stored_ledger(workspace: Workspace, name: str) -> Ledger:
    return Ledger.from_json(workspace.state(name)["ledger"])


def landed_ledger(workspace: Workspace, years: Iterable[int] | None = None) -> Ledger:
    """Return the ledger of the data directory. Each yearly table's ledger is cached until its files change."""
    spark = workspace.spark
    paths = get_yearly_paths(workspace.spark, workspace.data_dir)

    def load_year_records(year: int) -> list[list]:
        table = InputTable(files.base_name(paths[year]), TRIPS_WITH_FILE_MONTH.schema)
        cache_path = workspace.path(f"_ledgers/{workspace.fingerprint([table])}.json")
        if not files.exists(spark, cache_path):
            files.write_json_atomic(
                spark,
                cache_path,
                Ledger.of(
                    rename_trip_columns(table.read(spark, workspace.data_dir))
                ).to_json(),
            )
        return files.read_json(spark, cache_path)

    yearly_records = run_concurrently(
        spark, load_year_records, paths if years is None else years
    )
    return Ledger.from_json(record for records in yearly_records for record in records)

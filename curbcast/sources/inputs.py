"""Input tables in a data directory, each read with an explicit schema.

An explicit schema skips schema inference from Parquet footers. Columns outside it are never decoded, so
their types may drift from file to file.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.columns import FILE_MONTH, PICKUP, ZONE
from curbcast.session import run_concurrently
from curbcast.sources import files

Group = TypeVar("Group")

# Column names of the pickup time and pickup zone in the raw trip files.
RAW_PICKUP = "tpep_pickup_datetime"
RAW_ZONE = "pulocationid"

# File name template for downloaded trip files. Takes the month as YYYY-MM.
MONTHLY_FILE_NAME = "yellow_tripdata_%s.parquet"

# Year of the trip table that the mirror duplicates.
MIRRORED_YEAR = 2022


@dataclass(frozen=True)
class InputTable:
    """A Parquet input, defined by a glob within the data directory and the schema of the columns that jobs use."""

    pattern: str
    schema: str

    def path(self, data_dir: str) -> str:
        return f"{str(data_dir).rstrip('/')}/{self.pattern}"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return read_with_schema(spark, self.path(data_dir), self.schema)


TRIPS = InputTable(
    "trips_[0-9][0-9][0-9][0-9].parquet",
    f"{RAW_PICKUP} timestamp_ntz, {RAW_ZONE} bigint",
)
TRIPS_WITH_FILE_MONTH = InputTable(TRIPS.pattern, f"{TRIPS.schema}, {FILE_MONTH} date")
MIRROR = InputTable("mirror_trips.parquet", f"{PICKUP} timestamp_ntz, {ZONE} bigint")
ZONES = InputTable("zones.parquet", "zone_id bigint, zone_name string, borough string")
WEATHER = InputTable(
    "weather_daily.parquet", "stn string, obs_date date, temp double, prcp double"
)
LISTINGS = InputTable(
    "landing_files.parquet",
    "file_name string, size_bytes bigint, listed_at timestamp_ntz",
)
HOLIDAYS = InputTable(
    "holidays.parquet",
    "region string, primary_date date, preholiday_days bigint, postholiday_days bigint",
)
REQUESTS = InputTable(
    "demand_requests.parquet",
    "request_id bigint, requested_at timestamp_ntz, zone_id bigint, target_date date, target_hour bigint",
)


def read_with_schema(spark: SparkSession, pattern: str, schema: str) -> DataFrame:
    """Read only the columns in ``schema`` from every matching Parquet file."""
    return spark.read.schema(schema).parquet(pattern)


def rename_trip_columns(raw_trips: DataFrame) -> DataFrame:
    """Rename the raw trip columns to the library's standard names.

    The zone stays numeric, so aggregation casts it to string once per group instead of once per trip.
    """
    return raw_trips.withColumnsRenamed({RAW_PICKUP: PICKUP, RAW_ZONE: ZONE})


def read_trips(
    spark: SparkSession, data_dir: str, years: Iterable[int] | None = None
) -> DataFrame:
    """Read pickup time, zone and file month from the yearly trip tables, optionally limited to ``years``."""
    if years is None:
        return rename_trip_columns(TRIPS_WITH_FILE_MONTH.read(spark, data_dir))
    paths = get_yearly_paths(spark, data_dir)
    return rename_trip_columns(
        spark.read.schema(TRIPS_WITH_FILE_MONTH.schema).parquet(
            *[paths[year] for year in years]
        )
    )


def get_yearly_paths(spark: SparkSession, data_dir: str) -> dict[int, str]:
    """Return the path of each yearly trip table, keyed by year in ascending order."""
    paths = files.glob_paths(spark, TRIPS.path(data_dir))
    if not paths:
        raise FileNotFoundError(f"no yearly trip tables match {TRIPS.path(data_dir)}")
    return {
        int(re.search(r"\d{4}", files.base_name(path)).group()): path for path in paths
    }


def load_file_groups(
    spark: SparkSession, patterns: Mapping[Group, str]
) -> dict[Group, DataFrame]:
    """Read each group of files with its own inferred schema, to avoid type conflicts between groups."""
    dfs = run_concurrently(
        spark, lambda pattern: spark.read.parquet(pattern), patterns.values()
    )
    return dict(zip(patterns, dfs))


def read_yearly_trips(spark: SparkSession, data_dir: str) -> dict[int, DataFrame]:
    """Read each yearly trip table with all its columns and their original types."""
    return load_file_groups(spark, get_yearly_paths(spark, data_dir))


def list_downloads(spark: SparkSession, download_dir: str) -> DataFrame:
    """List the files currently in the download directory, in the ``LISTINGS`` schema, without opening them."""
    entries = spark.read.format("binaryFile").load(download_dir)
    return entries.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.localtimestamp().alias("listed_at"),
    )


def read_downloads(spark: SparkSession, download_dir: str) -> dict[int, DataFrame]:
    """Read the downloaded monthly files into one DataFrame per year, parsing ``file_month`` from the file names.

    A column whose type changes within a year is widened to a common type.
    """
    paths = files.glob_paths(
        spark,
        f"{download_dir}/{MONTHLY_FILE_NAME % '[0-9][0-9][0-9][0-9]-{0[1-9],1[0-2]}'}",
    )
    if not paths:
        raise FileNotFoundError(f"no monthly trip files in {download_dir}")
    paths_by_month = {
        datetime.strptime(
            files.base_name(path), MONTHLY_FILE_NAME % "%Y-%m"
        ).date(): path
        for path in paths
    }
    trips_by_year: dict[int, DataFrame] = {}
    for month, df in load_file_groups(spark, paths_by_month).items():
        month_trips = df.withColumn(FILE_MONTH, F.lit(month))
        year_trips = trips_by_year.get(month.year)
        trips_by_year[month.year] = (
            month_trips
            if year_trips is None
            else year_trips.unionByName(month_trips, allowMissingColumns=True)
        )
    return trips_by_year


def define_external_table(
    spark: SparkSession, name: str, pattern: str, schema: str
) -> DataFrame:
    """Create or replace an external catalog table over existing files. No data is copied or deleted."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is not an external table, so replacing it could lose data"
            )
        spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": name})
    table_schema = spark.read.schema(schema).parquet(pattern).schema
    return spark.catalog.createTable(
        name, path=pattern, source="parquet", schema=table_schema
    )

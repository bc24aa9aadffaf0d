"""Helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicFrame

from curbcast.columns import COUNT, HOUR, PICKUP, ZONE
from curbcast.sources.inputs import HOLIDAYS
from curbcast.sources.tables import PartitionedTable
from curbcast.timeline import ONE_HOUR

parse_ts = datetime.fromisoformat


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            # Parquet statistics exclude NaN, and DuckDB relies on them unless can_have_nan is set.
            connection.sql(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}', can_have_nan = true)"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types, nulls and values match, ignoring row order and comparing floats with a tolerance."""
    left, right = (
        _sort_table(side.toArrow() if isinstance(side, DataFrame) else side)
        for side in (actual, expected)
    )
    assert [(f.name, f.type) for f in left.schema] == [
        (f.name, f.type) for f in right.schema
    ]
    assert left.num_rows == right.num_rows
    for name in left.column_names:
        if pa.types.is_floating(left[name].type):
            assert left[name].is_null().equals(right[name].is_null()), name
            np.testing.assert_allclose(
                left[name].to_numpy(), right[name].to_numpy(), 1e-9, 1e-11, err_msg=name
            )
        else:
            assert left[name].equals(right[name]), name


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def to_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values(list(sort_cols), ignore_index=True) if sort_cols else pdf


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def make_trips_df(
    spark: SparkSession, *trips: tuple[str | None, int | None]
) -> DataFrame:
    rows = [(time and parse_ts(time), zone) for time, zone in trips]
    return spark.createDataFrame(rows, f"{PICKUP} timestamp_ntz, {ZONE} bigint")


def make_panel_df(
    spark: SparkSession, start: datetime, series: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Build a dense panel of hourly counts per zone, beginning at ``start``."""
    columns = {
        ZONE: [zone for zone, counts in series.items() for _ in counts],
        HOUR: [
            start + i * ONE_HOUR
            for counts in series.values()
            for i in range(len(counts))
        ],
        COUNT: np.concatenate(list(series.values())).astype("int64"),
    }
    return spark.createDataFrame(
        pa.table(columns), f"{ZONE} string, {HOUR} timestamp_ntz, {COUNT} bigint"
    )


def make_holidays_df(spark: SparkSession, *holidays: tuple) -> DataFrame:
    rows = [
        (region, day and parse_ts(day).date(), before, after)
        for region, day, before, after in holidays
    ]
    return spark.createDataFrame(rows, HOLIDAYS.schema)


def rmse(actual, forecast) -> float:
    return float(
        np.sqrt(np.mean((np.asarray(actual, float) - np.asarray(forecast, float)) ** 2))
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString().split("== Initial Plan ==")[0]


@contextmanager
def frames_computed() -> Iterator[list[DataFrame]]:
    """Capture every DataFrame that is written, checkpointed, counted or collected inside the context."""
    computed_dfs = []

    def spy_on(action):
        def wrapper(target, *args, **kwargs):
            computed_dfs.append(
                target._df if isinstance(target, DataFrameWriter) else target
            )
            return action(target, *args, **kwargs)

        return wrapper

    actions = [
        (ClassicFrame, name) for name in ("checkpoint", "count", "collect", "toArrow")
    ]
    with ExitStack() as patches:
        for cls, name in [*actions, (DataFrameWriter, "parquet")]:
            patches.enter_context(patch.object(cls, name, spy_on(getattr(cls, name))))
        yield computed_dfs


@contextmanager
def sound_plans(max_trip_scans: float = math.inf) -> Iterator[None]:
    """Validate the physical plans of all DataFrames computed inside the context.

    Fail on a Cartesian product, a nested loop join, a row-at-a-time Python UDF,
    or more than ``max_trip_scans`` scans of the raw trips.
    """
    with frames_computed() as computed_dfs:
        yield
    plans = [
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
        for df in computed_dfs
    ]
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", "".join(plans)
    )
    n_scans = len(find_trip_scans("".join(plans)))
    assert n_scans <= max_trip_scans, f"{n_scans} scans of the raw trips"


def find_trip_scans(plan: str) -> list[str]:
    return re.findall(
        r"FileScan parquet \[(tpep_pickup_datetime.*?)\]", re.sub(r"#\d+L?", "", plan)
    )


def list_data_files(table_dir: str | Path) -> set[Path]:
    """Return the relative paths of a table's Parquet files, excluding metadata directories."""
    relative_paths = (
        path.relative_to(table_dir) for path in Path(table_dir).rglob("*.parquet")
    )
    return {path for path in relative_paths if not str(path).startswith(("_", "."))}


@contextmanager
def stopped_while_publishing(after: int = 0) -> Iterator[None]:
    """Allow ``after`` publishes, then simulate a crash once the next change is staged but not yet published."""
    original_replace = PartitionedTable.replace_partitions
    call_counter = count()

    def publish_or_fail(table: PartitionedTable, *args) -> None:
        if next(call_counter) >= after:
            raise InterruptedError
        original_replace(table, *args)

    with patch.object(
        PartitionedTable, "replace_partitions", publish_or_fail
    ), pytest.raises(InterruptedError):
        yield


def backdate_files(*paths: Path, days: int = 90) -> None:
    """Backdate modification times to simulate files that were moved in with their original mtime."""
    mtime = (datetime.now() - timedelta(days=days)).timestamp()
    for path in paths:
        os.utime(path, (mtime, mtime))


def delete_last_commits(output_dir: Path) -> None:
    """Delete each streaming checkpoint's latest commit to simulate a crash just before the last batch commits."""
    commit_dirs = list(output_dir.rglob("commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(
            int(path.name) for path in commit_dir.iterdir() if path.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commit_dir / name).unlink(missing_ok=True)

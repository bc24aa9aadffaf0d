import shutil
from datetime import date

import pytest
from pyspark.sql import functions as F

from curbcast.columns import PICKUP, ZONE
from curbcast.operators.trips import normalize_events
from curbcast.session import tuned
from curbcast.sources.layouts import scan_time_range, trip_table
from curbcast.sources.model_store import ModelStore
from curbcast.sources.tables import IntegrityError, materialize, require_equal
from curbcast.timeline import Span
from tests.support import (
    parse_ts,
    list_data_files,
    stopped_while_publishing,
    make_trips_df,
    collect_sorted_tuples,
)

THREE_DAY_TRIPS = [
    ("2024-01-01 08:00", 1),
    ("2024-01-02 08:00", 2),
    ("2024-01-02 20:00", 3),
    ("2024-01-03 08:00", 4),
]


@pytest.fixture
def table(spark, tmp_path):
    stored_table = trip_table(spark, str(tmp_path / "trips"))
    stored_table.replace(
        normalize_events(make_trips_df(spark, *THREE_DAY_TRIPS, (None, 5)))
    )
    return stored_table


def collect_zone_ids(df) -> list[int]:
    return sorted(int(row[ZONE]) for row in df.collect())


def test_missing_table_reads_as_empty(spark, tmp_path):
    df = trip_table(spark, str(tmp_path / "absent")).read()
    assert (df.columns[0], df.count()) == (PICKUP, 0)


def test_replace_removes_stale_partitions_in_dynamic_overwrite_mode(
    spark, table, tmp_path
):
    replacement_df = normalize_events(make_trips_df(spark, ("2025-05-05 05:00", 9)))
    with tuned(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        materialize(table.read(), str(tmp_path / "copy"), [table.partition])
        assert collect_zone_ids(
            materialize(replacement_df, str(tmp_path / "copy"), [table.partition])
        ) == [9]
        assert collect_zone_ids(table.replace(replacement_df)) == [9]


def test_range_scan_prunes_date_partitions(table, tmp_path):
    for path in list_data_files(table.path):
        if "2024-01-02" not in str(path):
            # Corrupt the file so that any attempt to read it fails.
            (tmp_path / "trips" / path).write_bytes(b"not parquet")
    assert collect_zone_ids(
        scan_time_range(table.read(), Span.of("2024-01-02 08:00", "2024-01-02 20:00"))
    ) == [2]
    assert collect_zone_ids(
        scan_time_range(table.read(), Span.of("2024-01-02", "2024-01-03"))
    ) == [2, 3]


def test_rewrite_can_empty_partitions_including_null_partition(table):
    affected_partitions = {date(2024, 1, 1), date(2024, 1, 2), None}
    table.rewrite(
        table.read(affected_partitions).filter(F.col(ZONE) == "3"),
        emptied=affected_partitions,
    )
    assert collect_zone_ids(table.read()) == [3, 4]


def test_merge_interrupted_mid_commit_is_recovered_and_applied_once(
    spark, table, tmp_path
):
    updates_df = normalize_events(make_trips_df(spark, ("2024-01-02 09:00", 6)))
    with stopped_while_publishing():
        table.merge(
            updates_df, lambda existing_df, new_df: existing_df.union(new_df), "extra"
        )
    shutil.rmtree(tmp_path / "trips" / "pickup_date=2024-01-02")

    assert not table.merge(
        updates_df, lambda existing_df, new_df: existing_df.union(new_df), "extra"
    )
    assert collect_zone_ids(table.read()) == [1, 2, 3, 4, 5, 6]


def test_append_does_not_commit_orphaned_files_from_killed_append(
    spark, table, tmp_path
):
    table_dir = tmp_path / "trips"
    orphaned_task_dir = (
        table_dir / "_temporary" / "0" / "task_202401010000_0001_m_000000"
    )
    shutil.copytree(
        table_dir / "pickup_date=2024-01-01",
        orphaned_task_dir / "pickup_date=2024-02-02",
    )
    table.append(normalize_events(make_trips_df(spark, ("2024-02-02 09:00", 6))))
    assert collect_zone_ids(table.read()) == [1, 2, 3, 4, 5, 6]


def test_skewed_date_partition_is_written_by_multiple_tasks(spark, tmp_path):
    pickup_ts = F.expr(
        "timestamp_ntz '2024-01-01 00:00:00' + make_dt_interval(if(id % 10 = 0, 1, 0), 0, 0, id % 86400)"
    )
    trips_df = spark.range(200_000, numPartitions=8).select(
        pickup_ts.alias(PICKUP), F.col("id").alias(ZONE)
    )
    table = trip_table(spark, str(tmp_path / "trips"))
    with tuned(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "400k"}):
        assert table.replace(normalize_events(trips_df)).count() == 200_000
    assert sum("2024-01-01" in str(path) for path in list_data_files(table.path)) > 2


def test_model_name_resolves_to_latest_successfully_saved_version(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.current("rates")
    for pickup in ("2024-01-01 00:00", "2024-03-10 02:30"):
        store.save_table("rates", make_trips_df(spark, (pickup, 1)))

    def fail_after_partial_write(model_dir: str) -> None:
        spark.range(1).write.parquet(f"{model_dir}/zones")
        raise InterruptedError

    with pytest.raises(InterruptedError):
        store.save("rates", fail_after_partial_write, {})
    assert collect_sorted_tuples(store.load_table("rates")) == [
        (parse_ts("2024-03-10 02:30"), 1)
    ]


def test_require_equal_reports_actual_and_expected_values():
    with pytest.raises(IntegrityError, match="rows: found 1, expected 2"):
        require_equal("rows", 1, 2)

import shutil

import pyarrow as pa
import pytest

from curbcast.plans import ingest, quality
from curbcast.timeline import Span
from tests.awkward_data import TIMESTAMP_TYPE, write_table
from tests.support import (
    assert_same_rows,
    parse_ts,
    list_data_files,
    collect_sorted_tuples,
)


def test_landing_audit_reports_and_persists_missing_and_partial_months(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for month, size in {"2022-11": 1_000_000, "2022-12": 10, "2023-01": 0}.items():
        (landing_dir / f"yellow_tripdata_{month}.parquet").write_bytes(bytes(size))

    audit_df = ingest.landing_audit(
        spark,
        tmp_path,
        span=Span.of("2022-11-01", "2023-03-01"),
        landing_dir=str(landing_dir),
        output_dir=tmp_path,
    )
    expected_gaps = [
        ("2022-12", "partial"),
        ("2023-01", "missing"),
        ("2023-02", "missing"),
    ]
    assert collect_sorted_tuples(audit_df.select("expected_month", "status")) == [
        ("2022-11", "ok"),
        *expected_gaps,
    ]
    assert (
        collect_sorted_tuples(spark.read.parquet(str(tmp_path / "months_to_fetch")))
        == expected_gaps
    )


def test_months_to_fetch_uses_only_latest_listing(spark, awkward_dir, tmp_path):
    ingest.landing_audit(spark, awkward_dir, output_dir=tmp_path)
    months_to_fetch = collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "months_to_fetch"))
    )
    assert (len(months_to_fetch), months_to_fetch[0]) == (51, ("2022-02", "partial"))


def test_reloading_one_year_leaves_other_years_unchanged(spark, awkward_dir, tmp_path):
    initial_report = ingest.raw_yearly_load(
        spark, awkward_dir, output_dir=tmp_path
    ).toArrow()
    files_before = list_data_files(tmp_path / "raw")
    assert_same_rows(
        ingest.raw_yearly_load(spark, awkward_dir, years=[2024], output_dir=tmp_path),
        initial_report,
    )
    assert {
        path.parts[0] for path in files_before ^ list_data_files(tmp_path / "raw")
    } == {"trips_2024.parquet"}


def test_raw_yearly_load_handles_schema_drift_in_landing_files(spark, tmp_path):
    types_by_month = {
        "2022-12": (pa.int64(), pa.int64()),
        "2023-01": (pa.int64(), pa.float64()),
        "2023-02": 2 * (pa.int32(),),
    }
    for month, (zone_type, passenger_type) in types_by_month.items():
        column_types = {
            "tpep_pickup_datetime": TIMESTAMP_TYPE,
            "PULocationID": zone_type,
            "passenger_count": passenger_type,
        }
        write_table(
            tmp_path,
            f"yellow_tripdata_{month}",
            [(parse_ts(f"{month}-05"), 237, 1)],
            **column_types,
        )

    report_df = ingest.raw_yearly_load(
        spark, tmp_path, landing_dir=str(tmp_path), output_dir=tmp_path
    )
    assert [
        (str(month), dtype)
        for month, dtype in collect_sorted_tuples(
            report_df.select("file_month", "passenger_type")
        )
    ] == [
        ("2022-12-01", "bigint"),
        ("2023-01-01", "double"),
        ("2023-02-01", "double"),
    ]
    assert collect_sorted_tuples(quality.monthly_coverage(spark, tmp_path / "raw")) == [
        (2022, 12, 1),
        (2023, 1, 1),
        (2023, 2, 1),
    ]
    with pytest.raises(ValueError, match="their own source"):
        ingest.raw_yearly_load(spark, tmp_path / "raw", output_dir=tmp_path)


def test_yearly_input_can_be_directory_of_monthly_files(spark, awkward_dir, tmp_path):
    for year in range(2022, 2027):
        (tmp_path / f"trips_{year}.parquet").mkdir()
        shutil.copy(
            f"{awkward_dir}/trips_{year}.parquet",
            tmp_path / f"trips_{year}.parquet" / "month.parquet",
        )
    for job in (
        ingest.declared_schema_scan,
        quality.schema_drift_report,
        quality.late_row_report,
    ):
        assert_same_rows(job(spark, str(tmp_path)).toArrow(), job(spark, awkward_dir))


def test_external_table_does_not_replace_managed_table(spark, awkward_dir):
    spark.range(3).write.saveAsTable("kept")
    with pytest.raises(ValueError, match="not an external table"):
        ingest.declared_schema_scan(spark, awkward_dir, table="kept")
    assert spark.table("kept").count() == 3


def test_quarantine_keeps_full_rows_and_is_overwritten_on_rerun(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        ingest.trip_validation(spark, awkward_dir, output_dir=tmp_path)
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert {"file_month", "trip_distance"} <= set(quarantine_df.columns)
    counts = dict(collect_sorted_tuples(quarantine_df.groupBy("verdict").count()))
    assert counts == {"after_span": 2, "before_span": 2, "no_time": 2, "no_zone": 2}


def test_monthly_coverage_is_sorted_and_includes_out_of_range_months(
    spark, awkward_dir
):
    months = [
        (row.yr, row.mo)
        for row in quality.monthly_coverage(spark, awkward_dir).collect()
    ]
    assert months == sorted(months)
    assert months[-1] == (2077, 2)

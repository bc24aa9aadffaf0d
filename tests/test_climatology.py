import re
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbcast.operators.climatology import (
    MEASURES,
    build_climatology,
    lookup_climatology,
    lookup_day_profile,
)
from curbcast.session import tuned
from curbcast.sources.inputs import REQUESTS
from curbcast.sources.tables import materialize
from tests.support import (
    parse_ts,
    get_executed_plan,
    make_panel_df,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def profile(spark):
    """Build a climatology for one zone with 1, 2, 3 and 10 pickups at 17:00 on the four Sundays of January 2024."""
    counts = np.zeros((31, 24))
    counts[6::7, 17] = 1, 2, 3, 10
    return build_climatology(
        make_panel_df(spark, parse_ts("2024-01-01"), {"5": counts.ravel()})
    )


def make_requests_df(spark, *days: date):
    return spark.createDataFrame(
        [(i, parse_ts("2026-05-01"), 5, day, 17) for i, day in enumerate(days)],
        REQUESTS.schema,
    )


def test_lookup_matches_on_month_and_weekday_and_returns_discrete_median(
    spark, profile
):
    result_df = lookup_climatology(
        profile, make_requests_df(spark, date(2031, 1, 5), date(2024, 2, 4)), "left"
    )
    assert collect_sorted_tuples(result_df.select("request_id", *MEASURES)) == [
        (0, 4.0, 2, 4),
        (1, None, None, None),
    ]


def test_day_profiles_are_complete_and_sorted_by_hour(spark, profile):
    rows = lookup_day_profile(
        profile,
        make_requests_df(spark, date(2031, 1, 5), date(2031, 1, 5), date(2031, 1, 6)),
    ).collect()
    assert [row.hour_of_day for row in rows] == 2 * list(range(24))
    assert len({row.target_date for row in rows[:24]}) == 1


def test_skewed_join_key_is_spread_across_partitions_without_broadcast(spark, profile):
    requests_df = make_requests_df(spark, date(2031, 1, 5)).withColumn(
        "request_id", F.explode(F.expr("sequence(1L, 4000L)"))
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with tuned(spark, shuffle_join_conf):
        partition_counts = (
            lookup_climatology(profile, requests_df)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert sum(row["count"] for row in partition_counts) == 4000
    assert max(row["count"] for row in partition_counts) < 2000


def test_materialized_profile_is_not_broadcast_even_when_small(
    spark, profile, tmp_path
):
    materialized_df = materialize(profile, str(tmp_path / "profile"))
    result_df = lookup_climatology(
        materialized_df,
        make_requests_df(spark, date(2031, 1, 5), date(2024, 2, 4)),
        "left",
    )
    assert "Broadcast" not in get_executed_plan(result_df)
    assert collect_sorted_tuples(result_df.select("request_id", "n_obs")) == [
        (0, 4),
        (1, None),
    ]


def test_duplicate_counts_are_preaggregated_and_weighted_by_frequency(spark):
    counts = np.zeros((31, 24))
    counts[::7, 17] = 9, 1, 9, 2, 9
    mondays_df = build_climatology(
        make_panel_df(spark, parse_ts("2024-01-01"), {"5": counts.ravel()})
    ).filter("avg_pickups > 0")
    assert collect_sorted_tuples(mondays_df.select(*MEASURES)) == [(6.0, 9, 5)]
    assert re.search(
        r"\bHashAggregate\(keys=\[[^]]*pickup_count", get_executed_plan(mondays_df)
    )

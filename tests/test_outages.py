from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pytest

from curbcast.columns import COUNT, DAY, ZONE
from curbcast.operators.quality import find_anomalous_low_volume_runs
from curbcast.plans.quality import zone_outages

FIRST_DAY, N_DAYS = date(2022, 1, 1), 1500

# (zone, mean trips per day, day offsets with no trips, expected anomaly kind)
INJECTED_ANOMALIES = [
    ("quiet", 1, range(700, 730), "outage"),
    ("small", 5, range(300, 305), "outage"),
    ("busy", 200, range(1000, 1001), "outage"),
    ("mostly dark", 200, range(300, 1200), "outage"),
    ("opens late", 5, range(0, 900), "opening"),
    ("closes", 200, range(1400, N_DAYS), "closure"),
]


@pytest.fixture(scope="module")
def silences(spark):
    rng = np.random.default_rng(5)
    day_offsets = np.arange(N_DAYS)
    rates = {
        zone: rate * ~np.isin(day_offsets, zero_trip_days)
        for zone, rate, zero_trip_days, _ in INJECTED_ANOMALIES
    }
    rates |= {
        f"steady {rate} {i}": np.full(N_DAYS, rate)
        for rate in (0.2, 1, 5, 200)
        for i in range(15)
    }
    rates |= {
        "shut on Sundays": 200 * (day_offsets % 7 != 1),
        "growing": 0.5 * 1.004**day_offsets,
    }
    rates["trickle"] = np.where((day_offsets >= 334) & (day_offsets < 365), 2, 3000)
    columns = {
        ZONE: np.repeat(list(rates), N_DAYS),
        DAY: [FIRST_DAY + timedelta(days=i) for i in range(N_DAYS)] * len(rates),
        COUNT: rng.poisson(np.concatenate(list(rates.values()))),
    }
    return find_anomalous_low_volume_runs(
        spark.createDataFrame(pa.table(columns))
    ).collect()


@pytest.mark.parametrize(
    ("zone", "rate", "dark", "kind"),
    [*INJECTED_ANOMALIES, ("trickle", 3000, range(334, 365), "outage")],
)
def test_injected_anomaly_is_detected_as_single_run_and_classified(
    silences, zone, rate, dark, kind
):
    (anomaly,) = [row for row in silences if row[ZONE] == zone]
    first_offset = (anomaly.first_date - FIRST_DAY).days
    last_offset = (anomaly.last_date - FIRST_DAY).days
    assert (
        dark.start - 4 <= first_offset <= dark.start
        and dark[-1] <= last_offset <= dark[-1] + 4
    )
    assert (anomaly.kind, anomaly.expected_trips) == (
        kind,
        pytest.approx(rate * anomaly.n_days, rel=0.3),
    )


def test_noise_seasonality_and_trend_are_not_flagged(silences):
    assert len(silences) <= len(INJECTED_ANOMALIES) + 2


def test_sample_data_has_far_fewer_anomalies_than_zero_trip_days(spark, sample_dir):
    anomalies = zone_outages(spark, sample_dir).collect()
    assert 0 < len(anomalies) < 60
    assert all(row.expected_trips > 10 * max(row.trips, 1) for row in anomalies)

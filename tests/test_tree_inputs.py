"""Tests for log bucketing of the lag and rolling mean features used by tree models."""

import math
from unittest.mock import patch

from pyspark.sql import functions as F

from curbcast.models import joint


def compute_log_steps(spark, *counts: float | None) -> list[int | None]:
    return list(
        spark.range(1)
        .select(*[joint._log_bucket(F.lit(count).cast("double")) for count in counts])
        .first()
    )


def test_log_bucket_skips_logarithm_for_non_positive_counts(spark):
    with patch.object(
        F, "log1p", lambda _: F.raise_error("took a logarithm").cast("double")
    ):
        assert compute_log_steps(spark, 0.0, -2.5) == [0, 0]


def test_log_bucket_bins_positive_counts_and_preserves_nulls(spark):
    counts = [1 / 168, 0.5, 1.0, 420.0]
    expected = [math.floor(joint.LOG_STEPS * math.log1p(count)) for count in counts]
    assert compute_log_steps(spark, *counts, None) == [*expected, None]

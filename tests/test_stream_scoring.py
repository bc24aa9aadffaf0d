"""Tests for deduplicating feature micro-batches before scoring."""

from unittest.mock import Mock

import pytest

from curbcast.columns import HOUR, ZONE
from curbcast.streaming import serving
from tests.support import parse_ts, get_executed_plan, collect_sorted_tuples


@pytest.mark.parametrize("revisions", [[0], [0, 2, 1]])
def test_batch_is_deduplicated_only_when_it_contains_corrections(
    spark, monkeypatch, revisions
):
    hour = parse_ts("2024-01-01")
    forecast_table = Mock()
    rows = [("a", hour, 0), *[("b", hour, revision) for revision in revisions]]
    batch_df = spark.createDataFrame(
        rows, f"{ZONE} string, {HOUR} timestamp_ntz, {serving.REVISION} int"
    )
    monkeypatch.setattr(serving, "forecast_rows", lambda model, features: features)
    monkeypatch.setattr(
        serving,
        "for_each_batch",
        lambda features, process_batch, checkpoint: process_batch(features, 0),
    )
    serving.score_features(batch_df, None, forecast_table, "")

    scored_df = forecast_table.upsert.call_args.args[0]
    assert collect_sorted_tuples(scored_df) == [
        ("a", hour, 0),
        ("b", hour, max(revisions)),
    ]
    assert ("Exchange" in get_executed_plan(scored_df)) == any(revisions)

import pytest
from pyspark.sql import functions as F

from curbcast.operators.ranking import compute_exact_quantiles, rank_rows
from curbcast.session import tuned


def test_ranks_are_consecutive_across_range_partitions_with_skewed_data(spark):
    skewed_df = spark.range(5000).select(
        "id", F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 97).alias("size")
    )
    with tuned(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranking = rank_rows(skewed_df, F.desc("size"), "id")

    expected = sorted(skewed_df.collect(), key=lambda row: (-row["size"], row["id"]))
    assert ranking.rows.rdd.getNumPartitions() == 8
    assert ranking.size == 5000
    assert ranking.rows.collect() == [
        (*row, rank) for rank, row in enumerate(expected, 1)
    ]


def test_empty_input_has_no_ranks_or_quantiles(spark):
    assert rank_rows(spark.range(0), "id").rows.collect() == []
    assert compute_exact_quantiles(spark.range(0), "id", [0.5]) == [None]


@pytest.mark.parametrize(
    "n, expected", [(1, [1, 1, 1]), (4, [1, 2, 4]), (100, [7, 50, 90])]
)
def test_quantiles_are_observed_values_and_skip_nulls(spark, n, expected):
    values_df = spark.range(n + 1).select(F.nullif("id", F.lit(0)).alias("value"))
    assert compute_exact_quantiles(values_df, "value", [0.07, 0.5, 0.9]) == expected

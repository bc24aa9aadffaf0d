"""Global row numbering without shuffling all rows into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcast.functions.numeric import quantile_position
from curbcast.session import checkpoint_to_shared_dir

POSITION = "position"


@dataclass(frozen=True)
class Ranking:
    """Sorted rows with a ``position`` column numbered from 1 to ``size``."""

    rows: DataFrame
    size: int


def rank_rows(df: DataFrame, *order_by: Column | str) -> Ranking:
    """Assign global row numbers by numbering each sorted range partition and offsetting it by the preceding rows.

    Only one summary row per partition is collected. The sorted rows are checkpointed because range
    boundaries are sampled and could change on recomputation.
    """
    id_cols = {
        "range_id": F.spark_partition_id(),
        "row_id": F.monotonically_increasing_id(),
    }
    sorted_df = checkpoint_to_shared_dir(df.orderBy(*order_by).withColumns(id_cols))
    partition_stats = (
        sorted_df.groupBy("range_id").agg(F.min("row_id"), F.count("*")).collect()
    )

    offsets = [0] * (max((row["range_id"] for row in partition_stats), default=0) + 1)
    total_rows = 0
    for partition_id, first_row_id, n_rows in sorted(partition_stats):
        offsets[partition_id] = total_rows + 1 - first_row_id
        total_rows += n_rows
    offset = F.get(F.from_json(F.lit(str(offsets)), "array<bigint>"), F.col("range_id"))
    return Ranking(
        sorted_df.withColumn(POSITION, F.col("row_id") + offset).drop(*id_cols),
        total_rows,
    )


def compute_exact_quantiles(
    df: DataFrame, value_col: str, quantiles: Sequence[float]
) -> list[float | None]:
    """Return the non-null value at ascending position ``ceil(q * n)`` for each quantile, or None if there are no values."""
    # The hash tiebreaker avoids skew by letting a frequent value span several range partitions.
    ranking = rank_rows(df.dropna(subset=value_col), value_col, F.xxhash64(*df.columns))
    quantile_aggs = [
        F.max(
            F.when(
                F.col(POSITION) == quantile_position(F.lit(ranking.size), q),
                F.col(value_col),
            )
        )
        for q in quantiles
    ]
    return list(ranking.rows.agg(*quantile_aggs).first())

"""Shards of near-equal size by sampled splitters, in built-in expressions only.

Records are placed on a line by the hash of a key. A size-weighted sample of places gives quantile
boundaries, the ranges between them are measured exactly, and overfull ranges are sampled and cut again.
A shard is a run of consecutive ranges, so no task ever has to hold or number a whole shard.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbcast.llm.corpus import array_lit, bind_once, unique_column_name, text_or_empty
from curbcast.llm.staging import stored
from curbcast.session import get_task_count

# What a stored record takes beside its text.
RECORD_OVERHEAD_BYTES = 16

# A range is sorted by one task.
MAX_RANGE_BYTES = 2 << 30

# The expected sample holds this many places per full range, whatever the number of records.
SAMPLES_PER_RANGE = 16

MIN_HASH_VALUE = -(2**63)

SortKey = tuple[int, int]


class KeyRange(NamedTuple):
    """The records between two splitters."""

    number: int
    n_records: int
    size: int
    first: SortKey
    last: SortKey


def record_size() -> Column:
    """The UTF-8 bytes of ``text``, none if it is null, plus the overhead of a record."""
    return F.octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES


def assign_shards(
    records: DataFrame,
    n_shards: int,
    key: Column,
    tie: Column,
    size: Column,
    tolerance: float = 0.02,
    seed: int = 0,
) -> DataFrame:
    """Range-partition ``records`` and add ``shard`` and ``slot``, which counts from 0 without gaps in each shard.

    A shard's ``size`` is off the mean by at most ``tolerance`` of it, or by the largest record if that is
    more. Records with equal ``key`` stay together unless they overfill a range; ``tie`` then divides them,
    and only records equal in both are never parted. Null keys and ties are values like any other, and a
    size that is null or below 1 counts as 1. The result does not depend on how the input is partitioned.
    With fewer records than shards, some shards stay empty.
    """
    if n_shards < 1 or tolerance <= 0:
        raise ValueError("the number of shards and the tolerance must be positive")
    place = F.struct(
        F.xxhash64(key, F.lit(seed)).alias("key"), F.xxhash64(tie).alias("tie")
    )
    weights = stored(
        records.select(
            place.alias("place"), F.greatest(size, F.lit(1)).cast("long").alias("size")
        )
    )
    splitters, ranges = _compute_splitters(weights, tolerance / n_shards)

    n_tasks = get_task_count(records.sparkSession)
    route = array_lit(
        _assign_ranges(ranges, len(splitters) + 1, n_shards, n_tasks), "array<bigint>"
    )
    task, part, order = (
        unique_column_name(records, name) for name in ("task", "range", "place")
    )
    routed = records.withColumn(order, place).withColumn(
        part, _range_index(F.col(order), splitters)
    )
    routed = routed.withColumn(task, route[F.col(part)][0].cast("int")).repartitionById(
        n_tasks, task
    )
    in_range = F.row_number().over(Window.partitionBy(task, part).orderBy(order)) - 1
    placed = {
        "shard": route[F.col(part)][1].cast("int"),
        "slot": route[F.col(part)][2] + in_range,
    }
    return routed.withColumns(placed).drop(task, part, order)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` to a new folder, with one subfolder per shard and files in slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _compute_splitters(
    weights: DataFrame, max_share: float
) -> tuple[list[SortKey], list[KeyRange]]:
    """Add splitters until every range holds at most ``max_share`` of the size, or only one place."""
    splitters: list[SortKey] = []
    for attempt in count():
        numbered = weights.withColumn("number", _range_index(F.col("place"), splitters))
        measures = numbered.groupBy("number").agg(
            F.count("*"), F.sum("size"), F.min("place"), F.max("place")
        )
        ranges = sorted(KeyRange(*row) for row in measures.collect())
        limit = min(max_share * sum(part.size for part in ranges), MAX_RANGE_BYTES)
        overfull = [
            part for part in ranges if part.size > limit and part.first < part.last
        ]
        if not overfull:
            return splitters, ranges
        samples = _sample_ranges(
            numbered.filter(F.col("number").isin([part.number for part in overfull])),
            limit,
            attempt,
        )
        for part in overfull:
            # If the sample yields no boundary, parting the last place from the rest still makes progress.
            splitters += list(
                _quantile_boundaries(samples[part.number], limit / 2)
            ) or [tuple(part.last)]
        splitters.sort()


def _sample_ranges(
    numbered: DataFrame, limit: float, attempt: int
) -> dict[int, list[tuple[SortKey, float]]]:
    """Per range, places drawn in proportion to their size, each with the size that it stands for."""
    step = limit / SAMPLES_PER_RANGE
    uniform = F.xxhash64("place", F.lit(attempt)) / 2.0**64 + 0.5
    drawn = numbered.filter(uniform * step <= F.col("size")).groupBy(
        "number", "place.key", "place.tie"
    )
    samples = defaultdict(list)
    for number, key, tie, weight in sorted(
        drawn.agg(F.sum(F.greatest("size", F.lit(step)))).collect()
    ):
        samples[number].append(((key, tie), weight))
    return samples


def _quantile_boundaries(
    samples: Sequence[tuple[SortKey, float]], quantum: float
) -> Iterator[SortKey]:
    """Cut ordered samples about every ``quantum`` of size, ahead of a whole key where the key changes."""
    filled, previous_key = 0.0, None
    for (key, tie), weight in samples:
        if filled and filled + weight > quantum:
            yield key, (tie if key == previous_key else MIN_HASH_VALUE)
            filled = 0.0
        filled, previous_key = filled + weight, key


def _range_index(place: Column, splitters: Sequence[SortKey]) -> Column:
    """How many splitters lie at or before ``place``, by binary search."""
    bounds = array_lit(
        [{"key": key, "tie": tie} for key, tie in splitters],
        "struct<key: bigint, tie: bigint>",
    )
    strides = array_lit(
        [1 << bit for bit in reversed(range(len(splitters).bit_length()))], "int"
    )

    def search(sought: Column) -> Column:
        def advance(passed: Column, stride: Column) -> Column:
            return F.when(
                F.get(bounds, passed + stride - 1) <= sought, passed + stride
            ).otherwise(passed)

        return F.aggregate(strides, F.lit(0), advance)

    return bind_once(place, search)


def _assign_ranges(
    ranges: Sequence[KeyRange], n_ranges: int, n_shards: int, n_tasks: int
) -> list[tuple[int, int, int]]:
    """The task, the shard and the first slot of each range. A range goes where its midpoint falls."""
    routes = [(0, 0, 0)] * n_ranges
    slots = [0] * n_shards
    total, before = sum(part.size for part in ranges), 0
    for part in ranges:
        task, shard = (
            (2 * before + part.size) * n // (2 * total) for n in (n_tasks, n_shards)
        )
        routes[part.number] = (task, shard, slots[shard])
        slots[shard] += part.n_records
        before += part.size
    return routes

"""Mix data sources to target weights using weighted fair queueing.

Each source enqueues its documents in random order, once per epoch. A document's virtual finish time is its
source's cumulative word count, including that document, divided by the source's target. Merging the queues
by finish time keeps every segment of the output stream close to the target mix. The stream is truncated at
the word budget.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, cycle

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcast.llm.corpus import DOC_ID, WORD_PATTERN, unique_column_name, text_or_empty
from curbcast.llm.staging import with_join_hint, with_running_total, stored

# Mixtures list every source explicitly, so cap the size of the per-source table that is collected and broadcast.
MAX_SOURCES = 500_000

Source = str | None


@dataclass(frozen=True)
class CorpusStats:
    """Per-document ``doc_id``, ``source`` and ``size`` in words, plus source totals sorted by name, nulls last."""

    documents: DataFrame
    source_sizes: dict[Source, int]


@dataclass(frozen=True)
class Mixture:
    """A sampling plan. ``targets`` has one row per source: ``source``, ``source_size`` and ``target``.

    ``stream`` has one row per sampled document and epoch: ``doc_id``, ``source``, ``size``, ``epoch``
    (1-based), ``finish_time`` and ``stream_words``, the cumulative word count including that row.
    """

    targets: DataFrame
    stream: DataFrame


def compute_corpus_stats(docs: DataFrame) -> CorpusStats:
    """Compute word counts in one pass. Null texts count as empty, null is a valid source, and duplicates count once."""
    size = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    documents = stored(
        docs.filter(F.col(DOC_ID).isNotNull()).select(DOC_ID, "source", size).distinct()
    )
    sizes = dict(
        documents.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
    )
    if len(sizes) > MAX_SOURCES:
        raise ValueError(
            f"a mixture takes at most {MAX_SOURCES} sources; group them into coarser ones"
        )
    return CorpusStats(
        documents,
        {
            name: sizes[name]
            for name in sorted(sizes, key=lambda name: (name is None, name))
        },
    )


def assign_cyclic_weights(
    stats: CorpusStats, pattern: Sequence[float]
) -> dict[Source, float]:
    """Assign weights to the sources in order, cycling through ``pattern``."""
    return dict(zip(stats.source_sizes, cycle(pattern)))


def allocate_budget(
    capacities: Mapping[Source, int], weights: Mapping[Source, float], budget: int
) -> dict[Source, Fraction]:
    """Allocate ``budget`` by weight, capping each source at its capacity and redistributing the excess by weight."""
    positive_weights = {
        source: Fraction(weights[source])
        for source in capacities
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(capacities, Fraction(0))
    remaining_budget = Fraction(budget)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights,
        key=lambda source: capacities[source] / positive_weights[source],
    ):
        targets[source] = min(
            Fraction(capacities[source]),
            remaining_budget * positive_weights[source] / remaining_weight,
        )
        remaining_budget -= targets[source]
        remaining_weight -= positive_weights[source]
    return targets


def mix_sources(
    stats: CorpusStats,
    weights: Mapping[Source, float],
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> Mixture:
    """Plan a stream of at most ``budget`` words, which defaults to the corpus word count.

    Documents are sampled whole, at most ``max_epochs`` times, and each source completes an epoch before
    any of its documents repeats. Empty documents and sources with a zero or missing weight are excluded.
    Ties in finish time are broken by id. Both orderings use global range-partitioned sorts, so a skewed
    source is spread across many tasks, and the stream is deterministic for the same rows and seed.
    """
    if max_epochs < 1 or any(weight < 0 for weight in weights.values()):
        raise ValueError("there must be at least one epoch, and no negative weight")
    sizes = stats.source_sizes
    budget = sum(sizes.values()) if budget is None else budget
    capacities = {source: max_epochs * size for source, size in sizes.items()}
    target_columns = {
        "planned": pa.array(list(sizes), pa.string()),
        "source_size": pa.array(list(sizes.values()), pa.int64()),
        "target": pa.array(
            map(float, allocate_budget(capacities, weights, budget).values()),
            pa.float64(),
        ),
        "queued_before": pa.array(
            list(accumulate(capacities.values(), initial=0))[:-1], pa.int64()
        ),
    }
    targets = F.broadcast(
        stats.documents.sparkSession.createDataFrame(pa.table(target_columns))
    )

    epochs = F.explode(F.sequence(F.lit(1), F.lit(max_epochs)))
    doc_epochs = stats.documents.filter(F.col("size") > 0).withColumn("epoch", epochs)
    randomized = doc_epochs.withColumn("draw", F.xxhash64(DOC_ID, "epoch", F.lit(seed)))
    queues = with_running_total(
        randomized,
        [F.asc_nulls_last("source"), "epoch", "draw", "size"],
        "size",
        "queued",
    )
    with_targets = queues.join(
        targets, F.col("source").eqNullSafe(F.col("planned"))
    ).filter(F.col("target") > 0)
    finish_time = F.try_divide(
        F.col("queued") - F.col("queued_before"), "target"
    ).alias("finish_time")
    stream = with_running_total(
        with_targets.select(*doc_epochs.columns, finish_time),
        ["finish_time", DOC_ID, "source"],
        "size",
        "stream_words",
    )
    return Mixture(
        targets.select(F.col("planned").alias("source"), "source_size", "target"),
        stream.filter(F.col("stream_words") <= budget),
    )


def apply_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each row of ``docs``, unchanged, once per occurrence of its document in the mixture stream."""
    count_col = unique_column_name(docs, "uses")
    copy_col = unique_column_name(docs, "copy")
    sample_counts = stored(
        mixture.stream.groupBy(DOC_ID).agg(F.max("epoch").alias(count_col))
    )
    sampled = docs.join(with_join_hint(sample_counts), DOC_ID)
    return sampled.withColumn(
        copy_col, F.explode(F.sequence(F.lit(1), count_col))
    ).drop(count_col, copy_col)

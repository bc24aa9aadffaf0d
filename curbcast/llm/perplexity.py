"""Perplexity under a hierarchical Pitman-Yor language model (Teh, 2006) trained on the whole corpus.

The bigram model uses the Chinese restaurant process representation. Each context word has a restaurant whose
customers are the tokens that follow it. Each of its tables is a customer in a shared parent restaurant, whose
base distribution is uniform over the vocabulary plus one unknown word. Gibbs sweeps resample the table counts
at both levels, and predictions are averaged over the final sweeps.

Counts are never pruned, collected or broadcast. Bigrams are hash-partitioned into blocks by word pair, which
spreads a frequent context across all tasks. Per-word totals are hash-partitioned by word, and the two sets of
blocks exchange arrays once per sweep. Between exchanges, tasks use the parent state from the previous sweep.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcast.llm.batches import (
    GOLDEN,
    hash_words,
    mix_hashes,
    lengths_to_offsets,
    iter_chunk_slices,
    factorize_hashes,
    find_run_starts,
    sort_hashes,
)
from curbcast.llm.blocks import (
    BLOCK,
    DOUBLES,
    FLOATS,
    INTS,
    LONGS,
    SENDER,
    assign_blocks,
    pack_block_row,
    group_by_block,
    group_by_block_coalesced,
    flat_map_blocks,
    lookup_by_key,
    pack_by_block,
    unpack_arrays,
)
from curbcast.llm.corpus import DOC_ID, TEXT, text_or_empty
from curbcast.llm.seating import sample_new_table_weight, sample_table_counts
from curbcast.llm.staging import with_join_hint, stored

# Bytes of input text per block, about two million tokens. Also the chunk size that tasks use for counting.
BLOCK_BYTES = 12 << 20
TOKEN_BYTES = 6

# Scoring shuffles every token to its bigram's block. Processing the blocks in passes reduces peak shuffle space.
MAX_PASSES = 4

# End-of-text token, also used as the context of a text's first token.
BOUNDARY = 0

# Additive smoothing constant for the unigram baseline.
BASE_SMOOTHING = 0.1

# ``context`` and ``dish`` (the next token) index into the block's sorted ``words``; ``customers`` is the bigram count.
# Only bigrams that occur at least twice need their table count sampled.
PAIRS = f"words {LONGS}, context {INTS}, dish {INTS}, customers {LONGS}"
PAIR_ARRAYS = ("words", "context", "dish", "customers")

# Per-word counts: occurrences, tables in the word's own restaurant, and tables serving it across all contexts.
TALLIES = f"words {LONGS}, frequency {LONGS}, tables {LONGS}, served {LONGS}"

SUMS = {
    "n_rows": "long",
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
    "score": "double",
}


@dataclass(frozen=True)
class PitmanYorParams:
    """Discount and strength for the context and parent restaurants, plus the Gibbs sampler settings."""

    discount: float = 0.8
    strength: float = 10.0
    parent_discount: float = 0.6
    parent_strength: float = 100.0
    burn_in: int = 2
    samples: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and 0 < self.parent_discount < 1):
            raise ValueError("discounts must lie strictly between 0 and 1")
        if (
            min(self.strength, self.parent_strength, self.samples) <= 0
            or self.burn_in < 0
        ):
            raise ValueError(
                "strengths and the number of samples must be positive, and the burn-in not negative"
            )


@dataclass(frozen=True)
class ParentTotals:
    """Aggregate counts for the parent restaurant and the training data."""

    model: PitmanYorParams
    n_tokens: int
    n_words: int
    n_customers: int
    n_tables: int

    def probability(self, mass: np.ndarray) -> np.ndarray:
        """Return each word's parent probability, given its ``mass`` (customers minus discount times tables)."""
        base_mass = (
            self.model.parent_strength + self.model.parent_discount * self.n_tables
        ) / (self.n_words + 1)
        return (mass.astype(float) + base_mass) / (
            self.model.parent_strength + self.n_customers
        )


@dataclass(frozen=True)
class SamplerState:
    """One state of the Gibbs sampler.

    ``words`` holds, per word, the table count of its restaurant (``tables``), that restaurant's new-table weight
    (``opening``) and the word's ``mass`` in the parent. Only the initial state also stores the word hashes and
    their ``frequency``. ``parties`` holds the ``extra`` tables, beyond the first, for each repeated bigram.
    """

    parent: ParentTotals
    words: DataFrame
    parties: DataFrame | None = None


def score_documents(
    docs: DataFrame,
    learn_from: Column,
    model: PitmanYorParams = PitmanYorParams(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows where ``learn_from`` is true, then score the full text of every document.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Null or empty text has
    only the end token. Returns one row per id with ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, the log10 probabilities ``base_score`` (a smoothed unigram model) and ``score``, and
    ``perplexity``. Duplicate rows each count in training but are reported once. With no training data, every
    token is the unknown word and has probability 1.
    """
    is_training = F.coalesce(learn_from, F.lit(False)).alias("learned")
    texts = docs.select(
        F.col(DOC_ID).cast("long"), text_or_empty().alias(TEXT), is_training
    ).dropna(subset=DOC_ID)
    n_blocks = math.ceil(
        (texts.agg(F.sum(F.octet_length(TEXT) + TOKEN_BYTES)).first()[0] or 1)
        / block_bytes
    )

    pairs = _count_pairs(texts, n_blocks)
    chain = [_init_sampler_state(pairs, model, n_blocks)]
    for sweep in range(1, model.burn_in + model.samples + 1):
        chain.append(
            _run_gibbs_sweep(
                pairs.select(BLOCK, "parties.*"), chain[0], chain[-1], sweep, n_blocks
            )
        )

    sums = _document_sums(
        texts.drop("learned"),
        pairs,
        chain[0],
        chain[-model.samples :],
        n_blocks,
        block_bytes,
    )
    mean = {name: F.sum(name) / F.sum("n_rows") for name in SUMS}
    return sums.groupBy(DOC_ID).agg(
        *[mean[name].cast("long").alias(name) for name in ("n_tokens", "n_known")],
        F.lit(chain[0].parent.n_tokens).cast("long").alias("train_tokens"),
        *[mean[name].alias(name) for name in ("base_score", "score")],
        F.pow(10, -mean["score"] / mean["n_tokens"]).alias("perplexity"),
    )


def _iter_token_chunks(
    batches: Iterable[pa.RecordBatch],
    label: str,
    transform: Callable[..., Sequence[np.ndarray]],
) -> Iterator[list[np.ndarray]]:
    """Yield ``transform(contexts, targets, labels)`` per chunk, with labels taken from each row's ``label`` column.

    Each chunk is processed in smaller slices so that the working arrays fit in the CPU cache.
    """

    def process_slice(rows: pa.RecordBatch) -> Sequence[np.ndarray]:
        words = hash_words(rows[TEXT])
        targets = np.insert(words.values.view(np.int64), words.offsets[1:], BOUNDARY)
        labels = np.repeat(
            rows[label].to_numpy(zero_copy_only=False), words.lengths + 1
        )
        return transform(np.roll(targets, 1), targets, labels)

    for chunk in (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in iter_chunk_slices(batch[TEXT], BLOCK_BYTES)
    ):
        yield [
            np.concatenate(arrays)
            for arrays in zip(
                *(
                    process_slice(chunk[row_slice])
                    for row_slice in iter_chunk_slices(chunk[TEXT])
                )
            )
        ]


def _pair_keys(contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return mix_hashes(contexts.view(np.uint64) * GOLDEN + targets.view(np.uint64)).view(
        np.int64
    )


def _sum_by_key(keys: np.ndarray, *value_arrays: np.ndarray) -> list[np.ndarray]:
    """Return one index per distinct key, in key order, followed by the per-key sums of each value array."""
    order, sorted_keys = sort_hashes(keys)
    starts = find_run_starts(sorted_keys)
    return [
        order[starts],
        *[np.add.reduceat(values[order], starts) for values in value_arrays],
    ]


def _aggregate_pairs(
    keys: np.ndarray, contexts: np.ndarray, customers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    unique_idx, totals = _sum_by_key(keys, customers)
    order, _ = sort_hashes(contexts[unique_idx])
    return unique_idx[order], totals[order]


def _union_blocks(*dfs: DataFrame) -> DataFrame:
    """Union block DataFrames by name, allowing missing columns. Grouping by block recombines their arrays."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _sum_per_word(
    indexes: np.ndarray, values: np.ndarray, words: np.ndarray
) -> np.ndarray:
    return np.bincount(indexes, values, len(words)).astype(np.int64)


def _count_pairs(texts: DataFrame, n_blocks: int) -> DataFrame:
    """Return each block's bigrams (``all``), repeated bigrams (``parties``) and token count (``load``).

    A bigram that occurs only outside the training rows has a count of zero. Bigrams are shuffled and stored
    sorted by context, so that column compresses well.
    """

    def add_keys_and_blocks(
        contexts: np.ndarray, targets: np.ndarray, is_training: np.ndarray
    ) -> Sequence[np.ndarray]:
        keys = _pair_keys(contexts, targets)
        return keys, assign_blocks(keys, n_blocks), contexts, targets, is_training

    def count_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, blocks, contexts, targets, is_training in _iter_token_chunks(
            batches, "learned", add_keys_and_blocks
        ):
            idx, customers = _aggregate_pairs(keys, contexts, is_training)
            packed = pack_by_block(
                blocks[idx],
                context=contexts[idx],
                dish=targets[idx],
                customers=customers.astype(np.int32),
            )
            token_counts = np.bincount(blocks)
            yield packed.append_column("load", pa.array(token_counts[token_counts > 0]))

    def merge_chunks(key: tuple[pa.Scalar], sent: pa.Table) -> pa.Table:
        contexts, targets, customers = unpack_arrays(
            sent, "context", "dish", "customers"
        )
        idx, customers = _aggregate_pairs(
            _pair_keys(contexts, targets), contexts, customers
        )
        columns = {BLOCK: pa.array([key[0]]), "load": [np.sum(sent["load"].to_numpy())]}
        for name, selection in (("all", slice(None)), ("parties", customers > 1)):
            words, indexes = factorize_hashes(
                np.concatenate([contexts[idx[selection]], targets[idx[selection]]])
            )
            arrays = dict(
                zip(PAIR_ARRAYS, (words, *indexes.reshape(2, -1), customers[selection]))
            )
            columns[name] = (
                pack_block_row(0, **arrays).drop_columns(BLOCK).to_struct_array()
            )
        return pa.table(columns)

    partial_schema = (
        f"{BLOCK} int, context {LONGS}, dish {LONGS}, customers {INTS}, load long"
    )
    merged_schema = (
        f"{BLOCK} int, load long, all struct<{PAIRS}>, parties struct<{PAIRS}>"
    )
    return stored(
        group_by_block(
            texts.mapInArrow(count_chunks, partial_schema), n_blocks
        ).applyInArrow(merge_chunks, merged_schema)
    )


def _init_sampler_state(
    pairs: DataFrame, model: PitmanYorParams, n_blocks: int
) -> SamplerState:
    """Build the initial state, with one table per bigram seen in training."""

    def count_per_word(_: int, row: pa.RecordBatch) -> pa.RecordBatch:
        words, context, target, customers = unpack_arrays(row, *PAIR_ARRAYS)
        tables = _sum_per_word(context, customers > 0, words)
        served = _sum_per_word(target, customers > 0, words)
        frequency = _sum_per_word(target, customers, words)
        return pack_by_block(
            assign_blocks(words, n_blocks),
            words=words,
            frequency=frequency,
            tables=tables,
            served=served,
        )

    word_counts = flat_map_blocks(pairs.select(BLOCK, "all.*"), count_per_word, TALLIES)
    return _resample_parent(word_counts, ParentTotals(model, 0, 0, 0, 0), 0, n_blocks)


def _run_gibbs_sweep(
    repeated_pairs: DataFrame,
    first: SamplerState,
    last: SamplerState,
    sweep: int,
    n_blocks: int,
) -> SamplerState:
    """Resample the table counts of repeated bigrams given the parent, then resample the parent given those counts."""
    parent, model = last.parent, last.parent.model

    def resample_block(
        key: tuple[pa.Scalar], block: pa.Table, word_stats: pa.Table
    ) -> pa.Table:
        words, context, target, customers = unpack_arrays(block, *PAIR_ARRAYS)
        new_table_weight, mass = unpack_arrays(
            word_stats.sort_by(SENDER), "opening", "mass"
        )
        rng = np.random.default_rng([model.seed, sweep, 2, key[0].as_py()])
        extra_tables = (
            sample_table_counts(
                customers,
                new_table_weight[context] * parent.probability(mass)[target],
                model.discount,
                rng,
            )
            - 1
        )
        tables = _sum_per_word(context, extra_tables, words)
        served = _sum_per_word(target, extra_tables, words)
        has_extra = tables + served > 0
        return pack_block_row(
            key[0].as_py(),
            extra=extra_tables,
            words=words[has_extra],
            tables=tables[has_extra],
            served=served[has_extra],
        )

    def partition_by_word(_: int, row: pa.RecordBatch) -> pa.RecordBatch:
        words, tables, served = unpack_arrays(row, "words", "tables", "served")
        return pack_by_block(
            assign_blocks(words, n_blocks),
            words=words,
            frequency=0 * tables,
            tables=tables,
            served=served,
        )

    vocabulary = _union_blocks(
        first.words.select(BLOCK, "words"), last.words.select(BLOCK, "opening", "mass")
    )
    word_stats = lookup_by_key(repeated_pairs, vocabulary, "words", n_blocks)
    schema = (
        f"{BLOCK} int, extra {LONGS}, words {LONGS}, tables {LONGS}, served {LONGS}"
    )
    blocks = group_by_block_coalesced(repeated_pairs, n_blocks).cogroup(
        group_by_block_coalesced(word_stats, n_blocks)
    )
    resampled = stored(blocks.applyInArrow(resample_block, schema))
    extra_counts = flat_map_blocks(resampled.drop("extra"), partition_by_word, TALLIES)
    state = _resample_parent(
        extra_counts.unionByName(first.words.select(*extra_counts.columns)),
        parent,
        sweep,
        n_blocks,
    )
    return SamplerState(state.parent, state.words, resampled.select(BLOCK, "extra"))


def _resample_parent(
    word_counts: DataFrame, last: ParentTotals, sweep: int, n_blocks: int
) -> SamplerState:
    """Aggregate the counts by word and resample the parent, which has one customer per table serving the word."""
    model = last.model
    shared_rng = np.random.default_rng([model.seed, sweep])
    new_table_weight = sample_new_table_weight(
        last.n_tables, model.parent_discount, model.parent_strength, shared_rng
    )
    weight_per_word = new_table_weight / (last.n_words + 1)

    def resample_words(key: tuple[pa.Scalar], sent: pa.Table) -> pa.Table:
        words, *counts = unpack_arrays(sent, "words", "frequency", "tables", "served")
        idx, frequency, tables, served = _sum_by_key(words, *counts)
        rng = np.random.default_rng([model.seed, sweep, 1, key[0].as_py()])
        parent_tables = (
            sample_table_counts(
                served, np.full(len(idx), weight_per_word), model.parent_discount, rng
            )
            if sweep
            else np.minimum(served, 1)
        )
        totals = np.array(
            [
                frequency.sum(),
                np.count_nonzero(frequency),
                served.sum(),
                parent_tables.sum(),
            ]
        )
        return pack_block_row(
            key[0].as_py(),
            words=words[idx],
            frequency=frequency,
            tables=tables,
            served=served,
            opening=sample_new_table_weight(
                tables, model.discount, model.strength, rng
            ).astype(np.float32),
            mass=(served - model.parent_discount * parent_tables).astype(np.float32),
        ).append_column("totals", pa.array([totals]))

    schema = (
        f"{BLOCK} int, {TALLIES}, opening {FLOATS}, mass {FLOATS}, totals array<long>"
    )
    resampled = group_by_block_coalesced(word_counts, n_blocks).applyInArrow(
        resample_words, schema
    )
    words = stored(
        resampled.drop("words", "frequency", "served") if sweep else resampled
    )
    totals = words.agg(
        *[F.coalesce(F.sum(F.col("totals")[i]), F.lit(0)) for i in range(4)]
    ).first()
    return SamplerState(ParentTotals(model, *totals), words)


def _document_sums(
    texts: DataFrame,
    pairs: DataFrame,
    first: SamplerState,
    samples: Sequence[SamplerState],
    n_blocks: int,
    block_bytes: int,
) -> DataFrame:
    """Compute partial ``SUMS`` per document in sequential passes, each over a subset of the blocks."""
    spark, vocabulary = texts.sparkSession, first.words.select(
        BLOCK, "words", "frequency"
    )
    for i, sample in enumerate(samples):
        state = sample.words.select(
            BLOCK,
            F.col("tables").alias(f"tables_{i}"),
            F.col("mass").alias(f"mass_{i}"),
        )
        vocabulary = _union_blocks(vocabulary, state)
    block_loads = pairs.select(BLOCK, "load").toArrow()
    n_passes = min(
        MAX_PASSES, math.ceil(n_blocks / spark.sparkContext.defaultParallelism)
    )
    parents = [sample.parent for sample in samples]

    def score_pass(pass_index: int) -> DataFrame:
        # Each block in this pass gets one task, or several if frequent bigrams skew it. Other blocks get none.
        tasks_per_block = np.zeros(n_blocks, np.int64)
        tasks_per_block[block_loads[BLOCK]] = np.ceil(
            block_loads["load"].to_numpy() * TOKEN_BYTES / (2 * block_bytes)
        )
        first_tasks = lengths_to_offsets(
            tasks_per_block * (np.arange(n_blocks) % n_passes == pass_index)
        )
        n_tasks = max(int(first_tasks[-1]), 1)
        tasks = pa.ListArray.from_arrays(
            first_tasks, np.arange(n_tasks, dtype=np.int32)
        )
        routes = spark.createDataFrame(
            pa.table({BLOCK: np.arange(n_blocks, dtype=np.int32), "tasks": tasks})
        )

        in_pass = F.col(BLOCK) % n_passes == pass_index
        blocks = pairs.filter(in_pass).select(BLOCK, "all.*")
        extra_tables = [sample.parties.filter(in_pass) for sample in samples]
        model_data = _union_blocks(
            blocks, lookup_by_key(blocks, vocabulary, "words", n_blocks), *extra_tables
        )
        model_data = (
            model_data.join(with_join_hint(routes, n_blocks), BLOCK)
            .withColumn(BLOCK, F.explode("tasks"))
            .drop("tasks")
        )
        token_schema = f"{BLOCK} int, key {LONGS}, {DOC_ID} {LONGS}"
        tokens = texts.mapInArrow(partial(_route_tokens, first_tasks), token_schema)

        fields = {DOC_ID: "long", **SUMS}.items()
        scored = (
            group_by_block(model_data, n_tasks)
            .cogroup(group_by_block(tokens, n_tasks))
            .applyInArrow(
                lambda model_data, tokens: _score_block(
                    parents, n_tasks, model_data, tokens
                ),
                ", ".join(
                    [
                        f"{BLOCK} int",
                        *[
                            f"{name} {LONGS if dtype == 'long' else DOUBLES}"
                            for name, dtype in fields
                        ],
                    ]
                ),
            )
        )
        return stored(
            group_by_block_coalesced(scored, n_tasks).applyInArrow(
                _sum_document_scores, ", ".join(map(" ".join, fields))
            )
        )

    return _union_blocks(*map(score_pass, range(n_passes)))


def _route_tokens(
    first_tasks: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route each token to a task of its bigram's block, salting by document id when the block has several tasks."""
    tasks_per_block = np.diff(first_tasks)

    def assign_tasks(
        contexts: np.ndarray, targets: np.ndarray, ids: np.ndarray
    ) -> Sequence[np.ndarray]:
        keys = _pair_keys(contexts, targets)
        blocks = assign_blocks(keys, len(tasks_per_block))
        idx = np.flatnonzero(tasks_per_block[blocks])
        tasks = (
            first_tasks[blocks[idx]]
            + mix_hashes(ids[idx].view(np.uint64)).view(np.int64)
            % tasks_per_block[blocks[idx]]
        )
        return tasks.astype(np.min_scalar_type(first_tasks[-1])), keys[idx], ids[idx]

    for tasks, keys, ids in _iter_token_chunks(batches, DOC_ID, assign_tasks):
        yield pack_by_block(tasks, key=keys, **{DOC_ID: ids})


def _score_block(
    parents: Sequence[ParentTotals],
    n_blocks: int,
    model_data: pa.Table,
    tokens: pa.Table,
) -> pa.Table:
    words, context, target, customers, extra_tables = unpack_arrays(
        model_data, *PAIR_ARRAYS, "extra"
    )
    word_stats = model_data.drop_columns([*PAIR_ARRAYS, "extra"]).sort_by(SENDER)
    (frequency,), model = unpack_arrays(word_stats, "frequency"), parents[0].model

    # A context's customer count equals its word frequency, so all samples share the same denominator.
    weight = customers - model.discount * (customers > 0)
    weight[customers > 1] -= model.discount * extra_tables.reshape(
        len(parents), -1
    ).mean(axis=0)
    for i, parent in enumerate(parents):
        tables, mass = unpack_arrays(word_stats, f"tables_{i}", f"mass_{i}")
        weight += (model.strength + model.discount * tables)[context] * (
            parent.probability(mass) / len(parents)
        )[target]
    score = np.log10(weight / (model.strength + frequency)[context])
    base_total = parents[0].n_tokens + BASE_SMOOTHING * (parents[0].n_words + 1)
    base_score = np.log10((frequency + BASE_SMOOTHING) / base_total)

    keys, ids = unpack_arrays(tokens, "key", DOC_ID)
    (order, pair_keys), (unique_keys, inverse) = sort_hashes(
        _pair_keys(words[context], words[target])
    ), factorize_hashes(keys)
    pair_idx = order[np.searchsorted(pair_keys, unique_keys)][inverse]
    word_idx = target[pair_idx]
    starts = find_run_starts(ids)
    token_metrics = (
        (words == BOUNDARY)[word_idx],
        np.ones(len(ids), bool),
        (frequency > 0)[word_idx],
        base_score[word_idx],
        score[pair_idx],
    )
    sums = {
        name: np.add.reduceat(values, starts)
        for name, values in zip(SUMS, token_metrics)
    }
    doc_blocks = assign_blocks(
        mix_hashes(ids[starts].view(np.uint64)).view(np.int64), n_blocks
    )
    return pa.table(pack_by_block(doc_blocks, **{DOC_ID: ids[starts]}, **sums))


def _sum_document_scores(sent: pa.Table) -> pa.Table:
    ids, *partial_sums = unpack_arrays(sent, DOC_ID, *SUMS)
    idx, *sums = _sum_by_key(ids, *partial_sums)
    return pa.table([ids[idx], *sums], [DOC_ID, *SUMS])

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from curbcast.llm import blocks as block_exchange
from curbcast.llm import perplexity
from curbcast.llm.batches import hash_words
from curbcast.llm.blocks import unpack_arrays
from curbcast.llm.perplexity import (
    BOUNDARY,
    PAIR_ARRAYS,
    PitmanYorParams,
    SamplerState,
    score_documents,
)
from curbcast.llm.seating import sample_new_table_weight, sample_table_counts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

SHORT_CHAIN = PitmanYorParams(burn_in=0, samples=1)


def compute_table_count_distribution(
    customers: int, new_table_weight_fn, discount: float
) -> np.ndarray:
    """Compute the exact Chinese restaurant process table count distribution, adding one customer at a time."""
    weights = np.eye(1, customers + 1)[0]
    table_counts = np.arange(customers + 1)
    for n_seated in range(customers):
        weights = weights * (n_seated - discount * table_counts) + np.roll(
            weights * new_table_weight_fn(table_counts), 1
        )
        weights /= weights.sum()
    return weights


@pytest.mark.parametrize(
    ("customers", "pull"),
    [(2, 0.3), (9, 2.0), (64, 20.0), (65, 0.05), (400, 30.0), (400, 900.0)],
)
def test_sampled_table_counts_follow_chinese_restaurant_process(customers, pull):
    samples = sample_table_counts(
        np.full(20_000, customers), np.full(20_000, pull), 0.7, np.random.default_rng(0)
    )
    pmf = compute_table_count_distribution(customers, lambda _: pull, 0.7)
    table_counts = np.arange(customers + 1)
    assert samples.mean() == pytest.approx(pmf @ table_counts, rel=0.02)
    assert samples.std() == pytest.approx(
        math.sqrt(pmf @ table_counts**2 - (pmf @ table_counts) ** 2), rel=0.1
    )
    assert 1 <= samples.min() and samples.max() <= customers


def test_gibbs_sweeps_converge_to_table_count_posterior():
    rng = np.random.default_rng(1)
    table_counts = np.ones(20_000, int)
    for _ in range(25):
        table_counts = sample_table_counts(
            np.full(len(table_counts), 12),
            0.4 * sample_new_table_weight(table_counts, 0.6, 3.0, rng),
            0.6,
            rng,
        )
    posterior = compute_table_count_distribution(
        12, lambda n_tables: 0.4 * (3.0 + 0.6 * n_tables), 0.6
    )
    np.testing.assert_allclose(
        np.bincount(table_counts, minlength=13) / len(table_counts),
        posterior,
        atol=0.012,
    )


def extract_bigrams(text: str | None) -> list[tuple[int, int]]:
    tokens = hash_words(pa.array([text], pa.string())).values.view(np.int64).tolist()
    return list(zip([BOUNDARY, *tokens], [*tokens, BOUNDARY]))


def reference_predictive_probability(
    bigram_counts: Counter, blocks: dict, vocabulary: dict, sample
):
    """Return the standard Pitman-Yor predictive probability function, recomputing all totals from the sampled table counts."""
    model = sample.parent.model
    table_counts = Counter(set(bigram_counts))
    for block_id, extra_tables in sample.parties.collect():
        words, context_indexes, word_indexes, _ = blocks[block_id]
        table_counts.update(
            {
                (words[v], words[w]): n
                for v, w, n in zip(context_indexes, word_indexes, extra_tables)
            }
        )
    context_counts = Counter()
    context_tables = Counter()
    word_tables = Counter()
    for (v, w), n in bigram_counts.items():
        assert 1 <= table_counts[v, w] <= n
        context_counts[v], context_tables[v], word_tables[w] = (
            context_counts[v] + n,
            context_tables[v] + table_counts[v, w],
            word_tables[w] + table_counts[v, w],
        )
    mass = {
        w: m
        for row in sample.words.collect()
        for w, m in zip(vocabulary[row.block], row.mass)
    }
    parent_tables = Counter(
        {
            w: round((n - mass[w]) / model.parent_discount)
            for w, n in word_tables.items()
        }
    )
    assert all(
        1 <= parent_tables[w] <= n for w, n in word_tables.items()
    ) and table_counts.total() > len(table_counts)
    base_mass = (
        model.parent_strength + model.parent_discount * parent_tables.total()
    ) / (len(word_tables) + 1)
    parent_normalizer = model.parent_strength + word_tables.total()

    def predict_probability(v: int, w: int | None) -> float:
        parent_prob = (
            word_tables[w] - model.parent_discount * parent_tables[w] + base_mass
        ) / parent_normalizer
        backoff = model.strength + model.discount * context_tables[v]
        return (
            bigram_counts[v, w]
            - model.discount * table_counts[v, w]
            + backoff * parent_prob
        ) / (model.strength + context_counts[v])

    return predict_probability


def unpack_blocks(df):
    """Convert each packed column of a block DataFrame to an array column."""
    table = df.toArrow()
    packed_columns = [
        field.name for field in table.schema if pa.types.is_struct(field.type)
    ]
    arrays = {
        name: [unpack_arrays(table[i : i + 1], name)[0] for i in range(len(table))]
        for name in packed_columns
    }
    return df.sparkSession.createDataFrame(
        pa.table({"block": table["block"], **arrays})
    )


def test_scores_match_reference_predictions_averaged_over_samples(spark, monkeypatch):
    rng = random.Random(4)
    phrases = [generate_text(i, 3) for i in range(25)]
    texts = [" ".join(rng.choices(phrases, k=15)) for _ in range(60)]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "la " * 20_000, "unheard of"]
    train_mask = [i % 5 != 0 for i in range(len(texts))]
    calls = []
    original_document_sums = perplexity._document_sums
    monkeypatch.setattr(
        perplexity,
        "_document_sums",
        lambda *args: calls.append(args) or original_document_sums(*args),
    )
    params = PitmanYorParams(burn_in=0, samples=2)
    scores = collect_by_doc_id(
        score_documents(
            make_documents_df(spark, texts),
            F.col("doc_id") % 5 != 0,
            params,
            block_bytes=9_000,
        )
    )

    bigram_counts = Counter(
        bigram
        for text, is_train in zip(texts, train_mask)
        if is_train
        for bigram in extract_bigrams(text)
    )
    unigram_counts = Counter(w for _, w in bigram_counts.elements())
    _, pairs, initial_state, samples, *_ = calls[0]
    bigram_blocks = unpack_blocks(pairs.select("block", "parties.*")).select(
        "block", F.struct(*PAIR_ARRAYS)
    )
    layout = dict(bigram_blocks.collect()), dict(
        unpack_blocks(initial_state.words.select("block", "words")).collect()
    )
    samples = [
        SamplerState(
            sample.parent, unpack_blocks(sample.words), unpack_blocks(sample.parties)
        )
        for sample in samples
    ]
    predictors = [
        reference_predictive_probability(bigram_counts, *layout, sample)
        for sample in samples
    ]
    for predictor in predictors:
        assert sum(
            predictor(BOUNDARY, w) for w in [*unigram_counts, None]
        ) == pytest.approx(1)
    n_train = unigram_counts.total()
    for doc_id, text in enumerate(texts):
        row, bigrams = scores[doc_id], extract_bigrams(text)
        assert row[1:4] == (
            len(bigrams),
            sum(w in unigram_counts for _, w in bigrams),
            n_train,
        )
        expected_base_score = sum(
            math.log10(
                (unigram_counts[w] + 0.1) / (n_train + 0.1 * (len(unigram_counts) + 1))
            )
            for _, w in bigrams
        )
        assert row.base_score == pytest.approx(expected_base_score, rel=1e-10)
        expected_score = sum(
            math.log10(sum(predictor(*bigram) for predictor in predictors) / 2)
            for bigram in bigrams
        )
        assert row.score == pytest.approx(expected_score, rel=1e-5)
    assert all(scores[i].score > 0.7 * scores[i].base_score for i in range(0, 60, 5))


def test_scores_are_independent_of_blocks_per_task(spark, monkeypatch):
    rng = random.Random(5)
    phrases = [generate_text(i, 3) for i in range(25)]
    texts = [" ".join(rng.choices(phrases, k=15)) for _ in range(40)]
    block_bytes = sum(map(len, texts)) // (spark.sparkContext.defaultParallelism + 2)
    multi_block_scores = collect_by_doc_id(
        score_documents(
            make_documents_df(spark, texts), F.lit(True), SHORT_CHAIN, block_bytes
        )
    )
    monkeypatch.setattr(block_exchange, "LIGHT_BLOCKS_PER_TASK", 1)
    single_block_scores = collect_by_doc_id(
        score_documents(
            make_documents_df(spark, texts), F.lit(True), SHORT_CHAIN, block_bytes
        )
    )
    assert len(multi_block_scores) == len(single_block_scores) == len(texts)
    assert all(
        row[1:] == pytest.approx(single_block_scores[doc_id][1:], rel=1e-12)
        for doc_id, row in multi_block_scores.items()
    )


def test_duplicate_rows_count_in_training_but_are_reported_once(spark):
    docs = with_conflicting_columns(
        make_documents_df(
            spark, ["a b", "a b", "a b", "a b c"], doc_id=[1, 1, 2, None]
        ),
        "learned",
        "score",
    )
    scores = collect_by_doc_id(score_documents(docs, F.lit(True), SHORT_CHAIN))
    assert set(scores) == {1, 2} and scores[1][1:] == pytest.approx(scores[2][1:])
    assert (scores[1].n_tokens, scores[1].train_tokens) == (3, 9)


def test_all_tokens_are_out_of_vocabulary_without_training_data(spark):
    row = score_documents(
        make_documents_df(spark, ["a b"]), F.lit(None).cast("boolean"), SHORT_CHAIN
    ).first()
    assert row[1:] == pytest.approx((3, 0, 0, 0, 0, 1))


def test_empty_input_returns_no_rows(spark):
    assert (
        score_documents(
            make_documents_df(spark, []), F.lit(True), SHORT_CHAIN
        ).collect()
        == []
    )

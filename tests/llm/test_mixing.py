import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curbcast.llm.mixing import (
    apply_mixture,
    allocate_budget,
    mix_sources,
    assign_cyclic_weights,
    compute_corpus_stats,
)
from tests.llm.support import make_documents_df, with_conflicting_columns, words_of


@given(
    st.lists(st.tuples(st.integers(0, 50), st.integers(1, 5)), min_size=1, max_size=8),
    st.integers(0, 300),
)
def test_budget_allocation_matches_iterative_water_filling(sources, budget):
    capacities, weights = (dict(enumerate(column)) for column in zip(*sources))
    expected, capped = {}, {}
    while len(capped) < len(sources):
        unit_share = Fraction(
            budget - sum(capped.values()),
            sum(weights[i] for i in weights if i not in capped),
        )
        expected = {i: unit_share * weights[i] for i in weights if i not in capped}
        if not (
            over_capacity := {
                i: capacities[i]
                for i, target in expected.items()
                if target > capacities[i]
            }
        ):
            break
        capped |= over_capacity
    assert allocate_budget(capacities, weights, budget) == expected | capped


def test_stream_matches_local_fair_queueing_after_repartitioning(spark):
    rng = random.Random(7)
    sources = rng.choices(
        ["Z", "big", "small", "é", None], [8, 50, 1, 20, 20], k=900
    ) + ["blank", "blank", "big"]
    texts = ["w " * rng.choice([5, 5, 20, 60]) for _ in range(900)] + [
        None,
        " ",
        "w " * 3_000,
    ]
    docs = make_documents_df(spark, texts, source=sources)
    corpus_stats = compute_corpus_stats(docs.repartition(5))
    weights = assign_cyclic_weights(corpus_stats, (5, 2, 1))
    assert weights == {"Z": 5, "big": 2, "blank": 1, "small": 5, "é": 2, None: 1}
    mixture = mix_sources(corpus_stats, weights)
    targets = {row.source: row.target for row in mixture.targets.collect()}

    doc_epochs = docs.select("doc_id", F.explode(F.lit([1, 2, 3])).alias("epoch"))
    queued_words, schedule = Counter(), []
    for epoch, _, doc_id in sorted(
        doc_epochs.select(
            "epoch", F.xxhash64("doc_id", "epoch", F.lit(0)), "doc_id"
        ).collect()
    ):
        if size := len(words_of(texts[doc_id])):
            queued_words[sources[doc_id]] += size
            schedule.append(
                (
                    queued_words[sources[doc_id]] / targets[sources[doc_id]],
                    doc_id,
                    epoch,
                    size,
                )
            )
    schedule.sort()
    budget = sum(corpus_stats.source_sizes.values())
    expected = [
        (*entry, total)
        for entry, total in zip(schedule, accumulate(entry[-1] for entry in schedule))
        if total <= budget
    ]
    stream = mixture.stream.select(
        "finish_time", "doc_id", "epoch", "size", "stream_words"
    )
    assert sorted(map(tuple, stream.collect())) == expected

    assert (targets["small"], targets["blank"]) == (
        3 * corpus_stats.source_sizes["small"],
        0,
    )
    assert sum(targets.values()) == pytest.approx(budget)


def test_apply_mixture_resamples_rows_to_meet_source_targets(spark):
    sources = ["web"] * 180 + ["books"] * 20 + ["spam"] * 10 + ["books", "books"]
    docs = make_documents_df(
        spark,
        ["w " * 10] * len(sources),
        source=sources,
        doc_id=[*range(210), 199, None],
    )
    mixture = mix_sources(
        compute_corpus_stats(with_conflicting_columns(docs, "size", "epoch")),
        {"web": 1, "books": 1},
        budget=800,
    )
    mixed_rows = apply_mixture(
        with_conflicting_columns(docs, "uses", "copy"), mixture
    ).collect()
    assert {(row.uses, row["copy"]) for row in mixed_rows} == {("clash", "clash")}
    assert Counter(row.doc_id for row in mixed_rows if row.source != "web") == {
        **dict.fromkeys(range(180, 199), 2),
        199: 4,
    }
    assert len({row.doc_id for row in mixed_rows if row.source == "web"}) == 40

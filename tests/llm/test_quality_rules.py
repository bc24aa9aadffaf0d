import re
from collections import Counter

import numpy as np
import pytest

from curbcast.llm.quality_rules import RULES, fit_label_model, score_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    runs_python,
    sliding_windows,
    with_conflicting_columns,
    words_of,
)
from tests.support import frames_computed


def counted_by_hand(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigram_counts = Counter(sliding_windows(words, 3))
    repeated_positions = {
        i + k
        for i, trigram in enumerate(sliding_windows(words, 3))
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_text_metrics_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            "a a a",
            "a a a a",
            "a b c x a b c",
            "a b c A b c",
            "ab c d a bc d",
            "<a> & #1 | 5% * $",
        ],
        "same\nsame\n \n \nsame\r\nsame \n\nsame",
        *[generate_text(1, n) for n in (49, 50)],
        *[
            f"{generate_text(2, 20)} {generate_text(3, n)} {generate_text(2, 20)}"
            for n in (39, 40)
        ],
        f"{generate_text(4, 60_000)}\n{'again ' * 20_000}",
    ]
    scored_docs, _ = score_quality(make_documents_df(spark, texts))
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert scored_docs.orderBy("doc_id").select(*columns).collect() == list(
        map(counted_by_hand, texts)
    )
    assert scored_docs.filter("base_failed AND kept").isEmpty()


def test_expectation_maximization_recovers_accuracies_without_labels():
    rng = np.random.default_rng(6)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.5])
    true_labels = np.where(rng.random((50_000, 1)) < 0.75, 1, -1)
    votes = (
        true_labels
        * np.where(rng.random((50_000, 5)) < accuracies, 1, -1)
        * (rng.random((50_000, 5)) < 0.7)
    )
    model = fit_label_model(Counter(map(tuple, votes.tolist())), 5)
    assert (model.prior, *model.accuracies) == pytest.approx(
        (0.75, *accuracies), abs=0.015
    )


def test_rejects_low_quality_text_but_keeps_text_failing_one_weak_rule(spark):
    good_texts = [generate_text(i, 150) for i in range(150)] + [
        generate_text(-i, 150) + "\nMenu\nHome\nMenu\nMenu" for i in range(30)
    ]
    # Generate three kinds of synthetic low-quality text.
    corruptions = (
        lambda text: text.replace(" ", "### "),
        lambda text: text.replace(" ", " | "),
        str.upper,
    )
    bad_texts = [
        corrupt(generate_text(i, 150)) for corrupt in corruptions for i in range(10)
    ]
    with frames_computed() as computed_dfs:
        scored_docs, model = score_quality(
            make_documents_df(spark, good_texts + bad_texts)
        )
        rows = collect_by_doc_id(scored_docs)

    assert [rows[i].kept for i in range(len(rows))] == [True] * len(good_texts) + [
        False
    ] * len(bad_texts)
    assert all(-1 in rows[i].votes for i in range(150, 180))
    accuracy = {rule.name: value for rule, value in zip(RULES, model.accuracies)}
    assert accuracy["repeated_lines"] < 0.6 < 0.8 < accuracy["symbols"]
    assert not any(map(runs_python, computed_dfs))


def test_handles_null_ids_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, [generate_text(1, 80)] * 3, doc_id=[None, 1, 1]),
        "n_words",
        "votes",
        "kept",
    )
    assert [(row.n_words, row.kept) for row in score_quality(docs)[0].collect()] == [
        (80, True)
    ] * 3
    assert score_quality(make_documents_df(spark, []))[0].collect() == []

import numpy as np
import pytest

from curbcast.llm.batches import RaggedArray
from curbcast.llm.quality_model import (
    OptimizerSettings,
    fit_cumulative_link,
    grade_documents,
    train_ordinal_model,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def generate_graded_text(seed: int, n_words: int) -> str:
    """Generate synthetic text of grade ``seed % 3``: symbol-heavy (0), toxic (1) or clean (2)."""
    text = generate_text(seed, n_words)
    return [
        text.replace(" ", "*** "),
        f"{text} You IDIOT, {generate_text(-seed, 9)}",
        text,
    ][seed % 3]


def make_ratings_df(spark, ratings):
    return spark.createDataFrame(ratings, "doc_id long, grade long").coalesce(1)


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents_df(
        spark, [generate_graded_text(i, 30 + i) for i in range(300)] + [None]
    )
    invalid_ratings = [(1, None), (None, 1), (2, 7), (999, 0)]
    ratings = make_ratings_df(
        spark, [(i, i % 3) for i in range(301)] + [(0, 2), (1, 1), *invalid_ratings]
    )
    return train_ordinal_model(
        with_conflicting_columns(docs, "grade", "draw"),
        with_conflicting_columns(ratings, "text"),
        3,
        max_rated=250,
    )


def test_fit_recovers_true_weights_and_thresholds():
    rng, n = np.random.default_rng(9), 20_000
    inputs = rng.normal(size=(n, 3))
    weights = [1.5, -1.0, 0.0]
    thresholds = [-1.0, 0.5, 2.0]
    grades = np.searchsorted(thresholds, inputs @ weights + rng.logistic(size=n))
    offsets = 3 * np.arange(n + 1)
    features = RaggedArray(np.tile(np.arange(3), n), offsets), RaggedArray(
        inputs.ravel(), offsets
    )
    fitted = fit_cumulative_link(*features, grades, 4, OptimizerSettings())
    assert (*fitted.weights[:3], *fitted.thresholds) == pytest.approx(
        (*weights, *thresholds), abs=0.1
    )


def test_predicts_held_out_grades_and_keeps_only_clean_texts(spark, model):
    rows = collect_by_doc_id(
        grade_documents(
            make_documents_df(
                spark, [generate_graded_text(900 + i, 120) for i in range(60)]
            ),
            model,
            2,
        )
    )
    assert [round(rows[i].expected_grade) for i in range(60)] == [0, 1, 2] * 20
    assert [rows[i].kept for i in range(60)] == [False, False, True] * 20
    assert model.thresholds[0] < model.thresholds[1]


def test_grades_edge_case_long_and_duplicate_texts(spark, model):
    texts = [*EDGE_CASE_TEXTS, generate_text("long", 200_000), "twice", "twice"]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, doc_id=[None] * len(texts)),
        "kept",
        "expected_grade",
    )
    rows = grade_documents(docs, model, 1).collect()
    assert [row.text for row in rows] == texts and rows[-1] == rows[-2]
    assert all(0 <= row.tail_probability <= row.expected_grade <= 2 for row in rows)
    assert [row.kept for row in rows[:3]] == [False] * 3
    assert grade_documents(docs.limit(0), model, 1).collect() == []


def test_empty_training_sample_gives_uniform_grade_distribution(spark):
    docs = make_documents_df(spark, [generate_text(1, 50)])
    empty_model = train_ordinal_model(
        docs, make_ratings_df(spark, [(0, 2)]), 4, max_features=3
    )
    assert grade_documents(docs, empty_model, 3).first()[-3:] == pytest.approx(
        (1.5, 0.25, False)
    )

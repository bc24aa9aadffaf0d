import math
from collections import Counter

import pytest

from curbcast.llm.language_id import (
    CharNgramHasher,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.support import (
    SYLLABLES,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

TRAINING_SAMPLES = [
    (generate_text(i, 40, lang), lang)
    for lang, n in {"en": 60, "de": 12, "el": 5}.items()
    for i in range(n)
]


@pytest.fixture(scope="module")
def model(spark):
    texts, langs = zip(
        *TRAINING_SAMPLES, (generate_text(1, 900, "el"), None), (None, "xx")
    )
    return train_language_model(
        make_documents_df(spark, texts, lang=langs), CharNgramHasher(bits=20)
    )


def extract_char_ngrams(text: str) -> list[str]:
    padded = f"  {text.lower()}  "
    return [padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - 2)]


def test_identifies_language_of_short_and_long_unseen_texts(spark, model):
    texts, langs = zip(
        *[
            (generate_text(f"new {n}", n, lang), lang)
            for lang in SYLLABLES
            for n in (*range(4, 30), 200_000)
        ]
    )
    assert (
        identify_languages(make_documents_df(spark, texts, lang=langs), model)
        .filter("lang <> lang_pred")
        .isEmpty()
    )


def test_posteriors_match_naive_bayes_on_unhashed_ngrams(spark, model):
    counts = {
        lang: Counter(
            g
            for text, label in TRAINING_SAMPLES
            if label == lang
            for g in extract_char_ngrams(text)
        )
        for lang in SYLLABLES
    }
    texts = ["in", "e", "H", "ein the", "g ß"]
    vocabulary = set().union(*counts.values())
    for doc_id, row in collect_by_doc_id(
        identify_languages(make_documents_df(spark, texts), model)
    ).items():
        scores = {
            lang: sum(label == lang for _, label in TRAINING_SAMPLES)
            * math.prod(
                (freqs[g] + 0.1) / (freqs.total() + 0.1 * 2**20)
                for g in extract_char_ngrams(texts[doc_id])
                if g in vocabulary
            )
            ** (1 / 3)
            for lang, freqs in counts.items()
        }
        assert row.lang_pred == max(scores, key=scores.get)
        assert row.score == pytest.approx(
            max(scores.values()) / sum(scores.values()), rel=1e-3
        )


def test_texts_without_letters_are_undetermined_and_dropped(spark, model):
    docs = make_documents_df(
        spark,
        [None, "", " 12 €?", generate_text(1, 9), generate_text(1, 9)],
        doc_id=[1, 2, 3, None, None],
    )
    docs = with_conflicting_columns(docs, "Score", "lang_pred", "a.b")
    rows = identify_languages(docs, model).collect()
    assert [(row.lang_pred, round(row.score), row["a.b"]) for row in rows] == 3 * [
        ("und", 0, "clash")
    ] + 2 * [("en", 1, "clash")]
    assert filter_by_language_score(docs, model).collect() == docs.collect()[3:]
    assert model.languages == ("de", "el", "en")


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    docs = make_documents_df(spark, ["same", "same"], lang=["b", "a"])
    assert identify_languages(docs, train_language_model(docs)).first()[-2:] == (
        "a",
        0.5,
    )
    assert identify_languages(docs, train_language_model(docs.limit(0))).first()[
        -2:
    ] == ("und", 0)

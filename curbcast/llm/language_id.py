"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcast.llm.batches import (
    RaggedArray,
    build_count_matrix,
    iter_chunk_slices,
    make_text_udf,
)
from curbcast.llm.corpus import TEXT, with_struct_fields

UNDETERMINED = "und"

# Cap on languages times buckets. Bounds the data collected in training and the scoring broadcast (32 MB).
MAX_MODEL_CELLS = 1 << 23

# The 32-bit Fibonacci hashing multiplier, and a prime larger than any Unicode code point.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
HASH_BASE = np.uint32(1_114_117)


@dataclass(frozen=True)
class CharNgramHasher:
    """Hashes lowercased character n-grams of length 1 to ``longest`` into ``2 ** bits`` buckets."""

    longest: int = 3
    bits: int = 16

    def buckets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's text index and, per n-gram length, the bucket of the n-gram starting there."""
        # Pad with spaces to mark text boundaries and prevent n-grams from spanning adjacent texts.
        padding = " " * max(self.longest - 1, 1)
        padded = [
            padding + text for text in pc.utf8_lower(texts.fill_null("")).to_pylist()
        ]
        code_points = np.frombuffer(
            ("".join(padded) + padding).encode("utf-32-le"), np.uint32
        )
        text_idx = np.repeat(
            np.arange(len(padded), dtype=np.uint32), [len(text) for text in padded]
        )
        buckets = np.empty((self.longest, len(text_idx)), np.uint32)
        hashes = np.zeros(len(text_idx), np.uint32)
        for offset in range(self.longest):
            hashes = hashes * HASH_BASE + code_points[offset : offset + len(text_idx)]
            buckets[offset] = (hashes * HASH_MULTIPLIER) >> (32 - self.bits)
        return text_idx, buckets


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: each language's log prior and per-bucket log-probabilities."""

    grams: CharNgramHasher
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def train_language_model(
    labelled: DataFrame,
    hasher: CharNgramHasher = CharNgramHasher(),
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train a naive Bayes model on the n-gram counts of each full ``text``, using ``lang`` as the label.

    Rows with a null language are ignored, null texts contribute only to the prior, and duplicate rows are
    counted each time. Each task aggregates its texts into one count matrix, so no text is shuffled and a
    dominant language does not create a hot key.
    """
    examples = labelled.select(TEXT, "lang").dropna()
    n_buckets = 1 << hasher.bits
    max_languages = MAX_MODEL_CELLS // n_buckets
    doc_counts = dict(
        labelled.select("lang")
        .dropna()
        .groupBy("lang")
        .count()
        .limit(max_languages + 1)
        .collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"over {max_languages} languages need fewer than {hasher.bits} hash bits"
        )
    languages = tuple(sorted(doc_counts))

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), n_buckets), np.int64)
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch[TEXT].filter(pc.equal(batch["lang"], language))
                row = languages.index(language.as_py())
                for chunk in iter_chunk_slices(texts):
                    counts[row] += np.bincount(
                        hasher.buckets(texts[chunk])[1].ravel(), minlength=n_buckets
                    )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts.ravel()[cells]})

    totals = (
        examples.mapInArrow(count_ngrams, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(languages), n_buckets))
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    probabilities = (counts + smoothing) / (
        counts.sum(axis=1, keepdims=True) + smoothing * n_buckets
    )
    # Ignore n-grams unseen in every language; smoothing would otherwise favour the language with the least text.
    log_probabilities = np.where(counts.any(axis=0), np.log(probabilities), 0).astype(
        np.float32
    )
    class_counts = np.array([doc_counts[language] for language in languages], float)
    is_trained = counts.any(axis=1)
    labels = tuple(
        language for language, has_text in zip(languages, is_trained) if has_text
    )
    return LanguageModel(
        hasher,
        labels,
        np.log(class_counts[is_trained] / max(class_counts.sum(), 1)),
        log_probabilities[is_trained],
    )


def predicted_language(docs: DataFrame, model: LanguageModel) -> Column:
    """Return a struct of ``lang_pred`` and ``score`` for the ``text`` of ``docs``; see ``identify_languages``."""
    log_probs_bc = docs.sparkSession.sparkContext.broadcast(model.log_probabilities)
    hasher = model.grams
    log_priors = model.log_priors
    labels = [*model.languages, UNDETERMINED]

    def predict(texts: pa.Array) -> dict[str, pa.Array]:
        if not len(log_priors):
            return {
                "lang_pred": pa.repeat(UNDETERMINED, len(texts)),
                "score": pa.repeat(0.0, len(texts)),
            }
        buckets, counts = build_count_matrix(
            *hasher.buckets(texts), len(texts), hasher.bits
        )
        log_likelihoods = np.column_stack(
            [
                RaggedArray(row[buckets.values] * counts, buckets.offsets).reduce()
                for row in log_probs_bc.value
            ]
        )
        # Each character is counted once per n-gram length, so rescale the log-likelihood to avoid overconfidence.
        logits = log_priors + log_likelihoods / hasher.longest
        posterior = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        label_idx = np.where(has_letter, logits.argmax(axis=1), len(labels) - 1)
        return {
            "lang_pred": pa.array(labels).take(label_idx),
            "score": pa.array(posterior * has_letter),
        }

    return make_text_udf(predict, "lang_pred string, score double")(F.col(TEXT))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each full ``text``, and its posterior as ``score``.

    Texts that are null or have no letters get "und" with a score of 0, as do all texts if the model has no
    languages. Ties resolve to the language that sorts first. No shuffle is required.
    """
    return with_struct_fields(docs, predicted_language(docs, model))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to rows whose predicted language has a posterior of at least ``min_score``."""
    return docs.filter(predicted_language(docs, model)["score"] >= min_score)

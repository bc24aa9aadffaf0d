"""A quality classifier trained by ordinal regression on graded ratings (McCullagh, 1980).

A linear model over hashed text features gives each text a latent score, and ordered thresholds map that
score to grades: ``P(grade >= k) = sigmoid(latent - thresholds[k - 1])``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcast.llm.batches import (
    RaggedArray,
    build_count_matrix,
    hash_strings,
    mix_hashes,
    lengths_to_offsets,
    iter_chunk_slices,
    split_words,
    make_text_udf,
)
from curbcast.llm.corpus import DOC_ID, TEXT, select_doc_texts, with_struct_fields
from curbcast.llm.staging import stored

# The first STYLE_BUCKETS buckets hold style (word shape) features, and the rest hold lexical features.
FEATURE_BITS = 18
STYLE_BUCKETS = 1 << 12

# A word shape keeps punctuation and collapses each run of uppercase letters, other letters or digits to one character.
SHAPE_RULES = ((r"\p{Lu}+", "A"), (r"[\p{Ll}\p{Lo}\p{M}]+", "a"), (r"\p{N}+", "0"))
STEM_LETTERS = 4

# Limits on the training sample: the number of documents and their total number of features.
MAX_RATED = 20_000
MAX_SAMPLE_FEATURES = 8_000_000


@dataclass(frozen=True)
class OrdinalModel:
    """A weight per feature bucket, and ascending thresholds, one for each grade above 0."""

    weights: np.ndarray
    thresholds: np.ndarray


@dataclass(frozen=True)
class OptimizerSettings:
    """Settings for AdaGrad dual averaging (Duchi, Hazan and Singer, 2011). ``sparsity`` is the L1 weight penalty."""

    epochs: int = 12
    batches: int = 24
    rate: float = 1.0
    sparsity: float = 1.0
    seed: int = 0


def extract_hashed_features(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return the hashed feature buckets of each text and their values.

    Lexical features are binary indicators for words and stems, since one insult matters in a text of any length.
    Style features use the relative frequency of each word shape, counting consecutive repeats of a word separately.
    """
    words, vocabulary = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(vocabulary), r"[^\pL\pN\pM]+", ""
    )
    shapes = vocabulary
    for pattern, replacement in SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    lexical = np.array(
        [
            hash_strings(normalized),
            mix_hashes(
                hash_strings(pc.utf8_slice_codeunits(normalized, 0, STEM_LETTERS))
            ),
        ]
    )
    lexical = STYLE_BUCKETS + lexical % ((1 << FEATURE_BITS) - STYLE_BUCKETS)

    rows = words.rows
    is_repeat = (np.diff(words.values, prepend=-1) == 0) & (
        np.diff(rows, prepend=-1) == 0
    )
    style = mix_hashes(hash_strings(shapes)[words.values] + is_repeat) % STYLE_BUCKETS
    features, counts = build_count_matrix(
        rows, np.vstack([style, lexical[:, words.values]]), len(texts), FEATURE_BITS
    )
    frequencies = counts / words.lengths[features.rows]
    return features, np.where(
        features.values < STYLE_BUCKETS, 8 * np.sqrt(frequencies), 1
    ).astype(np.float32)


def train_ordinal_model(
    docs: DataFrame,
    ratings: DataFrame,
    n_grades: int,
    max_rated: int = MAX_RATED,
    max_features: int = MAX_SAMPLE_FEATURES,
    optimizer: OptimizerSettings = OptimizerSettings(),
) -> OrdinalModel:
    """Train on the full text of a sample of the rated documents.

    ``ratings`` has ``doc_id`` and a ``grade`` below ``n_grades``. Documents are sampled in order of their hashed
    id, until there are ``max_rated`` of them or their total feature count would exceed ``max_features``. Null
    or out-of-range ratings and ratings for unknown ids are ignored. A document with several ratings gets its
    lowest grade. With no ratings, all grades are equally likely.
    """
    if n_grades < 2:
        raise ValueError("there must be at least two grades")
    valid_ratings = ratings.select(DOC_ID, "grade").filter(
        F.col("grade").between(0, n_grades - 1)
    )
    doc_grades = (
        valid_ratings.join(docs.select(DOC_ID), DOC_ID, "left_semi")
        .groupBy(DOC_ID)
        .agg(F.min("grade").alias("grade"))
    )
    sampled_grades = (
        doc_grades.withColumn("draw", F.xxhash64(DOC_ID, F.lit(optimizer.seed)))
        .orderBy("draw")
        .limit(max_rated)
    )
    labeled_texts = (
        select_doc_texts(docs)
        .join(F.broadcast(sampled_grades), DOC_ID)
        .select("draw", F.col("grade").cast("long"), TEXT)
    )

    schema = "draw long, grade long, buckets array<int>, values array<float>"
    sample = stored(
        labeled_texts.mapInArrow(_featurize, schema).dropDuplicates(["draw"])
    )
    sizes = (
        sample.select("draw", F.size("buckets").alias("size")).toArrow().sort_by("draw")
    )
    overflow_keys = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) > max_features
    ]
    rows = (
        (
            sample.filter(F.col("draw") < int(overflow_keys[0]))
            if len(overflow_keys)
            else sample
        )
        .toArrow()
        .sort_by("draw")
    )
    offsets = lengths_to_offsets(pc.list_value_length(rows["buckets"]).to_numpy())
    buckets, values = (
        RaggedArray(np.asarray(pc.list_flatten(rows[name])), offsets)
        for name in ("buckets", "values")
    )
    return fit_cumulative_link(
        buckets, values, rows["grade"].to_numpy(), n_grades, optimizer
    )


def grade_documents(
    docs: DataFrame, model: OrdinalModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Score each full text and add ``expected_grade``, ``tail_probability`` (of ``min_grade`` or better) and ``kept``.

    The ``min_probability`` threshold is inclusive. Null or empty text has no features, so its prediction
    depends only on the model's thresholds and it is never kept. Requires no shuffle.
    """
    if not 0 < min_grade <= len(model.thresholds):
        raise ValueError(
            f"the lowest grade to keep must be from 1 to {len(model.thresholds)}"
        )
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    thresholds = model.thresholds

    def predict_grades(texts: pa.Array) -> dict[str, pa.Array]:
        features, values = extract_hashed_features(texts)
        latent = RaggedArray(
            weights.value[features.values] * values, features.offsets
        ).reduce()
        tail_probs = _sigmoid(latent[:, None] - thresholds)
        expected_grade = tail_probs.sum(axis=1)
        tail_prob = tail_probs[:, min_grade - 1]
        is_kept = (tail_prob >= min_probability) & (features.lengths > 0)
        return {
            "expected_grade": pa.array(expected_grade),
            "tail_probability": pa.array(tail_prob),
            "kept": pa.array(is_kept),
        }

    schema = "expected_grade double, tail_probability double, kept boolean"
    return with_struct_fields(docs, make_text_udf(predict_grades, schema)(F.col(TEXT)))


def fit_cumulative_link(
    buckets: RaggedArray,
    values: RaggedArray,
    grades: np.ndarray,
    n_grades: int,
    optimizer: OptimizerSettings,
) -> OrdinalModel:
    """Fit a cumulative link model by maximising the L1-penalised likelihood.

    Thresholds are parameterised as the first threshold followed by log-scale gaps, which keeps them ordered.
    """
    cumulative_probs = np.cumsum(np.bincount(grades, minlength=n_grades) + 1)[:-1] / (
        len(grades) + n_grades
    )
    initial_thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
    steps = np.append(initial_thresholds[0], np.log(np.diff(initial_thresholds)))
    step_grad_sq_sum = np.ones(n_grades - 1)
    weights = np.zeros(1 << FEATURE_BITS)
    grad_sum = np.zeros(1 << FEATURE_BITS)
    grad_sq_sum = np.ones(1 << FEATURE_BITS)

    rng = np.random.default_rng(optimizer.seed)
    n_seen = 0
    for _ in range(optimizer.epochs):
        mean_weights = np.zeros_like(weights)
        mean_steps = np.zeros_like(steps)
        for batch in np.array_split(rng.permutation(len(grades)), optimizer.batches):
            features = buckets.take(batch)
            feature_values = values.take(batch).values
            latent = RaggedArray(
                weights[features.values] * feature_values, features.offsets
            ).reduce()
            latent_grad, step_grad = _log_likelihood_gradients(
                latent, grades[batch], steps
            )
            step_grad_sq_sum += step_grad**2
            steps += optimizer.rate * step_grad / np.sqrt(step_grad_sq_sum)

            grad = np.bincount(
                features.values,
                feature_values * latent_grad[features.rows],
                len(weights),
            )
            grad_sum = grad_sum + grad
            grad_sq_sum = grad_sq_sum + grad**2
            n_seen = n_seen + len(batch)
            penalty = optimizer.sparsity * n_seen / max(len(grades), 1)
            weights = (
                optimizer.rate
                * (grad_sum - grad_sum.clip(-penalty, penalty))
                / np.sqrt(grad_sq_sum)
            )
            mean_weights += weights / optimizer.batches
            mean_steps += steps / optimizer.batches
    # Averaging the parameters over the last epoch smooths out mini-batch noise.
    return OrdinalModel(mean_weights, _steps_to_thresholds(mean_steps))


def _featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in iter_chunk_slices(batch[TEXT])
    ):
        features, values = extract_hashed_features(rows[TEXT])
        bucket_lists = pa.ListArray.from_arrays(
            features.offsets, features.values.astype(np.int32)
        )
        value_lists = pa.ListArray.from_arrays(features.offsets, values)
        yield rows.drop_columns(TEXT).append_column(
            "buckets", bucket_lists
        ).append_column("values", value_lists)


def _log_likelihood_gradients(
    latent: np.ndarray, grades: np.ndarray, steps: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood gradients with respect to the latent scores and the threshold parameters (``steps``)."""
    bounds = np.concatenate([[-np.inf], _steps_to_thresholds(steps), [np.inf]])
    prob_at_least = _sigmoid(latent - bounds[grades])
    prob_above = _sigmoid(latent - bounds[grades + 1])
    gap_term = 1 / np.expm1(np.diff(bounds))[grades]
    bound_grad = np.bincount(grades, prob_at_least - 1 - gap_term, len(bounds))
    bound_grad += np.bincount(grades + 1, prob_above + gap_term, len(bounds))
    return 1 - prob_at_least - prob_above, np.cumsum(bound_grad[-2:0:-1])[
        ::-1
    ] * np.append(1, np.exp(steps[1:]))


def _steps_to_thresholds(steps: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(steps[0], np.exp(steps[1:])))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))

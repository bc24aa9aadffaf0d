"""Quality filtering by weak supervision, in built-in expressions only.

Each rule votes for a text, against it, or abstains. Expectation-maximisation learns from the rules'
agreement alone how often each is right, so one unreliable rule no longer rejects a good document.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcast.llm.corpus import DOC_ID, WORD_PATTERN, bind_once, text_or_empty
from curbcast.llm.staging import stored

# Texts that are this short, or more than this repetitive, are rejected whatever the votes say.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Bounds the distinct vote patterns, which are all that is collected, at 3 ** 12.
MAX_RULES = 12

# Before any evidence, a rule is taken to have been right on 7 of 10 votes.
PRIOR_ACCURACY = 0.7
PRIOR_VOTES = 10

# Signals that count the matches of a pattern. An odd word is anything but letters in ordinary case
# with ordinary punctuation around them.
PATTERN_SIGNALS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_odd_words": r"""(?:^|\s)(?!["'(«¿¡“]?\p{L}[\p{Ll}\p{Lo}\p{M}'’-]*+["')»”]?[.,;:?!]?(?!\S))\S""",
    "n_shouted_words": r"\p{Lu}{3,}",
    "n_numbers": r"[0-9]+",
    "n_sentence_breaks": r"[.?!](?<=[\p{Ll}\p{Lo}].) +[\p{Lu}\p{Lo}]",
}


@dataclass(frozen=True)
class LabelingRule:
    """SQL conditions on the signals: the rule votes -1 if ``bad`` holds, else 1 if ``good`` does, else 0."""

    name: str
    bad: str = "false"
    good: str = "false"

    def vote(self) -> Column:
        return F.when(F.expr(self.bad), -1).when(F.expr(self.good), 1).otherwise(0)


# The absence of one defect says little about the others, so rules that look for a defect never vote in favour.
RULES = (
    LabelingRule("symbols", bad="n_symbols > 0.1 * n_words"),
    LabelingRule("shouting", bad="n_shouted_words > 0.3 * n_words"),
    LabelingRule("numbers", bad="n_numbers > 0.3 * n_words"),
    LabelingRule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    LabelingRule("repeated_phrases", bad="n_repeat_words > 0.3 * n_words"),
    LabelingRule(
        "poor_vocabulary", bad="n_words >= 20 AND n_distinct_words < 3 * sqrt(n_words)"
    ),
    LabelingRule(
        "word_length", bad="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"
    ),
    LabelingRule(
        "plain_words",
        bad="n_odd_words > 0.3 * n_words",
        good="n_odd_words < 0.15 * n_words",
    ),
    LabelingRule(
        "sentences",
        bad="n_words > 100 * (n_sentence_breaks + 1)",
        good="n_words > 0 AND n_words BETWEEN 3 * n_sentence_breaks AND 40 * n_sentence_breaks",
    ),
    LabelingRule(
        "fresh_prose",
        good="n_words >= 50 AND n_odd_words + n_repeat_words + n_symbols < 0.2 * n_words",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The share of good documents, and for each rule the chance that a vote of it is right."""

    prior: float
    accuracies: tuple[float, ...]

    def log_odds(self, votes: Sequence[int] | Column) -> float | Column:
        weights = map(_logit, self.accuracies)
        return sum(
            (votes[i] * weight for i, weight in enumerate(weights)), _logit(self.prior)
        )


def fit_label_model(
    patterns: Mapping[tuple[int, ...], int],
    n_rules: int,
    max_steps: int = 500,
    tolerance: float = 1e-7,
) -> LabelModel:
    """Expectation-maximisation over the number of documents with each pattern of votes.

    Votes are independent given the true quality, and abstaining says nothing. No accuracy falls below a
    half, so a useless rule is ignored and never read backwards.
    """
    model = LabelModel(0.5, (PRIOR_ACCURACY,) * n_rules)
    counted = sorted(patterns.items())
    cast = [
        PRIOR_VOTES + sum(n for votes, n in counted if votes[i]) for i in range(n_rules)
    ]
    for _ in range(max_steps):
        good, right = 1.0, [PRIOR_ACCURACY * PRIOR_VOTES] * n_rules
        for votes, n in counted:
            posterior = 1 / (1 + math.exp(-model.log_odds(votes)))
            good += n * posterior
            for i, vote in enumerate(votes):
                if vote:
                    right[i] += n * (posterior if vote > 0 else 1 - posterior)
        previous = (model.prior, *model.accuracies)
        model = LabelModel(
            good / (sum(patterns.values()) + 2),
            tuple(max(r / c, 0.5) for r, c in zip(right, cast)),
        )
        if math.dist(previous, (model.prior, *model.accuracies)) < tolerance:
            break
    return model


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts that rules read, from each whole text and without a shuffle."""
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def signals(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_repeat_words": _count_repeated_trigram_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            **{
                name: F.regexp_count(text, F.lit(pattern))
                for name, pattern in PATTERN_SIGNALS.items()
            },
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    counts = bind_once(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
        lambda words: bind_once(lines, lambda ls: signals(words, ls)),
    )
    return docs.select(DOC_ID, F.inline(F.array(counts)))


def score_quality(
    docs: DataFrame, rules: Sequence[LabelingRule] = RULES, min_probability: float = 0.5
) -> tuple[DataFrame, LabelModel]:
    """One verdict per row of ``docs``, and the label model that was learned from all of them.

    A verdict is ``doc_id``, the signals, ``votes`` in the order of ``rules``, ``quality_probability``,
    ``base_failed`` and ``kept``. A null or empty text has all counts 0 and fails the base test. A
    probability equal to ``min_probability`` keeps. Null ids and repeated rows are judged like any other.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"expected 1 to {MAX_RULES} rules, got {len(rules)}")
    voted = stored(compute_text_signals(docs)).withColumn(
        "votes", F.array(*[rule.vote() for rule in rules])
    )
    model = fit_label_model(
        {tuple(votes): n for votes, n in voted.groupBy("votes").count().collect()},
        len(rules),
    )

    probability = 1 / (1 + F.exp(-model.log_odds(F.col("votes"))))
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    kept = ~base_failed & (probability >= min_probability)
    return (
        voted.withColumns(
            {
                "quality_probability": probability,
                "base_failed": base_failed,
                "kept": kept,
            }
        ),
        model,
    )


def _count_repeated_trigram_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs twice. Sorting makes equal windows neighbours."""

    def window_at(start: Column) -> Column:
        phrase = F.concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    def covered(ordered: Column) -> Column:
        def has_twin(window: Column, i: Column) -> Column:
            before = F.get(ordered, i - 1)
            after = F.get(ordered, i + 1)
            return (window["phrase"] == before["phrase"]) | (
                window["phrase"] == after["phrase"]
            )

        starts = F.filter(ordered, has_twin)["start"]
        return F.size(
            F.array_distinct(
                F.flatten(F.transform(starts, lambda at: F.array(at, at + 1, at + 2)))
            )
        )

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), window_at)
    return F.when(
        F.size(words) > 3, bind_once(F.sort_array(windows), covered)
    ).otherwise(0)


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))

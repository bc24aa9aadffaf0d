"""Test corpus builders and brute-force reference implementations of the corpus operators. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from curbcast.llm.corpus import DOCUMENTS, WORD_PATTERN

# Edge cases: null, blank, no letters, and whitespace characters that are not word delimiters.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "12 345 !?",
    "a",
    "no\xa0break\u2003here \x1c \x00 \x85",
    "Ünï 日本語 😀 İß",
)

SYLLABLES = {
    "en": "th he in er an ing tion ed ly wh".split(),
    "de": "sch ein ung keit ü ach pf tz ge ß".split(),
    "el": "και το να ος με ση ρα πο".split(),
}

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: object, n_words: int, lang: str = "en") -> str:
    """Generate sentences from random syllables. Texts with different seeds share no long substring."""
    rng, words = random.Random(f"{seed} {lang}"), []
    for i in range(n_words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        words.append(word.capitalize() if i % 10 == 0 else word + "." * (i % 10 == 9))
    return " ".join(words)


def replace_words(text: str, positions: Iterable[int], tag: object) -> str:
    words = text.split(" ")
    for position in positions:
        words[position] = f"edit{tag}x{position}"
    return " ".join(words)


def make_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    n_partitions: int = 3,
    **columns: Sequence,
) -> DataFrame:
    """Build a documents DataFrame with sequential IDs from 0. ``columns`` overrides the default values."""
    n = len(texts)
    defaults = {
        "doc_id": range(n),
        "text": texts,
        "lang": ["en"] * n,
        "source": ["web"] * n,
        "n_chars": [None] * n,
    }
    types = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64())
    arrays = {
        name: pa.array(values, dtype)
        for (name, values), dtype in zip({**defaults, **columns}.items(), types)
    }
    return spark.createDataFrame(pa.table(arrays), DOCUMENTS.schema).coalesce(
        n_partitions
    )


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    return docs.withColumns(dict.fromkeys(names, F.lit("clash")))


def collect_by_doc_id(rows: DataFrame) -> dict[int | None, Row]:
    return {row.doc_id: row for row in rows.collect()}


def runs_python(rows: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", rows._jdf.queryExecution().executedPlan().toString()
        )
    )


def words_of(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        WORD_PATTERN, (text or "").translate(_ASCII_LOWER) if lower else text or ""
    )


def sliding_windows(words: Sequence, width: int) -> list[tuple]:
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]


def shingle_set(text: str | None) -> set[tuple]:
    words = words_of(text, lower=True)
    return set(sliding_windows(words, min(5, len(words)))) if words else set()


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_duplicate_groups(
    texts: Mapping[int, str | None], threshold_pct: int
) -> dict[int, int]:
    shingles = {doc_id: shingle_set(text) for doc_id, text in texts.items()}
    candidates = (
        (a, b)
        for a, b in combinations(shingles, 2)
        if not shingles[a].isdisjoint(shingles[b])
    )
    edges = (
        (a, b)
        for a, b in candidates
        if 100 * len(shingles[a] & shingles[b])
        >= threshold_pct * len(shingles[a] | shingles[b])
    )
    return find_connected_components(shingles, edges)


def brute_force_contamination(
    texts: Mapping, items: Iterable[tuple], threshold_pct: int = 80
) -> set[tuple]:
    def extract_shingles(text: str | None) -> set[tuple]:
        return set(sliding_windows(re.findall(r"[^\W_]+", (text or "").lower()), 5))

    benchmark_shingles = [(item_id, extract_shingles(text)) for item_id, text in items]
    return {
        (doc_id, item_id, len(item_shingles & doc_shingles), len(item_shingles))
        for doc_id, doc_shingles in (
            (doc_id, extract_shingles(text)) for doc_id, text in texts.items()
        )
        for item_id, item_shingles in benchmark_shingles
        if item_shingles
        and 100 * len(item_shingles & doc_shingles)
        >= threshold_pct * len(item_shingles)
    }


def brute_force_repeated_spans(
    texts: Mapping[int, str | None], length: int
) -> dict[int, tuple[list[tuple], bytes]]:
    """Return each text's removed spans and remaining bytes after dropping every previously seen byte window."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"\x01" * length
            seen.add(data[start : start + length])
        spans = [match.span() for match in re.finditer(b"\x01+", removal_mask)]
        results[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
    return results

"""Corpus input tables and column expressions shared between operators."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcast.sources.inputs import InputTable

DOC_ID = "doc_id"
TEXT = "text"

DOCUMENTS = InputTable(
    "documents.parquet",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
BENCHMARK = InputTable("benchmark.parquet", "item_id bigint, text string")
LABELS = InputTable("labels.parquet", "doc_id bigint, quality bigint, toxic bigint")

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return F.coalesce(F.col(TEXT), F.lit(""))


def select_doc_texts(docs: DataFrame) -> DataFrame:
    """Select the id and text of rows with a non-null id, replacing null text with an empty string."""
    return docs.filter(F.col(DOC_ID).isNotNull()).select(
        F.col(DOC_ID).cast("long"), text_or_empty().alias(TEXT)
    )


def fold(n_folds: int) -> Column:
    """Assign each document to a fold deterministically by hashing its id."""
    return F.crc32(F.col(DOC_ID).cast("string")) % n_folds


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` references it inside a lambda."""
    return F.transform(F.array(value), func)[0]


def array_lit(values: Sequence, element_type: str) -> Column:
    """Return an array literal that is a single query plan node regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append a struct's fields as columns, replacing any with the same name. The struct is evaluated once."""
    expanded = F.inline(F.array(struct_col))
    field_names = {name.lower() for name in df.select(expanded).columns}
    other_cols = [
        F.col(f"`{name.replace('`', '``')}`")
        for name in df.columns
        if name.lower() not in field_names
    ]
    return df.select(*other_cols, expanded)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name

"""Build training shards from raw documents, materializing each stage before the next one reads it.

Run it as ``python corpus_pipeline.py --data FOLDER --save FOLDER``, or through ``spark-submit``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbcast.llm.corpus import BENCHMARK, DOC_ID, DOCUMENTS, TEXT, unique_column_name
from curbcast.llm.decontamination import find_leaks, remove_leaks
from curbcast.llm.language_id import filter_by_language_score, train_language_model
from curbcast.llm.mixing import (
    apply_mixture,
    mix_sources,
    assign_cyclic_weights,
    compute_corpus_stats,
)
from curbcast.llm.near_duplicates import (
    deduplicate_by_group,
    find_near_duplicate_groups,
)
from curbcast.llm.queries import N_SHARDS, SOURCE_WEIGHTS
from curbcast.llm.sharding import assign_shards, record_size, write_shards
from curbcast.llm.staging import stored
from curbcast.session import build_session


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, or are not confidently classified as a language seen in ``lang``."""
    return filter_by_language_score(docs, train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate group (80% similarity). Null ids are dropped."""
    return deduplicate_by_group(docs, find_near_duplicate_groups(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of a benchmark item in ``sf_dir``. Null ids are dropped."""
    return remove_leaks(docs, find_leaks(docs, BENCHMARK.read(spark, sf_dir)))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights, emitting each row up to three times. Rows with no words or no id are dropped."""
    corpus_stats = compute_corpus_stats(docs)
    return apply_mixture(
        docs,
        mix_sources(corpus_stats, assign_cyclic_weights(corpus_stats, SOURCE_WEIGHTS)),
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row. Copies of a repeated document are assigned independently."""
    hash_col, size_col, copy_col = (
        unique_column_name(docs, name) for name in ("identity", "size", "use")
    )
    hashed = docs.withColumns(
        {hash_col: F.xxhash64(DOC_ID, TEXT), size_col: record_size()}
    )
    numbered = hashed.withColumn(
        copy_col, F.row_number().over(Window.partitionBy(hash_col).orderBy(DOC_ID))
    )
    sharded = assign_shards(
        numbered, N_SHARDS, F.struct(hash_col, copy_col), F.col(DOC_ID), F.col(size_col)
    )
    return sharded.drop(hash_col, size_col, copy_col)


STAGES = [
    ("language_id", drop_unidentified),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages in order to the documents in ``sf_dir``."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="the folder with documents and benchmark",
    )
    parser.add_argument(
        "--save", required=True, metavar="FOLDER", help="a new folder for the shards"
    )
    arguments = parser.parse_args()
    write_shards(run(build_session(), arguments.data), arguments.save)

"""One report per operator, run with production settings over the full tables in a corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.llm.corpus import (
    BENCHMARK,
    DOC_ID,
    DOCUMENTS,
    LABELS,
    fold,
    text_or_empty,
)
from curbcast.llm.decontamination import find_leaks
from curbcast.llm.language_id import identify_languages, train_language_model
from curbcast.llm.licenses import scan_licenses
from curbcast.llm.minhash import MinHash
from curbcast.llm.mixing import mix_sources, assign_cyclic_weights, compute_corpus_stats
from curbcast.llm.near_duplicates import find_near_duplicate_groups
from curbcast.llm.perplexity import score_documents
from curbcast.llm.quality_model import grade_documents, train_ordinal_model
from curbcast.llm.quality_rules import score_quality
from curbcast.llm.repeats import remove_repeated_substrings
from curbcast.llm.sharding import assign_shards, record_size
from curbcast.llm.staging import stored

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
N_SHARDS = 40


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Say of each document whether it holds 80% of a benchmark item, how many items, and how much at most."""
    docs = DOCUMENTS.read(spark, data_dir)
    leaks = find_leaks(docs, BENCHMARK.read(spark, data_dir))
    leak_stats = leaks.groupBy(DOC_ID).agg(
        F.count("*").alias("n_items"), F.max("containment").alias("containment")
    )
    report = (
        docs.select(DOC_ID)
        .join(leak_stats, DOC_ID, "left")
        .fillna(0, ["n_items", "containment"])
    )
    return report.select(
        DOC_ID, (F.col("n_items") > 0).alias("contaminated"), "n_items", "containment"
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each document as junk (0), well formed but toxic (1) or clean (2), marking likely clean ones as kept."""
    docs = DOCUMENTS.read(spark, data_dir)
    grade = F.when(F.col("quality") == 0, 0).when(
        F.col("quality") == 1, 2 - F.col("toxic")
    )
    model = train_ordinal_model(
        docs, LABELS.read(spark, data_dir).withColumn("grade", grade), n_grades=3
    )
    return grade_documents(docs, model, min_grade=2).select(
        DOC_ID, "expected_grade", "tail_probability", "kept"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text statistics and the result of the weakly supervised quality filter."""
    scored, _ = score_quality(DOCUMENTS.read(spark, data_dir))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored.select(
        DOC_ID, *count_cols, "base_failed", "kept", "quality_probability"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license that applies to each document, if any, and every license text and notice matched in it."""
    return scan_licenses(DOCUMENTS.read(spark, data_dir)).select(
        DOC_ID, "license", "category", "matches"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reweight the sources into a mixture the size of the corpus, and report the words sampled from each document."""
    corpus_stats = compute_corpus_stats(DOCUMENTS.read(spark, data_dir))
    mixture = mix_sources(
        corpus_stats, assign_cyclic_weights(corpus_stats, SOURCE_WEIGHTS)
    )
    doc_cols = corpus_stats.documents.columns
    sampled = mixture.stream.select(*doc_cols, F.col("size").alias("taken"))
    word_counts = sampled.unionByName(
        corpus_stats.documents.withColumn("taken", F.lit(0))
    )
    word_counts = word_counts.groupBy(*doc_cols).agg(F.sum("taken").alias("taken"))
    report = word_counts.join(
        mixture.targets, word_counts["source"].eqNullSafe(mixture.targets["source"])
    )
    return report.select(
        DOC_ID, "size", "source_size", "target", "taken", word_counts["source"]
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of 100 bytes or more, and report per document the amount removed and a hash of the rest."""
    deduplicated = remove_repeated_substrings(
        DOCUMENTS.read(spark, data_dir), length=100
    )
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    summary_cols = {
        "n_removed": n_removed,
        "n_spans": F.size("spans").cast("long"),
        "kept_sha256": F.sha2("kept_bytes", 256),
    }
    return deduplicated.withColumns(summary_cols).select(
        DOC_ID, "n_bytes", *summary_cols
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 85% Jaccard similarity on five-word shingles, marking each group's smallest id as kept."""
    return find_near_duplicate_groups(
        DOCUMENTS.read(spark, data_dir), MinHash(min_percent=85)
    ).drop("n_rows")


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model and a unigram baseline, holding out a tenth of them from training."""
    held_out = fold(10) == 0
    scores = score_documents(DOCUMENTS.read(spark, data_dir), learn_from=~held_out)
    return scores.select(
        DOC_ID, held_out.alias("held_out"), *scores.drop(DOC_ID).columns
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = DOCUMENTS.read(spark, data_dir).withColumn("held_out", fold(3) == 1)
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        DOC_ID, "held_out", "lang_pred", "score"
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 40 shards balanced by bytes, keeping identical texts adjacent."""
    text = text_or_empty()
    metadata_cols = {
        "size": record_size(),
        "text_crc32": F.crc32(text),
        "text_hash": F.xxhash64(text),
    }
    records = stored(
        DOCUMENTS.read(spark, data_dir)
        .withColumns(metadata_cols)
        .select(DOC_ID, *metadata_cols)
    )
    sharded = assign_shards(
        records, N_SHARDS, F.col("text_hash"), F.col(DOC_ID), F.col("size")
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        DOC_ID, "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )

"""Validate the report queries on the sample corpus against SQL, brute-force results and held-out labels."""

import hashlib
import zlib

import pytest

from curbcast.llm import queries, queries_sql
from tests.llm.support import brute_force_repeated_spans, words_of
from tests.support import assert_same_rows, run_sql, to_pandas


@pytest.fixture(scope="module")
def report(spark, sample_dir):
    """Return a function that runs a report query and joins the result to the documents and their labels."""
    labeled_docs = run_sql(
        "FROM documents LEFT JOIN labels USING (doc_id)", sample_dir
    ).to_pandas()

    def run_report(query):
        rows = to_pandas(query(spark, sample_dir), "doc_id")
        assert rows.doc_id.tolist() == sorted(labeled_docs.doc_id)
        return rows.merge(labeled_docs)

    return run_report


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_leaks, queries_sql.BENCHMARK_LEAKS),
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATES),
    ],
    ids=["benchmark_leaks", "near_duplicates"],
)
def test_report_matches_sql(spark, sample_dir, query, sql):
    assert_same_rows(query(spark, sample_dir), run_sql(sql, sample_dir))


def test_repeated_passages(report):
    rows = report(queries.repeated_passages)
    expected = brute_force_repeated_spans(dict(zip(rows.doc_id, rows.text)), 100)
    assert list(zip(rows.n_bytes - rows.n_removed, rows.n_spans, rows.kept_sha256)) == [
        (len(remaining_bytes), len(spans), hashlib.sha256(remaining_bytes).hexdigest())
        for spans, remaining_bytes in expected.values()
    ]


def test_quality_grades(report):
    labeled_rows = report(queries.quality_grades).dropna()
    assert (
        labeled_rows.kept == ((labeled_rows.quality == 1) & (labeled_rows.toxic == 0))
    ).mean() > 0.97


def test_rule_verdicts(report):
    labeled_rows = report(queries.rule_verdicts).dropna().query("not base_failed")
    assert (labeled_rows.kept == (labeled_rows.quality == 1)).mean() > 0.99


def test_document_licenses(report):
    rows = report(queries.document_licenses)
    assert rows.license.notna().equals(
        rows.text.str.contains("(?i)(?:licensed|released) under|all rights reserved")
    )
    assert rows.license.nunique() == 5


def test_source_mix(report):
    rows = report(queries.source_mix)
    assert rows["size"].tolist() == [len(words_of(text)) for text in rows.text]
    assert (rows.taken <= 3 * rows["size"]).all()
    for _, source_rows in rows.groupby("source"):
        assert set(source_rows.source_size) == {source_rows["size"].sum()}
        assert source_rows.taken.sum() == pytest.approx(
            source_rows.target.iloc[0], abs=int(source_rows["size"].max())
        )


def test_document_perplexity(report):
    rows = report(queries.document_perplexity)
    held_out = rows[rows.held_out]
    assert set(rows.train_tokens) == {rows[~rows.held_out].n_tokens.sum()}
    assert (held_out.score > held_out.base_score).mean() > 0.8


def test_document_languages(report):
    held_out = report(queries.document_languages).query("held_out")
    assert len(held_out) > 250 and (held_out.lang_pred == held_out.lang).mean() > 0.99


def test_shard_manifest(report):
    rows = report(queries.shard_manifest)
    shard_sizes = rows.groupby("shard")["size"].sum()
    assert rows["size"].tolist() == [len(text.encode()) + 16 for text in rows.text]
    assert rows.text_crc32.tolist() == [zlib.crc32(text.encode()) for text in rows.text]
    assert (
        len(shard_sizes) == 40
        and (shard_sizes - shard_sizes.mean()).abs().max() <= rows["size"].max()
    )

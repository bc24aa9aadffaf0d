import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from curbcast.llm.sharding import assign_shards, record_size, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    runs_python,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, frames_computed


def assign_shards_by_text(docs_df, n_shards):
    return assign_shards(
        docs_df, n_shards, F.col("text"), F.col("doc_id"), record_size(), tolerance=0.05
    )


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shards_are_balanced_and_deterministic_under_key_skew(spark):
    rng = random.Random(8)
    texts = [f"{i // 2} " * rng.choice([1, 10, 60]) for i in range(4_000)] + [
        "one text, many times"
    ] * 2_000
    docs_df = make_documents_df(spark, texts)
    with frames_computed() as computed_dfs:
        sharded_df = assign_shards_by_text(docs_df, 16)
        rows = sharded_df.collect()

    sizes = Counter()
    for row in rows:
        sizes[row.shard] += len(row.text) + 16
    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    assert sizes.keys() == set(range(16)) and all(
        abs(size * 16 / sizes.total() - 1) <= 0.05 for size in sizes.values()
    )
    assert len({row.shard for row in rows if row.text == texts[-1]}) > 1
    assert_contiguous_slots(rows)
    assert sorted(
        assign_shards_by_text(docs_df.repartition(7), 16).collect()
    ) == sorted(rows)
    assert (
        not any(map(runs_python, computed_dfs))
        and get_executed_plan(sharded_df).count("Exchange") == 1
    )


def test_edge_case_duplicate_and_oversized_rows_round_trip_through_parquet(
    spark, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, "x" * 1_000_000, "twice", "twice", "no id"]
    docs_df = make_documents_df(
        spark, texts, doc_id=[*range(len(texts) - 3), 50, 50, None]
    )
    input_df = with_conflicting_columns(docs_df, "range", "place", "task")
    write_shards(
        assign_shards_by_text(with_conflicting_columns(input_df, "shard", "slot"), 40),
        str(tmp_path / "shards"),
    )

    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert Counter(written_df.select(input_df.columns).collect()) == Counter(
        input_df.collect()
    )
    assert_contiguous_slots(written_df.collect())

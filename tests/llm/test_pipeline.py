from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from curbcast.llm.staging import stored
from tests.llm.support import (
    make_documents_df,
    replace_words,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_text("benchmark item", 20)
CLEAN_TEXTS = [
    generate_text(i, 100, lang) for i in range(20) for lang in ("en", "de", "el")
]


@pytest.fixture
def data_dir(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1, None], "text": [BENCHMARK_ITEM, None]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


@pytest.fixture
def executors_keep_failing(spark, monkeypatch):
    """Simulate losing the only executor by dropping all shuffle outputs and cached blocks before each Parquet write."""
    original_write = DataFrameWriter.parquet
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def write_after_executor_loss(*args, **kwargs):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        return original_write(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_executor_loss)


def test_each_stage_processes_previous_stage_output(
    spark, data_dir, executors_keep_failing
):
    rejected_texts = [
        None,
        "",
        "1 2 3",
        CLEAN_TEXTS[0].upper(),
        replace_words(CLEAN_TEXTS[1], [50], 1),
        f"{generate_text('long', 30_000)} {BENCHMARK_ITEM}",
    ]
    texts = [*CLEAN_TEXTS, *rejected_texts, CLEAN_TEXTS[3], generate_text("no id", 50)]
    ids = [*range(66), 3, None]
    langs = [*["en", "de", "el"] * 19, *[None] * 9, "en", None]
    sources = [*["a"] * 15, *["b"] * 30, *[None] * 21, "a", "a"]
    docs = make_documents_df(spark, texts, doc_id=ids, lang=langs, source=sources)
    docs = with_conflicting_columns(docs, "score", "kept", "size", "use")
    input_columns, ids_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, data_dir))
        ids_by_stage[name] = Counter(row.doc_id for row in docs.collect())
        assert docs.columns == input_columns + ["shard", "slot"] * (name == "sharding")

    assert ids_by_stage["language_id"] == Counter(ids) - Counter([60, 61, 62])
    assert ids_by_stage["near_dedup"] == Counter([*range(60), 65])
    assert ids_by_stage["decontamination"] == Counter(range(60))
    source_counts = Counter(
        sources[doc_id] for doc_id in ids_by_stage["mixing"].elements()
    )
    assert source_counts == pytest.approx({"a": 37.5, "b": 15, None: 7.5}, abs=1)
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"]
    rows = docs.collect()
    assert (
        len({(row.shard, row.slot) for row in rows}) == 60
        and len({(row.doc_id, row.shard) for row in rows}) > 55
    )


def test_empty_corpus_passes_through_all_stages(spark, data_dir):
    make_documents_df(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    shards = corpus_pipeline.run(spark, data_dir)
    assert (shards.columns[-2:], shards.collect()) == (["shard", "slot"], [])

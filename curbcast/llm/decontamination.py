"""Benchmark decontamination by size-partitioned MinHash containment search, using only built-in expressions.

A short item has very low Jaccard similarity with a long document that contains it, so no single signature
length suits all pairs. As in LSH Ensemble (Zhu et al., 2016), sets are partitioned by size, here in powers of
two on both sides, and each pair of partitions uses a signature long enough to detect its least similar
contained pair. Signatures use one-permutation MinHash (Li, Owen and Zhang, 2012): the leading bits of a
shingle's hash select the coordinate, and each coordinate keeps its minimum hash. A signature therefore
contains all shorter ones, so a single pass over a document covers every item partition.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbcast.llm.corpus import (
    DOC_ID,
    array_lit,
    select_doc_texts,
    bind_once,
    text_or_empty,
)
from curbcast.llm.staging import with_join_hint, stored

# Words are lowercased runs of letters, marks and digits, so matching ignores case, spacing and punctuation.
ALNUM_WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"

# Shingles shared by more items are treated as prompt template text. Indexing one would pair all of those
# items with every document that contains it.
MAX_ITEMS_PER_SHINGLE = 16


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    min_containment: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-4,
) -> DataFrame:
    """The pairs in which a document holds at least ``min_containment`` of a benchmark item's shingles.

    Returns ``doc_id``, ``item_id``, ``n_shared``, ``n_item_shingles`` and ``containment``, all counted on
    the shingles themselves. A pair right at the threshold counts, and is missed with a chance of about
    ``miss_rate`` at most. Texts that are null or shorter than one shingle match nothing. Repeated rows
    on either side count once, and an item without an id is reported with a null one.
    """
    if not 0 < min_containment <= 1 or not 0 < miss_rate < 1 or shingle_words < 1:
        raise ValueError(
            "containment must lie in (0, 1], the miss rate in (0, 1), and a shingle needs a word"
        )
    texts = select_doc_texts(docs)
    index = stored(_index_items(items, min_containment, shingle_words, miss_rate))
    n_postings, max_extra_bits = index.agg(
        F.count("*"), F.coalesce(F.max("extra_bits"), F.lit(0))
    ).first()

    postings = with_join_hint(
        index.filter("posted").select("hash", "item", "extra_bits"), n_postings
    )
    signatures = _with_previous_hash(texts, shingle_words).filter(
        _is_coordinate_minimum(F.lit(max_extra_bits))
    )
    collisions = signatures.join(postings, "hash").filter(
        _is_coordinate_minimum(F.col("extra_bits"))
    )
    candidates = stored(collisions.select(DOC_ID, "item").distinct())

    candidate_docs = texts.join(
        with_join_hint(candidates.select(DOC_ID)), DOC_ID, "left_semi"
    )
    doc_shingles = candidate_docs.select(
        DOC_ID, F.explode(F.array_distinct(_shingles(shingle_words))).alias("shingle")
    )
    doc_shingles = doc_shingles.join(
        with_join_hint(index.select("hash"), n_postings),
        F.xxhash64("shingle") == F.col("hash"),
        "left_semi",
    )
    shared = candidates.join(index, "item").join(
        doc_shingles, [DOC_ID, "shingle"], "left_semi"
    )
    pairs = shared.groupBy(DOC_ID, "item", "item_id", "n_item_shingles", "needed").agg(
        F.count("*").alias("n_shared")
    )
    containment = (F.col("n_shared") / F.col("n_item_shingles")).alias("containment")
    return pairs.filter("n_shared >= needed").select(
        DOC_ID, "item_id", "n_shared", "n_item_shingles", containment
    )


def remove_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """The rows of ``docs``, unchanged, that have an id and hold no benchmark item."""
    contaminated_ids = with_join_hint(stored(leaks.select(DOC_ID)))
    return docs.filter(F.col(DOC_ID).isNotNull()).join(
        contaminated_ids, DOC_ID, "left_anti"
    )


def extra_signature_bits(n_shared: int, miss_rate: float) -> int:
    """Return log2 of the number of signature coordinates needed per document shingle.

    At that length, the probability that none of ``n_shared`` shingles is its coordinate's minimum
    is at most ``miss_rate``.
    """
    for bits in range(-32, 32):
        load_factor = 2.0**-bits
        p_minimum = -math.expm1(-load_factor) / load_factor
        if (1 - p_minimum) ** n_shared <= miss_rate:
            break
    return bits


def _shingles(width: int) -> Column:
    def build_shingles(words: Column) -> Column:
        starts = F.when(
            F.size(words) >= width, F.sequence(F.lit(0), F.size(words) - width)
        )
        return F.transform(
            starts,
            lambda start: F.concat_ws(" ", *[words[start + i] for i in range(width)]),
        )

    return bind_once(
        F.regexp_extract_all(F.lower(text_or_empty()), F.lit(ALNUM_WORD_PATTERN), 0),
        build_shingles,
    )


def _index_items(
    items: DataFrame, min_containment: float, width: int, miss_rate: float
) -> DataFrame:
    """Return one row per item and shingle, with the item's required overlap and its partition's signature length."""
    shingle_sets = items.select(
        "item_id", F.array_distinct(_shingles(width)).alias("shingles")
    ).distinct()
    size = F.size("shingles").cast("long")
    sized = shingle_sets.withColumns(
        {"item": F.xxhash64("item_id", "shingles"), "n_item_shingles": size}
    )
    index = (
        sized.withColumn("shingle", F.explode("shingles"))
        .drop("shingles")
        .withColumn("hash", F.xxhash64("shingle"))
    )
    index = index.withColumn(
        "needed", F.ceil(F.round(F.col("n_item_shingles") * min_containment, 9))
    )

    # Exclude template shingles from the postings, up to three quarters of the required overlap, and
    # partition the item by the remaining overlap, which is guaranteed to be in the postings.
    frequent = (
        index.groupBy("hash")
        .agg(F.count("*").alias("sharing"))
        .filter(F.col("sharing") > MAX_ITEMS_PER_SHINGLE)
    )
    item_window = Window.partitionBy("item")
    rank = F.row_number().over(item_window.orderBy(F.desc("sharing"), "hash"))
    is_posting = F.col("sharing").isNull() | (4 * rank > 3 * F.col("needed"))
    index = index.join(frequent, "hash", "left").withColumn("posted", is_posting)
    partition = F.floor(
        F.log2(F.col("needed") - F.count_if(~F.col("posted")).over(item_window))
    ).cast("int")
    extra_bits = array_lit(
        [extra_signature_bits(1 << power, miss_rate) for power in range(32)], "int"
    )
    return index.withColumn("extra_bits", extra_bits[partition]).drop("sharing")


def _with_previous_hash(texts: DataFrame, width: int) -> DataFrame:
    """Return each shingle hash with its predecessor in the document's sorted hashes and the document's size partition."""
    ordered = texts.select(
        DOC_ID,
        F.sort_array(F.transform(_shingles(width), lambda s: F.xxhash64(s))).alias(
            "hashes"
        ),
    )
    sized = ordered.withColumn(
        "size_bits", F.ceil(F.log2(F.size("hashes"))).cast("int")
    )
    # posexplode_outer prevents Spark from inferring a filter that would compute the hashes a second time.
    exploded = sized.select("*", F.posexplode_outer("hashes").alias("rank", "hash"))
    return exploded.select(
        DOC_ID,
        "size_bits",
        "hash",
        F.get("hashes", F.col("rank") - 1).alias("previous"),
    )


def _is_coordinate_minimum(extra_bits: Column) -> Column:
    """Check whether a hash is the minimum for its bit prefix, and so belongs to the signature of that length."""
    bits = F.least(F.greatest(F.col("size_bits") + extra_bits, F.lit(1)), F.lit(64))
    prefix_diff = F.call_function(
        "shiftrightunsigned", F.col("hash").bitwiseXOR(F.col("previous")), 64 - bits
    )
    return F.coalesce(prefix_diff != 0, F.lit(True))

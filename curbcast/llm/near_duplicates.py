"""Near-duplicate detection using an inverted-index join on MinHash coordinates.

Each distinct shingle set is indexed by its (coordinate, value) pairs. With posting lists ordered by length,
two sets that agree on enough coordinates must share a list in both prefixes. This prefix filter skips the
long lists caused by boilerplate and eliminates most documents early. Posting lists are never expanded into
pairs. Instead, each list selects its most representative document, and lists with the same representative
form a canopy. Each task counts collisions and verifies matches within one tile of a canopy, emitting only
edges that merge components.

A canopy too large for one tile is split into blocks. Each block is first joined with the canopy's centre,
which resolves a group of near duplicates in linear time. Only members still outside the centre's component
are then joined with the rest of the canopy.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcast.llm.batches import (
    RaggedArray,
    mix_hashes,
    iter_chunk_slices,
    find_run_starts,
    rebatch_by_key,
)
from curbcast.llm.components import COMPONENT, connected_components
from curbcast.llm.corpus import DOC_ID, TEXT, select_doc_texts
from curbcast.llm.minhash import MinHash
from curbcast.llm.staging import with_join_hint, stored
from curbcast.session import get_task_count

# Target block size and fixed per-document overhead, both measured in shingles.
BLOCK_LOAD = 500_000
DOCUMENT_LOAD = 1_000


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_load: int = BLOCK_LOAD
) -> DataFrame:
    """Return one row per id with ``n_shingles``, ``component_id`` (its group's minimum id), ``kept`` and ``n_rows``.

    Texts are split on ASCII whitespace and only A-Z are lowercased. Every match is verified against the
    full shingle sets, and the similarity threshold is inclusive. Null texts and texts without words never
    match. Duplicate rows are treated as one document and counted in ``n_rows``.
    """
    texts = select_doc_texts(docs)
    sketches = stored(_compute_sketches(texts, minhash))
    non_empty = sketches.filter(F.col("n_shingles") > 0)
    duplicates = _find_exact_duplicates(non_empty)

    members = _build_canopies(
        non_empty.join(with_join_hint(duplicates), DOC_ID, "left_anti"), minhash
    )
    member_texts = stored(
        texts.join(with_join_hint(members.select(DOC_ID)), DOC_ID, "left_semi")
    )
    components = _cluster_canopies(members, member_texts, minhash, block_load)

    component_lookup = with_join_hint(components).toDF("original", COMPONENT)
    duplicate_labels = duplicates.join(component_lookup, "original", "left").select(
        DOC_ID, F.coalesce(COMPONENT, "original")
    )
    combined = sketches.select(DOC_ID, "n_shingles").unionByName(
        components.union(duplicate_labels), allowMissingColumns=True
    )
    groups = combined.groupBy(DOC_ID).agg(
        F.max("n_shingles").alias("n_shingles"),
        F.least(F.min(COMPONENT), DOC_ID).alias(COMPONENT),
        F.count("n_shingles").alias("n_rows"),
    )
    return groups.select(
        DOC_ID,
        "n_shingles",
        COMPONENT,
        (F.col(DOC_ID) == F.col(COMPONENT)).alias("kept"),
        "n_rows",
    )


def deduplicate_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return one unchanged row of ``docs`` for each id marked ``kept`` in ``groups``."""
    duplicate_ids = stored(
        groups.filter("NOT kept OR n_rows > 1").select(DOC_ID, "kept")
    )
    n_duplicates = duplicate_ids.count()
    unique_docs = docs.filter(F.col(DOC_ID).isNotNull()).join(
        with_join_hint(duplicate_ids, n_duplicates), DOC_ID, "left_anti"
    )
    repeated_docs = docs.join(
        with_join_hint(duplicate_ids.filter("kept"), n_duplicates), DOC_ID, "left_semi"
    )
    return unique_docs.unionByName(repeated_docs.dropDuplicates([DOC_ID]))


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in iter_chunk_slices(batch[TEXT])
        ):
            sets = minhash.shingle_sets(rows[TEXT])
            signatures = minhash.signatures(sets).view(np.int64)
            offsets = np.arange(len(rows) + 1) * minhash.coordinates
            columns = {
                DOC_ID: rows[DOC_ID],
                "n_shingles": sets.lengths,
                "digest_low": sets.reduce().view(np.int64),
                "digest_high": RaggedArray(mix_hashes(sets.values), sets.offsets)
                .reduce()
                .view(np.int64),
                "signature": pa.ListArray.from_arrays(offsets, signatures.ravel()),
            }
            yield pa.record_batch(columns)

    schema = f"{DOC_ID} long, n_shingles long, digest_low long, digest_high long, signature array<long>"
    return texts.mapInArrow(sketch_batches, schema)


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return documents with the same shingle set as a lower id, with the lowest such id as ``original``."""
    digest_cols = ["digest_low", "digest_high"]
    digests = sketches.groupBy(*digest_cols).agg(
        F.min(DOC_ID).alias("original"), F.max(DOC_ID).alias("last")
    )
    shared_digests = stored(digests.filter("original < last").drop("last"))
    duplicates = sketches.join(with_join_hint(shared_digests), digest_cols).filter(
        F.col(DOC_ID) > F.col("original")
    )
    return stored(duplicates.select(DOC_ID, "original"))


def _build_canopies(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``canopy``, ``doc_id`` and ``n_shingles``. Every pair with enough matching coordinates shares a canopy."""
    postings = sketches.select(
        DOC_ID, "n_shingles", F.posexplode("signature").alias("coordinate", "value")
    )
    postings = postings.select(
        DOC_ID, "n_shingles", F.xxhash64("coordinate", "value").alias("list")
    )
    list_lengths = stored(
        postings.groupBy("list").agg(F.count("*").alias("length")).filter("length > 1")
    )

    # Each document has many posting lists, so always use a sort-merge join for the per-list tables.
    postings_by_doc = postings.join(list_lengths.hint("merge"), "list").groupBy(
        DOC_ID, "n_shingles"
    )
    doc_lists = postings_by_doc.agg(
        F.sort_array(F.collect_set(F.struct("length", "list")))["list"].alias("lists"),
        F.sum("length").alias("company"),
    )
    # Singleton lists were filtered out above, but they sort first and still count toward the prefix length.
    prefix_size = F.greatest(
        minhash.prefix_length - (minhash.coordinates - F.size("lists")), F.lit(0)
    )
    prefixes = stored(
        doc_lists.withColumn("list", F.explode(F.slice("lists", 1, prefix_size))).drop(
            "lists"
        )
    )

    representative = F.min_by(DOC_ID, F.struct(-F.col("company"), DOC_ID)).alias(
        "canopy"
    )
    list_canopies = stored(
        prefixes.groupBy("list")
        .agg(representative, F.count("*").alias("length"))
        .filter("length > 1")
    )
    return stored(
        prefixes.join(list_canopies.hint("merge"), "list")
        .select("canopy", DOC_ID, "n_shingles")
        .distinct()
    )


def _cluster_canopies(
    members: DataFrame, texts: DataFrame, minhash: MinHash, block_load: int
) -> DataFrame:
    """Find matching pairs within each canopy and return the connected components across all canopies."""
    block_counts = members.groupBy("canopy").agg(
        _required_blocks(block_load).alias("n_blocks")
    )
    oversized = stored(block_counts.filter("n_blocks > 1").select("canopy"))
    n_oversized = oversized.count()
    small_canopies = members.join(
        with_join_hint(oversized, n_oversized), "canopy", "left_anti"
    )
    tiles = _assign_tiles(small_canopies, F.lit(0))
    if not n_oversized:
        return connected_components(_tile_links(tiles, texts, minhash))

    candidates = _prune_candidates(
        members.join(with_join_hint(oversized, n_oversized), "canopy", "left_semi"),
        texts,
        minhash,
        block_load,
    )
    all_blocks = F.sequence(F.lit(0), F.col("n_blocks") - 1)
    blocks = F.when(F.col(DOC_ID) == F.col("centre"), all_blocks).otherwise(
        F.array(_doc_block_id("n_blocks"))
    )
    tiles = tiles.union(
        _assign_tiles(candidates.withColumn("block", F.explode(blocks)), F.col("block"))
    )
    components = connected_components(_tile_links(tiles, texts, minhash))
    extra_edges = stored(
        _tile_links(
            _build_unmatched_tiles(candidates, components, block_load), texts, minhash
        )
    )
    return (
        components
        if extra_edges.isEmpty()
        else connected_components(components.union(extra_edges))
    )


def _prune_candidates(
    members: DataFrame, texts: DataFrame, minhash: MinHash, block_load: int
) -> DataFrame:
    """Keep members that could match within their oversized canopy, and add its ``centre`` and ``n_blocks``.

    Shingles unique to one member cannot be in an intersection. This gives an upper bound, ``reach``, on the
    size of any set the member could match, and prunes texts that only share a long passage with the rest.
    """

    def explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in iter_chunk_slices(batch[TEXT])
        ):
            sets = minhash.shingle_sets(rows[TEXT])
            yield rows.drop_columns(TEXT).take(sets.rows).append_column(
                "shingle", pa.array(sets.values.view(np.int64))
            )

    with_text = members.join(texts, DOC_ID).select("canopy", DOC_ID, TEXT)
    shingles = with_text.mapInArrow(
        explode_shingles, f"canopy long, {DOC_ID} long, shingle long"
    )
    doc_id_ranges = shingles.groupBy("canopy", "shingle").agg(
        F.min(DOC_ID).alias(DOC_ID), F.max(DOC_ID).alias("last")
    )
    unique_counts = (
        doc_id_ranges.filter(F.col(DOC_ID) == F.col("last"))
        .groupBy("canopy", DOC_ID)
        .count()
    )

    size = F.col("n_shingles")
    percent = minhash.min_percent
    max_match_size = (
        F.floor((size - F.coalesce("count", F.lit(0))) * (100 + percent) / percent)
        - size
    )
    with_bounds = members.join(unique_counts, ["canopy", DOC_ID], "left").withColumn(
        "reach", max_match_size
    )
    candidates = stored(with_bounds.filter(100 * F.col("reach") >= percent * size))
    canopy_stats = candidates.groupBy("canopy").agg(
        F.min(size).alias("smallest"),
        F.min_by(DOC_ID, F.struct(size / F.col("reach"), DOC_ID)).alias("centre"),
        _required_blocks(block_load).alias("n_blocks"),
    )
    return candidates.join(with_join_hint(stored(canopy_stats)), "canopy").filter(
        "reach >= smallest"
    )


def _build_unmatched_tiles(
    candidates: DataFrame, components: DataFrame, block_load: int
) -> DataFrame:
    """Build tiles that pair each block of members outside their centre's component with every block in the canopy."""
    lookup = with_join_hint(components)
    labelled = candidates.join(lookup, DOC_ID, "left").join(
        lookup.toDF("centre", "centre_component"), "centre", "left"
    )
    label = F.coalesce(COMPONENT, DOC_ID)
    is_unmatched = F.col("stray")
    differs_from_centre = label != F.coalesce("centre_component", "centre")
    labelled = stored(
        labelled.withColumns({"label": label, "stray": differs_from_centre})
    )
    block_counts = labelled.groupBy("canopy").agg(
        _required_blocks(block_load, is_unmatched).alias("n_stray"),
        _required_blocks(block_load, ~is_unmatched).alias("n_settled"),
    )
    unresolved = labelled.join(
        with_join_hint(stored(block_counts.filter("n_stray > 0"))), "canopy"
    )

    block = F.when(is_unmatched, _doc_block_id("n_stray")).otherwise(
        F.col("n_stray") + _doc_block_id("n_settled")
    )
    n_partners = F.col("n_stray") + F.when(is_unmatched, F.col("n_settled")).otherwise(
        0
    )
    block_pairs = unresolved.withColumn("block", block).withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
    )
    return _assign_tiles(
        block_pairs, F.sort_array(F.array("block", "partner")), F.col("block"), "label"
    )


def _assign_tiles(
    members: DataFrame,
    tile_key: Column,
    side: Column | None = None,
    label: str = DOC_ID,
) -> DataFrame:
    side = F.lit(0) if side is None else side
    return members.select(F.xxhash64("canopy", tile_key), side, label, DOC_ID).toDF(
        "tile", "side", "label", DOC_ID
    )


def _tile_links(tiles: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return at most one edge per tile member, from its label to the minimum label connected to it in that tile."""

    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_key(batches, "tile", TEXT):
            sets = minhash.shingle_sets(rows[TEXT])
            signatures = minhash.signatures(sets)
            sides = rows["side"].to_numpy()
            labels = rows["label"].to_numpy()
            new_labels = labels.copy()
            for start, stop in pairwise(
                [*find_run_starts(rows["tile"].to_numpy()), len(rows)]
            ):
                tile_rows = np.arange(start, stop)
                n_left = np.count_nonzero(sides[start:stop] == sides[start])
                new_labels[tile_rows] = minhash.link(
                    sets.take(tile_rows),
                    signatures[tile_rows],
                    labels[tile_rows],
                    n_left,
                )
            yield pa.record_batch(
                {
                    DOC_ID: labels[new_labels != labels],
                    COMPONENT: new_labels[new_labels != labels],
                }
            )

    partitioned = (
        tiles.join(texts, DOC_ID)
        .drop(DOC_ID)
        .repartition(get_task_count(texts.sparkSession), "tile")
    )
    return partitioned.sortWithinPartitions("tile", "side").mapInArrow(
        find_edges, f"{DOC_ID} long, {COMPONENT} long"
    )


def _required_blocks(block_load: int, condition: Column | bool = True) -> Column:
    return F.ceil(
        F.sum(
            F.when(F.lit(condition), F.col("n_shingles") + DOCUMENT_LOAD).otherwise(0)
        )
        / block_load
    )


def _doc_block_id(n_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64(DOC_ID), F.col(n_blocks_col))

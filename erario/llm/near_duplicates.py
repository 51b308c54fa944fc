"""Near-duplicate detection using MinHash LSH banding with an odd sketch prefilter.

Documents that share an LSH bucket are candidates. Candidate pairs are never materialized as rows.
Instead, candidates are compared within tiles of bounded size, where sketches filter out dissimilar
pairs and full shingle sets verify the rest. Text is fetched only for documents that pass the
prefilter. Each tile emits at most one edge per member.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each candidate is assigned to one tile along with its leader, the document with the smallest id
   that shares a bucket with it. This connects a near-duplicate group of any size in linear work.
3. Buckets whose members are neither fully connected nor already compared are split into blocks,
   which are compared pairwise. Pairs of blocks within a bucket's largest component are skipped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.functions.text import quoted
from erario.llm.batches import Columns, annotate, map_groups, get_text_array
from erario.llm.components import connected_components
from erario.llm.odd_sketches import SIGNATURE_SCHEMA, Similarity
from erario.operators.joins import (
    MAX_BROADCAST_IDS,
    join_lookup,
    broadcast_if_small,
    salted_join,
)
from erario.session import checkpoint_to_shared_dir

# Documents with more shingles than this use multiple slots (the "seats" column) in their block.
SHINGLES_PER_SLOT = 4096
# Joins on id fan out quadratically in the rows per id. Above this limit, each distinct
# (doc_id, text) pair gets a surrogate key.
MAX_ROWS_PER_ID = 3
_TILE_ASSIGNMENT_SCHEMA = "tile bigint, doc_id bigint, component bigint, sketch binary"


def _block_count(num_slots: Column, block_docs: int) -> Column:
    return F.ceil(num_slots / block_docs)


def _block_id(num_blocks: Column | str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), num_blocks)


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), count - 1))


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    component_lookup = broadcast_if_small(components.toDF("doc_id", "component"))
    return rows.join(component_lookup, "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )


def _find_links_within_tiles(
    assignments: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return edges between components that have verified near duplicates in the same tile."""

    def find_candidate_pairs(tile: pa.Table) -> np.ndarray:
        sketches = tile["sketch"].combine_chunks()
        components = tile["component"].to_numpy()
        return similarity.plausible_pairs(sketches, components)

    def prefilter_tile(tile: pa.Table) -> Columns:
        return tile.filter(find_candidate_pairs(tile).any(axis=1)).columns

    def verify_tile(tile: pa.Table) -> Columns:
        old_labels = tile["component"].to_numpy()
        new_labels = similarity.merged(
            get_text_array(tile), old_labels, find_candidate_pairs(tile)
        )
        return (
            old_labels[old_labels != new_labels],
            new_labels[old_labels != new_labels],
        )

    assignments = assignments.select("tile", "doc_id", "component", "sketch")
    prefiltered = checkpoint_to_shared_dir(
        map_groups(assignments, "tile", prefilter_tile, _TILE_ASSIGNMENT_SCHEMA)
    )
    with_texts = salted_join(prefiltered, texts, "doc_id", ["tile"])
    return map_groups(with_texts, "tile", verify_tile, "node bigint, component bigint")


def _bucket_members(representatives: DataFrame) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and the minimum id (``least``) for buckets with 2+ documents."""
    entries = representatives.select("doc_id", F.explode("buckets").alias("bucket"))
    id_bounds = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("least"), F.max("doc_id").alias("greatest")
    )
    shared_buckets = id_bounds.filter("least < greatest").drop("greatest")
    return checkpoint_to_shared_dir(
        entries.join(broadcast_if_small(shared_buckets), "bucket")
    )


def _assign_initial_tiles(
    members: DataFrame, representatives: DataFrame, block_docs: int
) -> DataFrame:
    """Assign each candidate a primary (``home``) tile and replicate leaders to their groups' tiles."""
    num_slots = F.ceil(F.col("n_shingles") / SHINGLES_PER_SLOT).alias("seats")
    leaders = members.groupBy("doc_id").agg(F.min("least").alias("leader"))
    candidates = checkpoint_to_shared_dir(
        leaders.join(representatives.select("doc_id", "sketch", num_slots), "doc_id")
    )
    blocks_per_leader = broadcast_if_small(
        candidates.groupBy("leader").agg(
            _block_count(F.sum("seats"), block_docs).alias("blocks")
        )
    )
    primary_assignments = candidates.join(blocks_per_leader, "leader").withColumns(
        {"tile": F.xxhash64("leader", _block_id("blocks")), "home": F.lit(True)}
    )
    leader_replicas = (
        candidates.join(
            blocks_per_leader.withColumnRenamed("leader", "doc_id"), "doc_id"
        )
        .withColumn("block", _explode_range(F.col("blocks")))
        .filter(
            (F.col("leader") != F.col("doc_id"))
            | (F.col("block") != _block_id("blocks"))
        )
        .withColumns({"tile": F.xxhash64("doc_id", "block"), "home": F.lit(False)})
    )
    return primary_assignments.unionByName(leader_replicas.drop("block")).drop(
        "leader", "blocks"
    )


def _assign_remaining_tiles(
    members: DataFrame, candidates: DataFrame, block_docs: int
) -> DataFrame:
    """Assign tiles covering each bucket's unconnected pairs that may not have been compared yet."""
    members = members.select("bucket", "doc_id")
    component_stats = (
        members.join(candidates.drop("sketch"), "doc_id")
        .groupBy("bucket", "component")
        .agg(
            F.sum("seats").alias("seats"),
            F.min("tile").alias("a"),
            F.max("tile").alias("b"),
        )
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.max(F.struct("seats", "component"))["component"].alias("main"),
        _block_count(F.max("seats"), block_docs).alias("main_blocks"),
        _block_count(F.sum("seats") - F.max("seats"), block_docs).alias("other_blocks"),
        (F.min("a") == F.max("b")).alias("all_met"),
    )
    unresolved_buckets = broadcast_if_small(
        bucket_stats.filter("other_blocks > 0 AND NOT all_met")
    )

    in_main_component = F.col("component") == F.col("main")
    other_blocks = F.col("other_blocks")
    block = F.when(
        in_main_component, other_blocks + _block_id("main_blocks")
    ).otherwise(_block_id(other_blocks))
    num_partner_blocks = F.when(in_main_component, other_blocks).otherwise(
        other_blocks + F.col("main_blocks")
    )
    tile = F.xxhash64(
        "bucket", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return (
        members.join(unresolved_buckets, "bucket")
        .join(candidates, "doc_id")
        .withColumn("block", block)
        .withColumn("partner", _explode_range(num_partner_blocks))
        .filter("block <> partner")
        .withColumn("tile", tile)
    )


def _compute_signatures(texts: DataFrame, similarity: Similarity) -> DataFrame:
    return checkpoint_to_shared_dir(
        annotate(texts, similarity.signatures, SIGNATURE_SCHEMA, ["doc_id"])
    )


def _find_components(
    texts: DataFrame, signatures: DataFrame, similarity: Similarity, block_docs: int
) -> DataFrame:
    """Return the component of every document that is connected to a smaller id."""
    valid_signatures = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")

    shingle_sets = valid_signatures.groupBy("set_hash").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("holders")
    )
    duplicate_sets = broadcast_if_small(shingle_sets.filter("holders > 1"))
    with_original = valid_signatures.join(duplicate_sets, "set_hash", "left")
    exact_match_edges = with_original.filter("doc_id > original").select(
        "doc_id", "original"
    )
    representatives = with_original.filter("original IS NULL OR doc_id = original")

    members = _bucket_members(representatives)
    initial_tiles = _assign_initial_tiles(members, representatives, block_docs)
    singletons = initial_tiles.withColumn("component", F.col("doc_id"))
    initial_components = connected_components(
        _find_links_within_tiles(singletons, texts, similarity)
    )
    candidates = broadcast_if_small(
        _with_component(initial_tiles.filter("home"), initial_components)
    )
    remaining_edges = _find_links_within_tiles(
        _assign_remaining_tiles(members, candidates, block_docs), texts, similarity
    )
    return connected_components(
        initial_components.union(remaining_edges).union(exact_match_edges)
    )


def _find_components_by_version(
    texts: DataFrame, similarity: Similarity, block_docs: int
) -> DataFrame:
    """Like :func:`_find_components`, but with a surrogate key per distinct (id, text) pair."""
    distinct_texts = texts.filter("doc_id IS NOT NULL").distinct()
    versions = checkpoint_to_shared_dir(
        distinct_texts.withColumn("node", F.monotonically_increasing_id())
    )
    rekeyed = versions.selectExpr("node AS doc_id", "text")
    version_components = _find_components(
        rekeyed, _compute_signatures(rekeyed, similarity), similarity, block_docs
    )
    doc_components = checkpoint_to_shared_dir(
        versions.join(version_components, "node", "left").select(
            "doc_id", F.coalesce("component", "node").alias("component")
        )
    )
    min_ids = doc_components.groupBy("component").agg(F.min("doc_id").alias("least"))
    return connected_components(
        join_lookup(doc_components, min_ids, "component").select("doc_id", "least")
    )


def duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity(), block_docs: int = 256
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest id in a document's connected component, and the document with
    that id is kept. Every edge is verified against the shingles of the full texts. Null or blank
    texts have no shingles and no edges. Rows that share an id are treated as one document, and
    each gets that document's result. Rows with a null id are kept and have a null component. Other
    columns are ignored. Empty input produces empty output.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    signatures = _compute_signatures(texts, similarity)
    rows_per_id = signatures.filter("doc_id IS NOT NULL").groupBy("doc_id").count()
    if rows_per_id.filter(F.col("count") > MAX_ROWS_PER_ID).isEmpty():
        components = _find_components(texts, signatures, similarity, block_docs)
    else:
        components = _find_components_by_version(texts, similarity, block_docs)
    return _with_component(
        signatures.select("doc_id", "n_shingles"), components
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id <=> component AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the rows that :func:`duplicate_groups` marks as kept, with all columns unchanged.

    Rows with the same id and text are also deduplicated.
    """
    keep_flags = checkpoint_to_shared_dir(
        duplicate_groups(docs, similarity).groupBy("doc_id", "kept").count()
    )
    duplicate_ids = broadcast_if_small(
        keep_flags.filter("NOT kept").select("doc_id"), MAX_BROADCAST_IDS
    )
    columns = list(map(quoted, docs.columns))
    deduplicated = docs.join(duplicate_ids, "doc_id", "left_anti").select(columns)
    ids_are_unique = keep_flags.filter("kept AND count > 1").isEmpty()
    return (
        deduplicated
        if ids_are_unique
        else deduplicated.dropDuplicates(["doc_id", "text"])
    )

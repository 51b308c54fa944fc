"""Tests that a hot key on a third of the rows causes no task skew or wrong results (synthetic data)."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from erario.llm import batches, mixing, near_duplicates, packing, search, sharding
from erario.llm.fingerprints import fingerprints, build_idf_lexicon
from erario.operators.ranking import with_row_number
from tests.llm.support import create_df, to_sorted_tuples, random_words

DOCUMENT_SCHEMA = "doc_id bigint, text string"


def max_rows_per_key(df, keys):
    return df.groupBy(keys).count().agg(F.max("count")).first()[0] or 0


@pytest.fixture
def group_sizes(monkeypatch):
    """Record the row count of the largest group in each ``map_groups`` call."""
    sizes = []

    def map_groups_spy(df, key, *args):
        sizes.append(max_rows_per_key(df, key))
        return batches.map_groups(df, key, *args)

    for module in (near_duplicates, packing, search):
        monkeypatch.setattr(module, "map_groups", map_groups_spy)
    return sizes


def texts(count, words_per_text):
    rng = random.Random(21)
    return [" ".join(random_words(rng, words_per_text)) for _ in range(count)]


def test_packing_distributes_duplicate_rows_across_groups(spark, group_sizes):
    rows = [
        *enumerate(texts(1000, 3)),
        *[(7, "again")] * 1000,
        *[(None, "no id")] * 1000,
    ]
    packer = packing.SequencePacker(end_id=1, capacity=64, pieces_per_group=100)
    pieces = packer.place(create_df(spark, rows, DOCUMENT_SCHEMA)).collect()
    assert Counter(piece.doc_id for piece in pieces) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert max(group_sizes) < 150


def test_packing_distributes_row_duplicated_once_per_partition(spark, group_sizes):
    ids = spark.range(144, numPartitions=48).selectExpr(
        "if(id % 3 = 0, -1, id) AS doc_id"
    )
    packer = packing.SequencePacker(end_id=1, capacity=64, pieces_per_group=12)
    pieces = packer.place(ids.withColumn("text", F.lit("again"))).collect()
    assert (len(pieces), sum(piece.doc_id == -1 for piece in pieces)) == (144, 48)
    assert max(group_sizes) < 24


def test_packing_separates_upsampled_copies_regardless_of_row_order(spark, monkeypatch):
    monkeypatch.setattr(packing, "SLICE_BYTES", 2000)
    rows = [row for row in enumerate(texts(1000, 3)) for _ in range(3)]
    packer = packing.SequencePacker(end_id=1, capacity=64, pieces_per_group=100)
    sequences = packer.pack(
        create_df(spark, rows, DOCUMENT_SCHEMA).coalesce(1)
    ).collect()
    assert sum(len(set(row.doc_ids)) for row in sequences) > 0.95 * len(rows)
    random.Random(22).shuffle(rows)
    repacked = packer.pack(create_df(spark, rows, DOCUMENT_SCHEMA).coalesce(1))
    assert to_sorted_tuples(repacked) == to_sorted_tuples(sequences)


def test_search_distributes_duplicate_rows_across_shards(spark, group_sizes):
    vectors = [(n, [n, 1]) for n in range(2000)] + [(5000, [0, 9])] * 1000
    queries = create_df(
        spark, [(-1, [1, 0]), (-2, [0, 1])], "query_id bigint, vector array<bigint>"
    )
    vectors = create_df(spark, vectors, "vec_id bigint, vector array<bigint>")
    neighbours = search.top_k_neighbours(
        vectors, queries, k=2, shard_rows=100
    ).collect()
    expected = [
        (-2, 1, 5000, 9),
        (-2, 2, 5000, 9),
        (-1, 1, 1999, 1999),
        (-1, 2, 1998, 1998),
    ]
    assert sorted(neighbours) == expected
    assert max(group_sizes) < 150


def test_near_duplicate_detection_bounds_group_size(spark, group_sizes):
    first, second, *others = texts(200, 60)
    rows = [(500, first)] * 50 + [(500, f"{second} {n}") for n in range(50)]
    rows += [(400, f"{first} more"), (600, second), (None, first), *enumerate(others)]
    groups = near_duplicates.duplicate_groups(
        create_df(spark, rows, DOCUMENT_SCHEMA), block_docs=8
    )
    expected = [
        (n, 400 if n in (500, 600) else n, n not in (500, 600)) for n, _ in rows
    ]
    assert to_sorted_tuples(groups.drop("n_shingles")) == to_sorted_tuples(expected)
    assert max(group_sizes) < 30


def test_sharding_uses_unique_sort_keys_for_range_partitioning(spark, monkeypatch):
    max_tie_counts = []

    def with_row_number_spy(df, order, *args, **kwargs):
        max_tie_counts.append(max_rows_per_key(df, order))
        return with_row_number(df, order, *args, **kwargs)

    monkeypatch.setattr(sharding, "with_row_number", with_row_number_spy)
    rows = [*enumerate(texts(600, 2)), *[(-1, "again")] * 300]
    assignments = sharding.assign_shards(
        create_df(spark, rows, DOCUMENT_SCHEMA), shards=8
    ).filter("doc_id = -1")
    assert sorted(assignments.select("shard", "slot").collect()) == [
        (0, n) for n in range(300)
    ]
    assert max_tie_counts == [1]


@pytest.mark.parametrize(("share", "copies"), [(0.4, 0), (0.6, 1), (1.9, 2)])
def test_mixing_rounds_copy_count_of_duplicate_rows_to_nearest(spark, share, copies):
    sizes = create_df(
        spark, [(7, "web", 10)] * 100, "doc_id bigint, source string, size bigint"
    )
    plan = mixing.plan_mix(
        sizes, mixing.assign_cyclic_weights(sizes), budget_share=share
    )
    assert [
        row.copies for row in mixing.compute_copy_counts(sizes, plan).collect()
    ] == [copies] * 100


def test_fingerprints_ignore_duplicate_rows(spark):
    rows = list(enumerate(texts(40, 20)))
    unique_docs, duplicated_docs = (
        create_df(spark, data, DOCUMENT_SCHEMA) for data in (rows, rows + rows[:1] * 20)
    )
    lexicon = build_idf_lexicon(unique_docs)
    result = fingerprints(duplicated_docs, lexicon)
    assert to_sorted_tuples(result) == to_sorted_tuples(
        fingerprints(unique_docs, lexicon)
    )

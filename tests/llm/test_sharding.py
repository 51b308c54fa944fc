"""Tests that shards form an optimal contiguous partition of the groups of identical texts."""

import random
import zlib
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pytest

from erario.llm import jobs
from erario.llm.sharding import assign_shards, minimax_shard_ends, write_shards
from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, to_sorted_tuples
from tests.support.tables import read_input_rows


def optimal_max_shard_size(sizes, num_shards):
    prefix_sums = np.array([0, *accumulate(sizes)])
    best = prefix_sums
    for _ in range(num_shards - 1):
        best = np.maximum(best[:, None], prefix_sums - prefix_sums[:, None]).min(axis=0)
    return best[-1]


def validate_and_get_shard_sizes(rows):
    """Return each shard's size in bytes, asserting that slots are contiguous and no group is split."""
    for shard, count in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(count)
        )
    text_shard_pairs = {(row.text or "", row.shard) for row in rows}
    assert len(text_shard_pairs) == len(dict(text_shard_pairs))
    shard_sizes = Counter()
    for row in rows:
        assert row.size == len((row.text or "").encode()) + 16
        shard_sizes[row.shard] += row.size
    return shard_sizes


def test_minimax_shard_ends_are_optimal():
    rng = random.Random(12)
    for _ in range(300):
        sizes = [int(rng.paretovariate(1) * 5) for _ in range(rng.randint(1, 25))]
        num_shards = rng.randint(1, 8)
        prefix_sums = np.array([0, *accumulate(sizes)])
        shard_ends = minimax_shard_ends(
            prefix_sums, np.ones(len(sizes), bool), num_shards
        )
        assert set(shard_ends) <= set(prefix_sums) and len(shard_ends) <= num_shards
        assert np.diff(shard_ends, prepend=0).max() == optimal_max_shard_size(
            sizes, num_shards
        )


@pytest.mark.parametrize("copies", [0, 700])
def test_blockwise_search_is_optimal_and_balances_remaining_shards_under_skew(
    spark, copies
):
    rng = random.Random(13)
    texts = [f"{n}ñ" * rng.randint(1, 30) for n in range(1400)] + ["copy" * 30] * copies
    rows = (
        assign_shards(create_documents_df(spark, texts), 9)
        .orderBy("shard", "slot")
        .collect()
    )
    shard_sizes = sorted(validate_and_get_shard_sizes(rows).values())
    group_sizes = [
        sum(row.size for row in group)
        for _, group in groupby(rows, lambda row: row.text)
    ]
    assert len(shard_sizes) == 9
    assert shard_sizes[-1] == optimal_max_shard_size(group_sizes, 9)
    assert shard_sizes[-2] < 1.05 * shard_sizes[0]


def test_writes_edge_case_documents_with_all_columns(odd_docs, tmp_path):
    written_df = write_shards(odd_docs, str(tmp_path), shards=20)
    assert sorted(validate_and_get_shard_sizes(written_df.collect())) == list(range(8))
    assert len(list(tmp_path.glob("shard=*"))) == 8
    passthrough_df = written_df.select("doc_id", "text", "key", "`a.b`")
    assert to_sorted_tuples(passthrough_df) == to_sorted_tuples(
        (*row[:2], "key", "a.b") for row in EDGE_CASE_ROWS
    )


def test_empty_input_returns_no_rows(no_docs):
    assert assign_shards(no_docs, 4).isEmpty()


def test_report_assigns_documents_to_forty_shards(spark, sample_dir):
    rows = jobs.balanced_shards(spark, sample_dir).collect()
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_input_rows(sample_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert to_sorted_tuples(row[:4] for row in rows) == to_sorted_tuples(expected)
    assert {row.shard for row in rows} == set(range(40))

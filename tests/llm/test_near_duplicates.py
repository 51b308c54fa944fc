"""Tests that near-duplicate groups match a brute-force pairwise comparison of shingle sets."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from erario.llm import jobs
from erario.llm.components import connected_components
from erario.llm.near_duplicates import drop_near_duplicates, duplicate_groups
from erario.llm.odd_sketches import Similarity
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_df,
    to_sorted_tuples,
    random_words,
    tokenize,
)
from tests.support.tables import read_input_rows


def shingles(text, width):
    words = tokenize(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def brute_force_deduplicate(texts: dict, similarity: Similarity):
    shingle_sets = {
        doc_id: shingles(text, similarity.shingle_words)
        for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(shingle_sets.items(), 2)
        if set_a and 100 * len(set_a & set_b) >= similarity.percent * len(set_a | set_b)
    ]
    roots = find_connected_components(shingle_sets, edges)
    return to_sorted_tuples(
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in shingle_sets
    )


def test_small_blocks_handle_transitive_borderline_and_boilerplate_matches(spark):
    rng = random.Random(5)
    base, boilerplate, long_text = (
        random_words(rng, count) for count in (100, 60, 400)
    )

    def mutate_base(num_edits):
        positions = rng.sample(range(100), num_edits)
        return [
            word + str(rng.random()) * (i in positions) for i, word in enumerate(base)
        ]

    word_lists = [
        *[mutate_base(rng.randint(1, 5)) for _ in range(90)],
        *[boilerplate + random_words(rng, rng.randint(2, 14)) for _ in range(60)],
        *[long_text[start : start + 100] for start in range(0, 300, 7)],
        *[base] * 100,
        *[random_words(rng, count) for count in range(12)],
    ]
    texts = [" ".join(words) for words in word_lists]
    rng.shuffle(texts)
    similarity = Similarity(shingle_words=3, percent=85)
    groups_df = duplicate_groups(
        create_documents_df(spark, texts), similarity, block_docs=8
    )
    assert to_sorted_tuples(groups_df) == brute_force_deduplicate(
        dict(enumerate(texts)), similarity
    )


def test_similarity_threshold_is_inclusive_and_exact():
    words = [str(n) for n in range(1000)]
    similarity = Similarity(shingle_words=1, percent=85)
    for shared_count, expected_components in [(850, [0, 0]), (849, [0, 1])]:
        texts = pa.array([" ".join(words), " ".join(words[:shared_count])])
        candidate_pairs = similarity.plausible_pairs(
            similarity.signatures(texts)[2], np.arange(2)
        )
        assert (
            similarity.merged(texts, np.arange(2), candidate_pairs).tolist()
            == expected_components
        )


@pytest.mark.parametrize("shared, tolerance", [(1000, 0), (950, 0.02), (850, 0.03)])
def test_odd_sketches_estimate_high_similarity_within_tolerance(shared, tolerance):
    similarity = Similarity(shingle_words=1)
    errors = []
    for trial in range(100):
        words = [f"{trial}-{n}" for n in range(1000)]
        texts = pa.array([" ".join(words), " ".join(words[:shared]), "unrelated"])
        estimates = similarity.estimates(similarity.signatures(texts)[2])
        errors.append(estimates[0, 1] - shared / 1000)
        assert estimates[0, 2] < similarity.least_estimate < estimates[0, 1]
    assert np.sqrt(np.mean(np.square(errors))) <= tolerance


def test_connected_components_of_long_path_and_star_graph(spark):
    path = random.Random(6).sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((999, n) for n in range(300, 400)), (500, 500)]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        create_df(spark, [*edges, (None, 1)], "a bigint, b bigint")
    )
    assert dict(components_df.collect()) == {
        node: root for node, root in roots.items() if node != root
    }


def test_groups_edge_case_documents(odd_docs):
    expected = [
        (doc_id, len(shingles(text, 5)), 1 if doc_id == 2 else doc_id, doc_id != 2)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert to_sorted_tuples(duplicate_groups(odd_docs)) == to_sorted_tuples(expected)


def test_removes_near_duplicates_and_duplicate_rows(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert to_sorted_tuples(deduplicated_df) == to_sorted_tuples(
        {row for row in EDGE_CASE_ROWS if row[0] != 2}
    )


def test_empty_input_returns_no_rows(no_docs):
    assert duplicate_groups(no_docs).isEmpty()


def test_report_matches_brute_force(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_input_rows(sample_dir, "documents")
    }
    expected = brute_force_deduplicate(texts, Similarity(shingle_words=3, percent=85))
    assert to_sorted_tuples(jobs.near_duplicate_groups(spark, sample_dir)) == expected
    assert not all(is_kept for *_, is_kept in expected)

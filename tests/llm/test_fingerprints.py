"""Tests that I-Match signatures match if and only if texts have the same terms in a lexicon subset."""

import math
import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from erario.llm import fingerprints as imatch
from erario.llm.fingerprints import (
    LexiconSubsets,
    fingerprints,
    build_idf_lexicon,
    fingerprint_similarity,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    create_df,
    random_words,
)
from tests.support.tables import get_final_plan


def compute_fingerprints(docs, *idf_bounds):
    return dict(fingerprints(docs, build_idf_lexicon(docs, *idf_bounds)).collect())


def compute_similarities(spark, pairs):
    similarities = create_df(spark, pairs, "a string, b string").select(
        fingerprint_similarity("a", "b")
    )
    return [similarity for (similarity,) in similarities.collect()]


def count_aggregate_input_rows(df):
    """Execute a fingerprint query and return the number of input rows to its aggregation."""
    df.collect()
    node = df._jdf.queryExecution().executedPlan()
    while node.nodeName() != "Filter":
        node = node.children().head()
    return node.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize("bound", [10**6, 0], ids=["broadcast", "shuffled"])
def test_signatures_match_iff_terms_in_idf_range_match(spark, monkeypatch, bound):
    monkeypatch.setattr(imatch, "MAX_BROADCAST_IDS", bound)
    rng = random.Random(7)
    vocabulary = list(dict.fromkeys(random_words(rng, 150)))
    weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    word_lists = [rng.choices(vocabulary, weights, k=60) for _ in range(40)]
    docs = create_documents_df(spark, map(" ".join, word_lists))
    fp_by_id = compute_fingerprints(docs, math.log(40 / 10), math.log(40 / 3))

    doc_frequency = Counter(word for words in word_lists for word in set(words))
    hashes = dict(
        create_documents_df(spark, vocabulary)
        .select("text", F.xxhash64("text"))
        .collect()
    )
    term_sets = [
        {hashes[w] for w in words if 3 <= doc_frequency[w] <= 10}
        for words in word_lists
    ]
    for subset_index, (mask, pattern) in enumerate(LexiconSubsets().bit_patterns()):
        subset_terms = [
            {term for term in terms if term & mask == pattern} for terms in term_sets
        ]
        signatures = [fp_by_id[doc_id].split(":")[subset_index] for doc_id in range(40)]
        assert list(map(bool, subset_terms)) == list(map(bool, signatures))
        for a, b in combinations(range(40), 2):
            assert (subset_terms[a] == subset_terms[b]) == (
                signatures[a] == signatures[b]
            )


def test_similarity_decreases_with_edit_rate(spark):
    rng = random.Random(8)
    edit_rates = (0, 0.02, 0.3, 1)
    texts = []
    for _ in range(20):
        words = random_words(rng, 150)
        texts.append(", ".join(reversed(words + words)).upper())
        for edit_count in (int(150 * rate) for rate in edit_rates):
            texts.append(" ".join(words[edit_count:] + random_words(rng, edit_count)))
    fp_by_id = compute_fingerprints(create_documents_df(spark, texts), 0)
    pairs = [
        (fp_by_id[5 * n], fp_by_id[5 * n + 1 + k]) for k in range(4) for n in range(20)
    ]
    similarities = compute_similarities(spark, pairs)
    unedited, light_edit, heavy_edit, unrelated = (
        sum(similarities[n : n + 20]) / 20 for n in range(0, 80, 20)
    )
    assert unedited == 1 and light_edit > 0.7 > heavy_edit > 0.15 > 0.02 > unrelated


@pytest.mark.parametrize("length", [20_000, 300_000])
def test_long_text_is_more_similar_to_edited_copy_than_to_unrelated_text(spark, length):
    word_lists = [[f"t{doc_id}w{n}" for n in range(length)] for doc_id in range(4)]
    edit_count = length // 3
    edited = [
        words[:-edit_count] + next_words[:edit_count]
        for words, next_words in pairwise(word_lists)
    ]
    fp_by_id = compute_fingerprints(
        create_documents_df(spark, map(" ".join, word_lists + edited)), 0
    )
    edited_scores = compute_similarities(
        spark, [(fp_by_id[n], fp_by_id[n + 4]) for n in range(3)]
    )
    unrelated_scores = compute_similarities(
        spark, [(fp_by_id[n], fp_by_id[n + 1]) for n in range(3)]
    )
    assert min(edited_scores) > max(unrelated_scores) == 0


def test_duplicates_do_not_change_lexicon(spark):
    texts = [f"the own{n} pair{n // 2}" for n in range(40)]
    baseline, with_duplicates = (
        build_idf_lexicon(create_documents_df(spark, corpus))
        for corpus in (texts, texts + texts[:1] * 20)
    )
    assert (
        sorted(with_duplicates.collect()) == sorted(baseline.collect())
        and baseline.count() == 60
    )


def test_near_duplicates_stay_similar_when_cluster_is_one_third_of_corpus(spark):
    stop_words = [f"stop{n}" for n in range(30)]
    base_words, *unrelated = (
        [f"t{doc_id}w{n}" for n in range(150)] for doc_id in range(121)
    )
    near_duplicates = [
        [*base_words[:n], f"typo{n}", *base_words[n + 1 :]] for n in range(30)
    ]
    edited = [base_words[:100] + words[:50] for words in unrelated[:30]]
    texts = [
        " ".join(stop_words + words)
        for words in [base_words] * 30 + near_duplicates + unrelated + edited
    ]
    lexicon = build_idf_lexicon(create_documents_df(spark, texts[:180]))
    fp_by_id = dict(fingerprints(create_documents_df(spark, texts), lexicon).collect())
    similarities = compute_similarities(
        spark, [(fp_by_id[0], fp_by_id[n]) for n in range(210)]
    )
    assert set(similarities[:30]) == {1} and min(similarities[30:60]) > 0.7
    assert set(similarities[60:180]) == {0} and sum(similarities[180:]) / 30 > 0.15


def test_falls_back_to_document_terms_when_none_are_in_lexicon(spark):
    lexicon = build_idf_lexicon(create_documents_df(spark, ["otra cosa"]), 0)
    text = " ".join(f"w{n}" for n in range(100))
    fp_by_id = dict(
        fingerprints(
            create_documents_df(spark, [text, text + " fin", "nada"]), lexicon
        ).collect()
    )
    edited_score, unrelated_score = compute_similarities(
        spark, [(fp_by_id[0], fp_by_id[1]), (fp_by_id[0], fp_by_id[2])]
    )
    assert 1 > edited_score > 0.7 and unrelated_score == 0


def test_handles_edge_case_documents(spark, odd_docs):
    result = fingerprints(odd_docs, build_idf_lexicon(odd_docs, 1))
    fp_by_id = dict(result.collect())
    assert result.count() == len(fp_by_id) == len(set(EDGE_CASE_ROWS))
    assert fp_by_id[1] == fp_by_id[2] and fp_by_id[3] == fp_by_id[4]
    assert len(set(fp_by_id.values())) == len(fp_by_id) - 2
    pairs = [
        (fp_by_id[3], fp_by_id[4]),
        (fp_by_id[4], fp_by_id[5]),
        (None, fp_by_id[1]),
    ]
    assert compute_similarities(spark, pairs) == [1, 0, None]
    assert not any(
        node in get_final_plan(result) for node in ("Python", "Arrow", "Pandas")
    )


@pytest.mark.parametrize(
    ("sizes", "known"),
    [((5, 90, 5), 1800), ((85, 10, 5), 285), ((70, 10, 20), 200), ((5, 10, 85), 200)],
    ids=["in the band", "near copies", "too common", "too rare"],
)
def test_aggregates_only_smaller_of_known_and_unknown_term_sets(
    spark, configure, sizes, known
):
    configure({"spark.sql.adaptive.enabled": "false"})

    def build_text(doc_id):
        prefixes = ("common", f"pair{doc_id // 2}", f"rare{doc_id}")
        return " ".join(
            f"{prefix}w{n}"
            for prefix, size in zip(prefixes, sizes)
            for n in range(size)
        )

    docs = create_documents_df(spark, map(build_text, range(40)))
    lexicon = build_idf_lexicon(docs, max_idf=math.log(30))
    assert lexicon.count() == known
    assert count_aggregate_input_rows(fingerprints(docs, lexicon)) <= 40 * 11


def test_fingerprints_do_not_depend_on_lexicon_coverage_metadata(spark, odd_docs):
    rows = [
        (None, "uno dos"),
        (None, "uno dos"),
        (None, None),
        (90, "dos y"),
        (90, "y o"),
    ]
    docs = odd_docs.select("doc_id", "text").union(
        create_df(spark, rows, "id bigint, text string")
    )
    lexicon = build_idf_lexicon(
        create_documents_df(spark, ["uno dos", LONG_TEXT[:2000]]), 0
    )
    baseline, low_coverage, high_coverage = (
        Counter(fingerprints(docs, lexicon.withMetadata("term", metadata)).collect())
        for metadata in ({}, {imatch.COVERAGE: 0.1}, {imatch.COVERAGE: 0.9})
    )
    assert baseline == low_coverage == high_coverage and baseline.total() == len(
        {*EDGE_CASE_ROWS, *rows}
    )


def test_long_text_is_not_truncated(spark):
    fp_by_id = compute_fingerprints(
        create_documents_df(spark, [LONG_TEXT, LONG_TEXT + " fin"]), 0
    )
    assert fp_by_id[0] != fp_by_id[1]


def test_handles_empty_input(no_docs):
    assert compute_fingerprints(no_docs) == {}

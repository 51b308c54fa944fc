"""Tests for the sharded Kneser-Ney model against a pure-Python reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from erario.llm import hash_arrays, jobs, kneser_ney
from erario.llm.kneser_ney import FALLBACK_DISCOUNTS, KneserNeyModel
from tests.llm.support import (
    EDGE_CASE_ROWS,
    index_by_doc_id,
    create_documents_df,
    tokenize,
)
from tests.support.tables import read_input_rows


class ReferenceKneserNey:
    def __init__(self, texts, order):
        self.order = order
        self.raw = Counter(
            ngram[n:]
            for text in texts
            for ngram in self.grams(text)
            for n in range(order)
        )
        continuation_counts = Counter(ngram[1:] for ngram in self.raw)
        self.followers = defaultdict(dict)
        count_of_counts = defaultdict(Counter)
        for ngram, count in self.raw.items():
            count = (
                count
                if len(ngram) == order or ngram[0] == "begin"
                else continuation_counts[ngram]
            )
            self.followers[ngram[:-1]][ngram[-1]] = count
            count_of_counts[len(ngram)][count] += 1
        self.discounts = {
            n: [0, *self.estimated(count_of_counts[n])] for n in range(1, order + 1)
        }
        self.vocabulary = len(self.followers[()])
        self.masses = {
            context: (
                sum(counts.values()),
                sum(self.discount(len(context) + 1, k) for k in counts.values()),
            )
            for context, counts in self.followers.items()
        }

    @staticmethod
    def estimated(count_of_counts):
        if not all(count_of_counts[k] for k in range(1, 5)):
            return FALLBACK_DISCOUNTS
        n1, n2, n3, n4 = (count_of_counts[k] for k in range(1, 5))
        y = n1 / (n1 + 2 * n2)
        discounts = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
        return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS

    def discount(self, n, count):
        return self.discounts[n][min(count, 3)]

    def grams(self, text):
        tokens = ["begin"] * (self.order - 1) + tokenize(text) + ["end"]
        return list(zip(*(tokens[n:] for n in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / (self.vocabulary + 1)
        backoff_prob, (total, discount_mass) = self.probability(
            ngram[1:]
        ), self.masses.get(ngram[:-1], (0, 0))
        if not total:
            return backoff_prob
        count = self.followers[ngram[:-1]].get(ngram[-1], 0)
        return (
            count - self.discount(len(ngram), count) + discount_mass * backoff_prob
        ) / total

    def score(self, text):
        ngram_counts = Counter(self.grams(text))
        return sum(
            count * math.log10(self.probability(ngram))
            for ngram, count in ngram_counts.items()
        )


def generate_markov_texts(count, seed):
    """Generate synthetic texts from a second-order Markov chain."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        words = [0, 0]
        for _ in range(rng.randrange(30)):
            words.append((words[-1] + 2 * words[-2]) % 9 + int(rng.paretovariate(1.1)))
        texts.append(" ".join(f"W{word}" for word in words[2:]))
    return texts


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_match_reference(spark, monkeypatch, order):
    monkeypatch.setattr(kneser_ney, "SLICE_BYTES", 2000)
    train_texts = generate_markov_texts(400, seed=1)
    texts = [
        *train_texts[:20],
        *generate_markov_texts(50, seed=2),
        "never seen w1 w2",
        "",
    ]
    model = KneserNeyModel.train(create_documents_df(spark, train_texts), order)
    scores = [
        row.score for row in model.score(create_documents_df(spark, texts)).collect()
    ]
    assert scores == pytest.approx(
        list(map(ReferenceKneserNey(train_texts, order).score, texts)), rel=1e-9
    )


def test_reference_probabilities_sum_to_one():
    reference = ReferenceKneserNey(generate_markov_texts(400, seed=1), order=3)
    for context in [
        ("begin", "begin"),
        ("begin", b"w1"),
        (b"w1", b"w2"),
        (b"new", b"w2"),
    ]:
        total = sum(
            reference.probability((*context, word))
            for word in [*reference.followers[()], "unknown"]
        )
        assert total == pytest.approx(1)


def test_reloaded_model_scores_edge_case_documents(spark, odd_docs, tmp_path):
    model_dir = str(tmp_path / "modelo 100%")
    assert KneserNeyModel.train(odd_docs, model_dir=model_dir) == KneserNeyModel.load(
        spark, model_dir
    )
    rows = KneserNeyModel.load(spark, model_dir).score(odd_docs).collect()
    reference = ReferenceKneserNey([text for _, text, *_ in EDGE_CASE_ROWS], order=3)
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert row.n_known == row.n_tokens == len(tokenize(row.text)) + 1
        assert row.score == pytest.approx(reference.score(row.text), rel=1e-6)
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))


def test_fetches_tables_that_workers_cannot_memory_map_in_place(spark, monkeypatch):
    docs = create_documents_df(spark, generate_markov_texts(30, seed=3))
    model = KneserNeyModel.train(docs, order=2)
    expected = model.score(docs).collect()
    monkeypatch.setattr(hash_arrays, "_MOUNTED", "no-such-scheme:")
    assert KneserNeyModel.train(docs, order=2).score(docs).collect() == expected


def test_unmounted_tables_are_never_copied_in_full(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "SLICE_BYTES", 500)
    docs = create_documents_df(
        spark, [*generate_markov_texts(60, seed=4), None, "", "never seen"]
    )
    train_docs = docs.filter("doc_id < 40")
    expected = index_by_doc_id(KneserNeyModel.train(train_docs).score(docs))
    monkeypatch.setattr(hash_arrays, "_MOUNTED", "no-such-scheme:")
    monkeypatch.delattr(type(spark.sparkContext), "addFile")
    model = KneserNeyModel.train(train_docs)
    assert index_by_doc_id(model.score(docs)) == expected
    assert model.score(docs.limit(0)).isEmpty()


def test_few_lookups_fall_back_to_full_shard_binary_search(tmp_path, monkeypatch):
    keys = np.unique(
        np.random.default_rng(5).integers(2**64, size=200_000, dtype=np.uint64)
    )
    counts = (np.arange(len(keys)) % 4).reshape(-1, 1)
    is_stored = counts[:, 0] > 0
    shard_bytes = hash_arrays._serialize_shard(keys[is_stored], counts[is_stored])
    (tmp_path / hash_arrays._shard_file_name(0)).write_bytes(shard_bytes)
    search_sizes = []
    original_searchsorted = np.searchsorted

    def searchsorted_spy(entries, query_keys):
        search_sizes.append(len(query_keys))
        return original_searchsorted(entries, query_keys)

    monkeypatch.setattr(np, "searchsorted", searchsorted_spy)
    assert np.array_equal(
        hash_arrays.CountTable(f"file:{tmp_path}", 1, 1).reader()(keys), counts
    )
    assert sum(search_sizes) < 0.05 * len(keys)


def test_handles_empty_training_set(no_docs, odd_docs):
    model = KneserNeyModel.train(no_docs)
    assert model.score(no_docs).isEmpty()
    rows = model.score(odd_docs).collect()
    assert {(row.n_known, row.score, row.base_score) for row in rows} == {(0, 0, 0)}


def test_model_outperforms_unigram_baseline_on_held_out_fold(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_input_rows(sample_dir, "documents")
    }
    held_out = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 7 == 2}
    tokens = {doc_id: [*tokenize(text), "end"] for doc_id, text in texts.items()}
    counts = Counter(
        token for doc_id in texts.keys() - held_out for token in tokens[doc_id]
    )
    total = counts.total()
    results = index_by_doc_id(jobs.language_model_scores(spark, sample_dir))
    for doc_id, doc_tokens in tokens.items():
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in doc_tokens
        )
        n_known = sum(token in counts for token in doc_tokens)
        assert results[doc_id][1:5] == (
            doc_id in held_out,
            len(doc_tokens),
            n_known,
            total,
        )
        assert results[doc_id].base_score == pytest.approx(base_score)
    assert (
        sum(results[doc_id].score - results[doc_id].base_score for doc_id in held_out)
        > 0
    )

"""Tests for language identification by script and letters, and for segmenting mixed-language text.

The test languages are synthetic: each generates its words from a small alphabet.
"""

import random
import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from erario.llm import jobs
from erario.llm.language_id import LanguageIdentifier, viterbi
from tests.llm.support import (
    EDGE_CASE_ROWS,
    index_by_doc_id,
    create_documents_df,
    create_df,
    to_sorted_tuples,
    random_words,
)
from tests.support.tables import read_input_rows

ALPHABETS = {"north": "aeiklmnt", "south": "aeourbds", "east": "абвгдежо"}


def random_sentence(rng, language, word_count):
    return " ".join(random_words(rng, word_count, ALPHABETS[language]))


@pytest.fixture(scope="module")
def identifier(spark):
    rng = random.Random(9)
    rows = [
        (random_sentence(rng, language, 50), language)
        for language in ALPHABETS
        for _ in range(60)
    ]
    training_df = create_df(
        spark, [*rows, ("zzz", None), (None, "north")], "text string, lang string"
    )
    return LanguageIdentifier.train(training_df, docs_per_language=40)


def test_viterbi_finds_optimal_label_sequence():
    rng = np.random.default_rng(10)
    lengths = np.array([1, 0, *rng.integers(0, 7, 150)])
    scores = rng.integers(-4, 1, (lengths.sum(), 3)).astype(np.float32)
    offsets = np.cumsum(lengths)[:-1]

    def score_path(rows, labels):
        switches = sum(a != b for a, b in pairwise(labels))
        return sum(row[label] for row, label in zip(rows, labels)) - 2 * switches

    for rows, labels in zip(
        np.split(scores, offsets), np.split(viterbi(scores, lengths, 2), offsets)
    ):
        all_paths = product(range(3), repeat=len(rows))
        assert score_path(rows, labels) == max(
            score_path(rows, path) for path in all_paths
        )


def test_splits_mixed_text_into_language_spans(spark, identifier):
    rng = random.Random(11)
    word_counts = {"south": 12, "north": 40, "east": 1}
    parts = [
        (language, random_sentence(rng, language, count))
        for language, count in word_counts.items()
    ]
    text = " \U0001f98a ".join(part for _, part in parts).upper() + " 文字"
    (row,) = identifier.identify(create_documents_df(spark, [text])).collect()
    actual = [(span.lang, text[span.start : span.end].lower()) for span in row.spans]
    assert actual == [*parts, ("und", "文字")]
    expected_score = sum(map(str.isalpha, parts[1][1])) / sum(map(str.isalpha, text))
    assert (row.lang_pred, row.score) == ("north", pytest.approx(expected_score))


def test_single_loanword_does_not_switch_language(spark, identifier):
    (row,) = identifier.identify(
        create_documents_df(spark, ["kiln milk bourbous tilt link"])
    ).collect()
    assert [span.lang for span in row.spans] == ["north"]


def test_prediction_uses_full_text(spark, identifier):
    text = "kiln " * 30_000 + "sour " * 30_001
    assert (
        identifier.identify(create_documents_df(spark, [text])).first().lang_pred
        == "south"
    )


def test_texts_without_letters_or_in_unknown_script_score_zero(spark, identifier):
    docs_df = create_documents_df(spark, [None, "", "12 ½ ?", "γράμμα"])
    predictions = identifier.identify(docs_df).select("lang_pred", "score").collect()
    assert list(map(tuple, predictions)) == [("und", 0)] * 3 + [("east", 0)]
    assert identifier.keep_identified(docs_df).isEmpty()


def test_preserves_other_columns_of_edge_case_documents(odd_docs):
    identifier = LanguageIdentifier.train(odd_docs)
    assert identifier.identify(odd_docs).columns.count("score") == 1
    languages = {1: "en", 2: "en", None: "en", 6: "es", -7: "es"}
    expected = [
        (doc_id, text, languages[doc_id], *rest)
        for doc_id, text, _, *rest in EDGE_CASE_ROWS
        if doc_id in languages
    ]
    assert to_sorted_tuples(identifier.keep_identified(odd_docs)) == to_sorted_tuples(
        expected
    )


def test_predicts_undetermined_when_training_data_is_empty(no_docs, odd_docs):
    identifier = LanguageIdentifier.train(no_docs)
    assert identifier.identify(no_docs).isEmpty()
    assert set(
        identifier.identify(odd_docs).select("lang_pred", "score").collect()
    ) == {("und", 0)}


def test_held_out_accuracy(spark, sample_dir):
    predictions = index_by_doc_id(jobs.document_languages(spark, sample_dir))
    rows = read_input_rows(sample_dir, "documents")
    held_out = [row for row in rows if zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2]
    assert {doc_id for doc_id, row in predictions.items() if row.held_out} == {
        row["doc_id"] for row in held_out
    }
    assert (
        np.mean(
            [predictions[row["doc_id"]].lang_pred == row["lang"] for row in held_out]
        )
        >= 0.97
    )
    assert all(0 <= row.score <= 1 for row in predictions.values())

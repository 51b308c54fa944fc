"""Span-level language identification for mixed-language text.

Each word's candidate languages are restricted to those that use its script, and are scored with
naive Bayes over hashed character n-grams. Viterbi decoding then assigns a language to every word
with a penalty for each switch, so a loanword takes the surrounding language while a foreign
sentence gets its own span. A document's language is the one assigned to the most letters.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.frames import create_local_df
from erario.llm import arrays
from erario.llm.batches import (
    Columns,
    annotate,
    map_text_partitions,
    get_text_array,
    unnest_metadata_columns,
    nest_metadata_columns,
)
from erario.llm.scripts import OTHER_SCRIPT, WordBatch, script_table

UNDETERMINED = "und"
MAX_LANGUAGES = 256
FEATURE_BITS = 17
MAX_GRAM = 4
# Minimum fraction of a language's words in a script for the language to count as using it.
MIN_SCRIPT_SHARE = 0.01
# Weight of the all-language mean when smoothing a language's n-gram probabilities.
SMOOTHING = 0.01
# Cap on one word's evidence against a language, so an outlier cannot outweigh the switch penalty.
MAX_WORD_EVIDENCE = 8.0
EXCLUDED_SCORE = -1e6
# Large batches vectorize each Viterbi step over many texts. The size of the score matrix is
# bounded by text bytes times the number of languages.
SLICE_BYTES, SLICE_CELLS = 2 << 20, 16 << 20

_FEATURES = 1 << FEATURE_BITS
_SCRIPTS = OTHER_SCRIPT + 1
_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<lang: string, start: bigint, end: bigint>>"


def _extract_features(
    words: WordBatch,
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Extract hashed character n-gram features for the unique words in a batch.

    Return each word's index into the unique words, one feature array per n, and the number of
    n-grams per unique word for each n. Words are padded with n - 1 leading zeros and one trailing.
    """
    codes, unique_hashes = pd.factorize(
        arrays.RollingHash(words.points).of(words.starts, words.ends)
    )
    word_indices = np.empty(len(unique_hashes), np.int64)
    word_indices[codes] = np.arange(len(codes))
    starts = words.starts[word_indices]
    lengths = (words.ends - words.starts)[word_indices]

    offsets = arrays.offsets_of(lengths + MAX_GRAM)
    padded = np.zeros(offsets[-1], np.uint64)
    padded_starts = offsets[:-1] + MAX_GRAM - 1
    padded[arrays.concat_ranges(padded_starts, lengths)] = words.points[
        arrays.concat_ranges(starts, lengths)
    ]
    ngram_ends = arrays.concat_ranges(padded_starts, lengths + 1)
    hashes = np.ones(len(ngram_ends), np.uint64)
    features = []
    for lag in range(MAX_GRAM):
        hashes = arrays.hash_rows([hashes, padded[ngram_ends - lag]])
        features.append((hashes >> (64 - FEATURE_BITS)).view(np.int64))
    return codes, features, lengths + 1


def _count_features(words: WordBatch) -> np.ndarray:
    """Return the n-gram feature counts concatenated with the word counts per script."""
    codes, features, ngrams_per_word = _extract_features(words)
    occurrences = np.repeat(np.bincount(codes), ngrams_per_word)
    ngram_counts = sum(
        np.bincount(feature_ids, occurrences, _FEATURES) for feature_ids in features
    )
    return np.concatenate(
        [ngram_counts.astype(np.int64), np.bincount(words.scripts, minlength=_SCRIPTS)]
    )


def viterbi(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Return the labels that maximise each sequence's total score minus ``penalty`` per switch.

    ``scores`` holds concatenated sequences of the given ``lengths``, with one row per item and one
    column per label. Sequences are sorted longest first and decoded together, so each step is a
    single vectorized operation.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    steps = np.repeat(np.arange(len(active_counts)), active_counts)
    ranks = arrays.concat_ranges(0, active_counts)
    item_order = arrays.offsets_of(lengths)[longest_first][ranks] + steps

    trellis = np.ascontiguousarray(scores[item_order].T, np.float64)
    prev_start = 0
    for start, count in zip(
        arrays.offsets_of(active_counts)[1:].tolist(), active_counts[1:].tolist()
    ):
        prev_scores = trellis[:, prev_start : prev_start + count]
        trellis[:, start : start + count] += np.maximum(
            prev_scores, prev_scores.max(axis=0) - penalty
        )
        prev_start = start

    # If a label scores more than the penalty below the best label, its optimal path switches from
    # the best label at the next item.
    inverse_order = np.empty_like(item_order)
    inverse_order[item_order] = np.arange(len(item_order))
    should_switch = (trellis < trellis.max(axis=0) - penalty).take(
        inverse_order, axis=1
    )
    next_item = np.arange(1, len(item_order) + 1, dtype=np.int32)
    last_switch = np.maximum.accumulate(should_switch * next_item, axis=1)

    labels = np.zeros(len(item_order), np.int64)
    offsets = arrays.offsets_of(lengths)
    seq_starts, ends = offsets[:-1], offsets[1:]
    while (has_unlabelled := ends > seq_starts).any():
        seq_starts = seq_starts[has_unlabelled]
        ends = ends[has_unlabelled]
        best_labels = trellis[:, inverse_order[ends - 1]].argmax(axis=0)
        starts = np.clip(last_switch[best_labels, ends - 2], seq_starts, ends - 1)
        labels[arrays.concat_ranges(starts, ends - starts)] = np.repeat(
            best_labels, ends - starts
        )
        ends = starts
    return labels


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier holding each language's n-gram log probabilities and scripts."""

    languages: tuple[str, ...]
    weights: np.ndarray
    written_in: np.ndarray
    script_table: np.ndarray
    switch_penalty: float = 12.0

    @classmethod
    def train(
        cls, docs: DataFrame, docs_per_language: int = 5_000
    ) -> LanguageIdentifier:
        """Train on the full ``text`` of rows with a non-null ``lang``.

        Languages with more than ``docs_per_language`` rows are downsampled to roughly that many by
        text hash. The model has a fixed size per language and supports up to ``MAX_LANGUAGES``.
        """
        labelled = docs.select("lang", "text").where("lang IS NOT NULL")
        lang_counts = sorted(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
        if len(lang_counts) > MAX_LANGUAGES:
            raise ValueError(f"There are more than {MAX_LANGUAGES} languages.")
        rates = [
            (lang, i, docs_per_language / n_docs)
            for i, (lang, n_docs) in enumerate(lang_counts)
        ]
        rates = create_local_df(
            docs.sparkSession, rates, "lang string, label int, rate double"
        )
        uniform_hash = F.shiftrightunsigned(F.xxhash64("text"), 11) / 2.0**53
        sample = labelled.join(F.broadcast(rates), "lang").where(
            uniform_hash < F.col("rate")
        )
        table = script_table()

        def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            counts_by_label = defaultdict(int)
            for batch in batches:
                labels = batch["label"].to_numpy()
                texts = get_text_array(batch)
                for label in np.unique(labels):
                    counts_by_label[label] += _count_features(
                        WordBatch.of(texts.filter(labels == label), table)
                    )
            for label, feature_counts in counts_by_label.items():
                nonzero = np.flatnonzero(feature_counts)
                yield nonzero * len(lang_counts) + label, feature_counts[nonzero]

        partial_counts = map_text_partitions(
            sample.select("label", "text"), count_partition, "cell bigint, count bigint"
        )
        totals = (
            partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
        )
        counts = np.zeros((_FEATURES + _SCRIPTS, len(lang_counts)), np.float32)
        counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()

        ngram_probs, script_shares = (
            c / np.maximum(c.sum(axis=0), 1) for c in np.split(counts, [_FEATURES])
        )
        pooled_probs = (
            ngram_probs.sum(axis=1, keepdims=True) / max(len(lang_counts), 1)
            + 1 / _FEATURES
        )
        # Each letter yields one n-gram of every length, so divide by MAX_GRAM to count it once.
        weights = np.log(ngram_probs + SMOOTHING * pooled_probs) / MAX_GRAM
        return cls(
            tuple(lang for lang, _ in lang_counts),
            weights,
            script_shares >= MIN_SCRIPT_SHARE,
            table,
        )

    def _word_scores(self, words: WordBatch) -> np.ndarray:
        """Return word scores with a column per language, plus a final one for unknown scripts."""
        codes, features, ngrams_per_word = _extract_features(words)
        letter_scores = sum(
            self.weights.take(feature_ids, axis=0) for feature_ids in features
        )
        scores = np.add.reduceat(letter_scores, arrays.offsets_of(ngrams_per_word)[:-1])
        scripts = np.empty(len(ngrams_per_word), np.uint8)
        scripts[codes] = words.scripts
        is_candidate = self.written_in[scripts]
        scores -= scores.max(axis=1, keepdims=True, where=is_candidate, initial=-np.inf)
        scores = np.where(
            is_candidate, np.maximum(scores, -MAX_WORD_EVIDENCE), EXCLUDED_SCORE
        )
        unknown_scores = is_candidate.any(axis=1, keepdims=True) * np.float32(
            EXCLUDED_SCORE
        )
        return np.hstack([scores, unknown_scores]).take(codes, axis=0)

    def _predict(self, texts: pa.Array) -> Columns:
        words = WordBatch.of(texts, self.script_table)
        label_names = pa.array([*self.languages, UNDETERMINED])
        word_counts = words.per_text()
        scores = self._word_scores(words)
        labels = viterbi(scores, word_counts, self.switch_penalty)

        word_text_ids = np.repeat(np.arange(len(texts)), word_counts)
        first_words = arrays.find_run_starts(word_text_ids * len(label_names) + labels)
        last_words = np.append(first_words, len(labels))[1:] - 1
        span_text_ids = word_text_ids[first_words]
        span_labels = labels[first_words]
        span_scores = np.add.reduceat(scores, first_words, dtype=np.float64)
        likelihoods = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
        confidence = likelihoods[
            np.arange(len(first_words)), span_labels
        ] / likelihoods.sum(axis=1)
        span_letter_counts = np.add.reduceat(words.ends - words.starts, first_words)

        letter_counts, weighted_counts = np.zeros((2, len(texts), len(label_names)))
        np.add.at(letter_counts, (span_text_ids, span_labels), span_letter_counts)
        np.add.at(
            weighted_counts,
            (span_text_ids, span_labels),
            span_letter_counts * confidence,
        )
        total_letters = letter_counts.sum(axis=1)
        letter_counts[:, -1] = weighted_counts[:, -1] = 0
        predictions = np.where(
            total_letters > 0, letter_counts.argmax(axis=1), len(self.languages)
        )
        score = weighted_counts[np.arange(len(texts)), predictions] / np.maximum(
            total_letters, 1
        )

        text_starts = words.text_offsets[span_text_ids]
        spans = pa.StructArray.from_arrays(
            [
                label_names.take(span_labels),
                words.starts[first_words] - text_starts,
                words.ends[last_words] - text_starts,
            ],
            ["lang", "start", "end"],
        )
        spans_per_text = np.bincount(span_text_ids, minlength=len(texts))
        return (
            label_names.take(predictions),
            score,
            arrays.to_list_array(spans, spans_per_text),
        )

    def identify(self, docs: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
        """Return the ``keep`` columns (default: all) plus ``lang_pred``, ``score`` and ``spans``.

        Predictions use the full text and no other column. The score, from 0 to 1, is the fraction
        of letters in spans of the predicted language, weighted by span confidence. Span offsets
        are in code points and end-exclusive. Spans in a script that no language uses are ``und``.
        Ties are broken by language name, ascending. Texts that are null or have no letters get
        ``und`` with score 0, as do all texts if the training data was empty. The new columns
        replace existing columns of the same name.
        """
        max_bytes = min(SLICE_BYTES, SLICE_CELLS // (len(self.languages) + 1))
        return annotate(docs, self._predict, _PREDICTION_SCHEMA, keep, max_bytes)

    def keep_identified(self, docs: DataFrame, min_score: float = 0.4) -> DataFrame:
        """Keep rows that score at least ``min_score`` in a known language and set ``lang`` to it."""
        predictions = self.identify(nest_metadata_columns(docs))
        accepted = predictions.where(
            (F.col("score") >= min_score) & (F.col("lang_pred") != UNDETERMINED)
        )
        return unnest_metadata_columns(accepted, docs.columns, lang=F.col("lang_pred"))

"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), without pruning.

Each order is counted with one pass over the corpus and one shuffle by n-gram hash, so frequent
words and contexts do not cause skew. Lower orders need the number of distinct left and right
extensions of each n-gram. These are derived from the completed table of the next higher order: an
n-gram that occurs ``c`` times contributes ``1 / c`` per occurrence, which sums to 1.

Text is tokenized by splitting on ASCII whitespace, lowercasing ``A`` to ``Z`` and appending one
end token.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from erario.frames import create_local_df
from erario.llm import arrays
from erario.llm.batches import Columns, annotate, get_text_array
from erario.llm.hash_arrays import BLOCK_SCHEMA, CountTable, CountLookup
from erario.session import configured, new_scratch_dir
from erario.sources import paths

# Sentinel hashes for the start and end of a text.
BEGIN, END = arrays.mix64(np.array([1, 2], np.uint64))
# Count table column indices: the raw count and the Kneser-Ney adjusted count. Lower orders also
# store the sum of the adjusted counts of an n-gram's right extensions, and the number of those
# extensions with an adjusted count of 1, 2 and 3+.
RAW = 0
ADJUSTED = 1
FOLLOWERS = 2
FOLLOWER_KINDS = slice(3, 6)
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

TEXT_BYTES_PER_SHARD = 8 << 20
SLICE_BYTES = 6 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_TOTAL_COLUMNS = (
    "tokens",
    "adjusted",
    "distinct",
    "once",
    "twice",
    "thrice",
    "four_times",
)


class _TokenBatch:
    """Concatenated tokens of a batch of texts. Each text starts with a context-only BEGIN token."""

    def __init__(self, texts: pa.Array):
        word_hashes, word_counts = arrays.hash_words(texts)
        offsets = arrays.offsets_of(word_counts + 2)
        self._openings = offsets[:-1]
        end_positions = offsets[1:] - 1
        self.predicted = np.ones(offsets[-1], bool)
        self.predicted[self._openings] = False
        is_word = self.predicted.copy()
        is_word[end_positions] = False
        self._stream = np.full(offsets[-1], BEGIN)
        self._stream[is_word], self._stream[end_positions] = word_hashes, END

    def earlier(self, distance: int) -> np.ndarray:
        """Return the tokens lagged by ``distance`` positions, padding each text with BEGIN."""
        if not distance:
            return self._stream
        tokens = np.roll(self._stream, distance)
        tokens.put(self._openings[:, None] + np.arange(distance), BEGIN, mode="clip")
        return tokens

    def grams(self, n: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each position."""
        return arrays.hash_rows(map(self.earlier, reversed(range(n))))

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-position values for each text, excluding its BEGIN token."""
        return np.add.reduceat(np.where(self.predicted, values, 0), self._openings)


def _lower_order_counts(
    tokens: _TokenBatch, n: int, lookup_higher_order: Callable
) -> np.ndarray:
    """Return each position's contribution to the counts of the n-gram ending there."""
    unique_hashes, codes = arrays.factorize_hashes(tokens.grams(n + 1))
    higher_counts = lookup_higher_order(unique_hashes)
    raw, adjusted = (
        higher_counts[:, col].astype(np.float32).take(codes) for col in (RAW, ADJUSTED)
    )
    weight = tokens.predicted / np.maximum(raw, 1)
    next_weight = np.roll(weight, -1)
    next_count = np.roll(adjusted, -1)
    # N-grams that start with BEGIN have no left extensions, so they keep their raw counts.
    continuation = np.where(tokens.earlier(n - 1) == BEGIN, tokens.predicted, weight)
    count_of_counts = (
        next_weight * (np.minimum(next_count, 3) == k) for k in (1, 2, 3)
    )
    return np.stack(
        [tokens.predicted, continuation, next_weight * next_count, *count_of_counts]
    ).T


def _write_ngram_counts(
    docs: DataFrame, n: int, table: CountTable, higher_table: CountTable | None
) -> Row:
    """Write the count table for order ``n`` and return a row of its ``_TOTAL_COLUMNS``."""

    def count_ngrams(batch: pa.RecordBatch, readers: list) -> Columns:
        tokens = _TokenBatch(get_text_array(batch))
        if higher_table:
            return table.blocks(
                tokens.grams(n), _lower_order_counts(tokens, n, *readers)
            )
        ngrams = tokens.grams(n)[tokens.predicted]
        return table.blocks(ngrams, np.broadcast_to(1.0, (len(ngrams), table.width)))

    def compute_totals(counts: np.ndarray) -> Columns:
        raw = counts[:, RAW]
        adjusted = counts[:, ADJUSTED]
        terms = [raw, adjusted, raw > 0, *(adjusted == k for k in range(1, 5))]
        return [[term.sum()] for term in terms]

    lookup = CountLookup(
        [higher_table] if higher_table else [],
        lambda texts: [_TokenBatch(texts).grams(n + 1)],
    )
    blocks = lookup.map_slices(docs, count_ngrams, BLOCK_SCHEMA, SLICE_BYTES)
    shard_totals = table.write(
        blocks, compute_totals, ", ".join(f"`{name}` bigint" for name in _TOTAL_COLUMNS)
    )
    return shard_totals.agg(
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
    ).collect()[0]


def _estimate_discounts(totals: Row) -> tuple[float, ...]:
    count_of_counts = (totals.once, totals.twice, totals.thrice, totals.four_times)
    if not all(count_of_counts):
        return FALLBACK_DISCOUNTS
    scale = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
    discounts = tuple(
        k - (k + 1) * scale * count_of_counts[k] / count_of_counts[k - 1]
        for k in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _define_count_tables(prefix: str, order: int, shards: int) -> list[CountTable]:
    widths = [FOLLOWER_KINDS.stop] * (order - 1) + [ADJUSTED + 1]
    return [
        CountTable(f"{prefix}-{n}-grams", shards, width)
        for n, width in enumerate(widths, 1)
    ]


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model's count table location, discounts and corpus statistics."""

    prefix: str
    shards: int
    discounts: Sequence[Sequence[float]]
    train_tokens: int
    vocabulary: int
    unigram_total: int
    unigram_spare: float

    @classmethod
    def train(
        cls, docs: DataFrame, order: int = 3, model_dir: str | None = None
    ) -> KneserNeyModel:
        """Train on every row's full ``text`` and save the model, by default to shared scratch space.

        A null text is treated as empty and contributes one end token. Texts are not deduplicated.
        With empty input, every token is the unknown word and has probability 1. Models previously
        saved to ``model_dir`` remain readable, but :meth:`load` returns the new one.
        """
        if order < 1:
            raise ValueError("The order must be at least 1.")
        spark = docs.sparkSession
        docs = docs.select("text")
        model_dir = paths.qualify_path(
            spark, model_dir or new_scratch_dir(spark, "language-model")
        )
        prefix = f"{model_dir}/{uuid.uuid4().hex}"
        text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        parallelism = spark.sparkContext.defaultParallelism
        shards = max(math.ceil(text_bytes / TEXT_BYTES_PER_SHARD), parallelism)

        tables = [*_define_count_tables(prefix, order, shards), None]
        totals = []
        # Each order's shuffle files are as large as its table and are not needed after the write.
        with configured(spark, _SHUFFLE_CLEANUP_CONF, "true"):
            for n in range(order, 0, -1):
                totals.insert(0, _write_ngram_counts(docs, n, tables[n - 1], tables[n]))

        unigrams = totals[0]
        discounts = [list(_estimate_discounts(counts)) for counts in totals]
        count_of_counts = (
            unigrams.once,
            unigrams.twice,
            unigrams.distinct - unigrams.once - unigrams.twice,
        )
        backoff_mass = float(np.dot(count_of_counts, discounts[0]))
        model = cls(
            prefix,
            shards,
            discounts,
            unigrams.tokens,
            unigrams.distinct,
            unigrams.adjusted,
            backoff_mass,
        )
        header = create_local_df(spark, [[json.dumps(asdict(model))]], "value string")
        header.write.mode("overwrite").text(f"{model_dir}/header")
        return model

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> KneserNeyModel:
        """Load the model most recently saved to ``model_dir``."""
        return cls(**json.loads(spark.read.text(f"{model_dir}/header").first().value))

    def _probabilities(
        self, tokens: _TokenBatch, readers: list
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's conditional probability and its count in the training corpus."""
        probability = np.full(len(tokens.predicted), 1 / (self.vocabulary + 1))
        context_total = self.unigram_total
        backoff_mass = self.unigram_spare
        for n, lookup_counts in enumerate(readers, 1):
            unique_hashes, codes = arrays.factorize_hashes(tokens.grams(n))
            counts = lookup_counts(unique_hashes)
            discounts = np.array([0, *self.discounts[n - 1]])
            discounted_counts = counts[:, ADJUSTED] - discounts.take(
                counts[:, ADJUSTED], mode="clip"
            )
            mass = discounted_counts[codes] + backoff_mass * probability
            np.divide(mass, context_total, out=probability, where=context_total > 0)
            if n == 1:
                unigram_counts = counts[:, RAW].take(codes)
            if n < len(readers):
                context_codes = np.roll(codes, 1)
                context_total = counts[:, FOLLOWERS].take(context_codes)
                backoff_mass = (counts[:, FOLLOWER_KINDS] @ self.discounts[n])[
                    context_codes
                ]
        return probability, unigram_counts

    def score(self, docs: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
        """Score each row's full text and return the ``keep`` columns (default: all) plus metrics.

        ``n_tokens`` is the token count and ``n_known`` the number of tokens seen in training.
        ``score`` is the log10 probability and ``perplexity`` the per-token inverse probability.
        ``base_score`` is the log10 probability under an add-one smoothed unigram baseline. Null
        texts are scored as empty, and duplicate rows get identical scores. The new columns replace
        existing columns of the same name. No shuffle occurs if the model is on a mounted file
        system.
        """
        tables = _define_count_tables(self.prefix, len(self.discounts), self.shards)

        def hash_ngrams(texts: pa.Array) -> list[np.ndarray]:
            return list(map(_TokenBatch(texts).grams, range(1, len(tables) + 1)))

        def compute_metrics(texts: pa.Array, readers: list) -> Columns:
            tokens = _TokenBatch(texts)
            probability, unigram_counts = self._probabilities(tokens, readers)
            add_one_prob = (unigram_counts + 1) / (
                self.train_tokens + self.vocabulary + 1
            )
            n_tokens = tokens.sum_by_text(1)
            score = tokens.sum_by_text(np.log10(probability))
            n_known, base_score = map(
                tokens.sum_by_text, (unigram_counts > 0, np.log10(add_one_prob))
            )
            return n_tokens, n_known, base_score, score, 10 ** (-score / n_tokens)

        schema = "n_tokens bigint, n_known bigint, base_score double, score double, perplexity double"
        return annotate(
            docs,
            compute_metrics,
            schema,
            keep,
            SLICE_BYTES,
            CountLookup(tables, hash_ngrams).map_slices,
        )

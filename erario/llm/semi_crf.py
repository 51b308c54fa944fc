"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over candidate spans.

A segmentation labels some spans with an entity kind and tags all other tokens as outside. Its score
is the sum of its spans' feature weights plus one transition weight per span, from the preceding
label. Outside tokens score 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from erario.llm.segments import MAX_TOKENS, TokenBatch

# (kind, start, exclusive end), with offsets in code points.
Span = tuple[str, int, int]
Example = tuple[str, Sequence[Span]]

FEATURE_BITS = 17
OUTSIDE = -1
EXAMPLES_PER_STEP = 32
LEARNING_RATE = 0.5


def _feature_indices(
    tokens: TokenBatch, first: np.ndarray, end: np.ndarray
) -> np.ndarray:
    return (tokens.features(first, end) >> (64 - FEATURE_BITS)).view(np.int64)


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute labelled span marginals and expected transition counts using forward-backward.

    ``scores`` is indexed by (start token, length - 1, sequence, kind) and is ``-inf`` where there
    is no candidate. The last row of ``transitions`` holds the weights from the outside label.
    """
    num_steps, max_length, batch_size, num_kinds = scores.shape
    potentials = np.exp(scores)
    exp_transitions = np.exp(transitions)
    forward = np.zeros((num_steps + max_length + 1, batch_size, num_kinds + 1))
    backward = np.ones_like(forward)
    incoming, outgoing = np.empty((2, num_steps, batch_size, num_kinds))

    forward[0, :, OUTSIDE] = 1
    for t in range(num_steps):
        incoming[t] = forward[t] @ exp_transitions
        forward[t + 1, :, OUTSIDE] = forward[t].sum(axis=1)
        forward[t + 1 : t + 1 + max_length, :, :num_kinds] += (
            incoming[t] * potentials[t]
        )
    normalizer = forward[num_steps].sum(axis=1, keepdims=True)

    for t in reversed(range(num_steps)):
        potentials[t] *= backward[t + 1 : t + 1 + max_length, :, :num_kinds]
        outgoing[t] = potentials[t].sum(axis=0)
        backward[t] = backward[t + 1, :, OUTSIDE:] + outgoing[t] @ exp_transitions.T
    expected_counts = exp_transitions * np.tensordot(
        forward[:num_steps] / normalizer, outgoing, axes=([0, 1], [0, 1])
    )
    return potentials * (incoming / normalizer)[:, None], expected_counts


def best_segmentation(
    first: np.ndarray,
    end: np.ndarray,
    kind: np.ndarray,
    score: np.ndarray,
    transitions: np.ndarray,
) -> list[int]:
    """Return the span indices of the highest-scoring segmentation. Spans must be sorted by ``end``."""
    adjacent_lo, adjacent_hi = (
        np.searchsorted(end, first, side).tolist() for side in ("left", "right")
    )
    kinds = kind.tolist()
    transition_weights = transitions.tolist()
    # best_prefix[i] is the best (score, last span) over the first i spans; best_ending[i] is the
    # best (score, previous span) over segmentations that end with span i.
    best_prefix, best_ending = [(0.0, OUTSIDE)], []
    for i, span_score in enumerate(score.tolist()):
        total, previous = best_prefix[adjacent_lo[i]]
        predecessors = [(total + transition_weights[OUTSIDE][kinds[i]], previous)] + [
            (best_ending[j][0] + transition_weights[kinds[j]][kinds[i]], j)
            for j in range(adjacent_lo[i], adjacent_hi[i])
        ]
        total, previous = max(predecessors)
        best_ending.append((total + span_score, previous))
        best_prefix.append(max(best_prefix[-1], (total + span_score, i)))

    path, i = [], best_prefix[-1][1]
    while i != OUTSIDE:
        path.append(i)
        i = best_ending[i][1]
    return path[::-1]


def _all_anchored(examples: Sequence[Example]) -> bool:
    tokens = TokenBatch(pa.array([text for text, _ in examples], pa.string()))
    span_ranges = [
        (text_offset + start, text_offset + stop)
        for text_offset, (_, spans) in zip(tokens.text_offsets, examples)
        for _, start, stop in spans
    ]
    return tokens.anchored(*np.reshape(span_ranges, (-1, 2)).T).all()


class _TrainingBatch:
    """A mini-batch laid out for :func:`compute_marginals`, with its gold spans and transitions."""

    def __init__(
        self, examples: Sequence[Example], kinds: Sequence[str], every_span: bool
    ):
        tokens = TokenBatch(
            pa.array([text for text, _ in examples], pa.string()), every_span
        )
        token_offsets = np.searchsorted(tokens.starts, tokens.text_offsets)
        first, end = np.hstack([np.empty((2, 0), np.int64), *tokens.candidates()])
        text_index = np.searchsorted(token_offsets, first, "right") - 1
        self.shape = (
            np.diff(token_offsets).max(),
            MAX_TOKENS,
            len(examples),
            len(kinds),
        )
        self.cells = (first - token_offsets[text_index], end - first - 1, text_index)
        features = _feature_indices(tokens, first, end)
        self.rows, inverse_indices = np.unique(features, return_inverse=True)
        self.places = inverse_indices.reshape(features.shape)

        self.true_spans = np.zeros((len(first), len(kinds)))
        self.true_moves = np.zeros((len(kinds) + 1, len(kinds)))
        starts = tokens.starts[first]
        ends = tokens.ends[end - 1]
        for text_offset, (_, spans) in zip(tokens.text_offsets, examples):
            kind_by_end = {}
            for kind_name, start, stop in sorted(spans, key=lambda span: span[1]):
                for i in np.flatnonzero(
                    (starts == text_offset + start) & (ends == text_offset + stop)
                ):
                    kind_by_end[end[i]] = kind = kinds.index(kind_name)
                    self.true_spans[i, kind] = 1
                    self.true_moves[kind_by_end.get(first[i], OUTSIDE), kind] += 1

    def gradients(self, model: SpanModel) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients for the weights at ``rows`` and the transitions."""
        scores = np.full(self.shape, -np.inf)
        scores[self.cells] = (
            model.weights[self.rows].take(self.places, axis=0).sum(axis=0)
        )
        span_marginals, expected_counts = compute_marginals(scores, model.transitions)
        row_indices = self.places.ravel()
        num_templates = len(self.places)
        grads_by_kind = [
            np.bincount(row_indices, np.tile(residuals, num_templates), len(self.rows))
            for residuals in (self.true_spans - span_marginals[self.cells]).T
        ]
        return np.transpose(grads_by_kind), self.true_moves - expected_counts


@dataclass(frozen=True)
class SpanModel:
    """A fixed-size model with one weight per (hashed feature, kind) pair and one per transition."""

    kinds: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray
    every_span: bool = False

    @classmethod
    def fit(
        cls, examples: Sequence[Example], kinds: Sequence[str], epochs: int = 2
    ) -> SpanModel:
        """Maximise the conditional likelihood of labelled lines with AdaGrad, without shuffling.

        If any labelled span has no anchor (e.g. a name without an honorific), the model scores
        every span, which is slower. Labelled spans that still match no candidate count as outside.
        """
        every_span = not _all_anchored(examples)
        weights = np.zeros((1 << FEATURE_BITS, len(kinds)), np.float32)
        model = cls(
            tuple(kinds), weights, np.zeros((len(kinds) + 1, len(kinds))), every_span
        )
        weight_sq_sum = np.ones_like(weights)
        transition_sq_sum = np.ones_like(model.transitions)
        batch_starts = range(0, len(examples), EXAMPLES_PER_STEP)
        batches = [
            _TrainingBatch(examples[i : i + EXAMPLES_PER_STEP], kinds, every_span)
            for i in batch_starts
        ]
        for batch in batches * epochs:
            weight_grad, transition_grad = batch.gradients(model)
            weight_sq_sum[batch.rows] += weight_grad**2
            transition_sq_sum += transition_grad**2
            weights[batch.rows] += (
                LEARNING_RATE * weight_grad / weight_sq_sum[batch.rows] ** 0.5
            )
            model.transitions[:] += (
                LEARNING_RATE * transition_grad / transition_sq_sum**0.5
            )
        return model

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return the spans of each text's best segmentation, in order.

        A span that scores below the outside label even with the best transitions on both sides
        cannot be in an optimal segmentation, so nearly all candidates are pruned before decoding.
        """
        tokens = TokenBatch(texts, self.every_span)
        spans_by_text = [[] for _ in range(len(texts))]
        max_outgoing_gain = (
            self.transitions[:OUTSIDE] - self.transitions[OUTSIDE]
        ).max(axis=1)
        max_transition_gain = self.transitions.max(axis=0) + np.maximum(
            max_outgoing_gain, 0
        )
        viable_spans = []
        for first, end in tokens.candidates():
            features = _feature_indices(tokens, first, end)
            scores = sum(self.weights.take(template, axis=0) for template in features)
            span_index, kind = np.nonzero(scores + max_transition_gain > 0)
            viable_spans.append(
                (first[span_index], end[span_index], kind, scores[span_index, kind])
            )
        if not viable_spans:
            return spans_by_text

        first, end, kind, score = map(np.concatenate, zip(*viable_spans))
        order = np.argsort(end, kind="stable")
        sorted_by_end = (column[order] for column in (first, end, kind, score))
        for i in order[best_segmentation(*sorted_by_end, self.transitions)]:
            start = tokens.starts[first[i]]
            stop = tokens.ends[end[i] - 1]
            text_index = np.searchsorted(tokens.text_offsets, start, "right") - 1
            text_offset = tokens.text_offsets[text_index]
            spans_by_text[text_index].append(
                (self.kinds[kind[i]], int(start - text_offset), int(stop - text_offset))
            )
        return spans_by_text

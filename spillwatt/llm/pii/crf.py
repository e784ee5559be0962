"""A semi-Markov conditional random field (Sarawagi and Cohen, NIPS 2004).

A labelling splits a line into entities of bounded length and single non-entity tokens. An entity's
score is the sum of its segment-level feature weights for its kind, plus a transition weight if it
directly follows another entity; a non-entity token scores 0. Dynamic programming over the segments
decodes boundaries and kinds jointly, and computes the segment marginals needed for training.
"""

import warnings
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np

from spillwatt.llm.pii.patterns import Span
from spillwatt.llm.pii.segments import (
    FEATURE_BITS,
    MAX_SEGMENT_LENGTH,
    Segments,
    Tokens,
    last_token_values,
    iter_batch_slices,
    possible_content_features,
)

_BATCH_LINES = 32
_LEARNING_RATE = 0.4
_LOOKAHEAD_CACHE_SIZE = 1 << 16
# Margin that keeps rounding error from pushing an upper bound below the true score.
_SCORE_TOLERANCE = 1e-3


class _Path(NamedTuple):
    """The best labelling whose last entity, of ``kind``, covers tokens ``first`` to ``end``."""

    score: float
    first: int = 0
    end: int = 0
    kind: int = -1
    before: "_Path | None" = None


def _max_over_kinds(scores: np.ndarray) -> np.ndarray:
    return np.asfortranarray(scores).max(axis=1, initial=-np.inf)


@dataclass(frozen=True)
class SemiMarkovCrf:
    """A CRF with ``weights`` by feature and kind, and ``transitions`` between adjacent kinds."""

    kinds: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray

    @cached_property
    def _best_weights(self) -> np.ndarray:
        return _max_over_kinds(self.weights)

    @cached_property
    def _best_contents(self) -> dict[int, float]:
        return {}

    def _bound(self, features: Iterable[np.ndarray]) -> np.ndarray:
        """Return a cheap upper bound on any kind's score: the sum of each feature's top weight."""
        return sum(map(self._best_weights.take, features))

    def _content_bounds(self, tokens: Tokens) -> np.ndarray:
        """Return an upper bound on the content feature score of segments starting at each token."""
        lookahead_keys, inverse = np.unique(tokens.outlooks(), return_inverse=True)
        cache = self._best_contents
        if len(cache) > _LOOKAHEAD_CACHE_SIZE:
            cache.clear()
        for new_key in set(lookahead_keys.tolist()).difference(cache):
            cache[new_key] = sum(
                self._best_weights[ids].max()
                for ids in possible_content_features(new_key)
            )
        return np.array([cache[key] for key in lookahead_keys.tolist()])[inverse]

    def _promising(
        self, tokens: Tokens, end_bounds: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Flag segments, by length and start token, whose score may exceed ``thresholds``.

        The bound on each score includes ``end_bounds``. Content features are computed only for
        start tokens that their upper bound cannot prune.
        """
        bounds = last_token_values(end_bounds)[:, : len(tokens)].copy()
        for starts in iter_batch_slices(len(tokens)):
            bounds[:, starts] += self._bound(tokens.sequence_features(starts))
        unpruned = np.flatnonzero(
            bounds.max(axis=0) + self._content_bounds(tokens) > thresholds
        )
        candidate_mask = np.zeros(bounds.shape, bool)
        for batch in iter_batch_slices(len(unpruned)):
            starts = unpruned[batch]
            content_bounds = self._bound(tokens.content_features(starts))
            candidate_mask[:, starts] = (
                bounds[:, starts] + content_bounds > thresholds[starts]
            )
        return candidate_mask

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the score of each segment for each entity kind."""
        return self.weights.take(features.T, axis=0).sum(axis=0)

    def spans(self, text: str) -> list[Span]:
        """Return the entity spans from the highest-scoring labelling of each line."""
        # Prune segments that no pair of transitions can raise above 0, the non-entity score.
        min_score, tokens, candidates = (
            -2 * self.transitions.max(initial=0),
            Tokens(text),
            [],
        )
        start_features = tokens.openings()
        end_features = tokens.closings()
        thresholds = min_score - _SCORE_TOLERANCE - self._bound(start_features.T)
        candidate_mask = self._promising(
            tokens, self._bound(end_features.T), thresholds
        )
        for grid in tokens.grids(np.flatnonzero(candidate_mask.any(axis=0))):
            start, length, features = grid.segments(candidate_mask[:, grid.firsts])
            end = start + length
            scores = sum(
                map(
                    self.scores,
                    (features, start_features[start], end_features[end - 1]),
                )
            )
            rows, kinds = np.nonzero(scores > min_score)
            columns = end[rows], start[rows], kinds, scores[rows, kinds]
            candidates += zip(*(column.tolist() for column in columns))
        return [
            Span(self.kinds[kind], int(tokens.starts[start]), int(tokens.ends[end - 1]))
            for start, end, kind in viterbi_decode(candidates, self.transitions)
        ]


def viterbi_decode(
    candidates: list[tuple], transitions: np.ndarray
) -> list[tuple[int, int, int]]:
    """Decode (end, start, kind, score) candidates into the best (start, end, kind) sequence."""
    best_paths = [_Path(0.0, end=-1)]
    paths_by_end = defaultdict(list)
    transition_scores = transitions.tolist()
    for end, start, kind, score in sorted(candidates):
        prev_path = best_paths[
            bisect_right(best_paths, start - 1, key=lambda path: path.end) - 1
        ]
        prefix_score = prev_path.score
        for adjacent in paths_by_end[start]:
            if (
                adjacent_score := adjacent.score
                + transition_scores[adjacent.kind][kind]
            ) > prefix_score:
                prev_path, prefix_score = adjacent, adjacent_score
        path = _Path(prefix_score + score, start, end, kind, prev_path)
        paths_by_end[end].append(path)
        if path.score > best_paths[-1].score:
            best_paths.append(path)
    entities, path = [], best_paths[-1]
    while path.before:
        entities.append((path.first, path.end, path.kind))
        path = path.before
    return entities[::-1]


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute segment marginals and expected transition counts with forward-backward.

    ``scores`` is indexed by start token, length minus one, line and kind; it is minus infinity
    where there is no candidate. The forward and backward sums stay within floating-point range for
    lines with only a few entities.
    """
    num_tokens, max_length, num_lines, num_kinds = scores.shape
    potentials = np.exp(scores)
    transition_potentials = np.exp(transitions)
    alpha_end, alpha_start = np.zeros(
        (2, num_tokens + max_length + 1, num_lines, num_kinds)
    )
    alpha_total = np.ones((num_lines, 1))
    for pos in range(num_tokens + 1):
        alpha_start[pos] = alpha_total + alpha_end[pos] @ transition_potentials
        alpha_total = alpha_total + alpha_end[pos].sum(axis=1, keepdims=True)
        if pos < num_tokens:
            alpha_end[pos + 1 : pos + 1 + max_length] += (
                alpha_start[pos] * potentials[pos]
            )

    beta_entity = np.ones_like(alpha_end)
    beta_outside = np.ones((num_lines, 1))
    marginals = np.empty_like(potentials)
    transition_counts = np.zeros_like(transition_potentials)
    for pos in reversed(range(num_tokens)):
        beta_segment = potentials[pos] * beta_entity[pos + 1 : pos + 1 + max_length]
        marginals[pos] = alpha_start[pos] * beta_segment / alpha_total
        beta_start = beta_segment.sum(axis=0)
        transition_counts += transition_potentials * (
            (alpha_end[pos] / alpha_total).T @ beta_start
        )
        beta_entity[pos] = beta_outside + beta_start @ transition_potentials.T
        beta_outside = beta_outside + beta_start.sum(axis=1, keepdims=True)
    return marginals, transition_counts


class _Example(NamedTuple):
    """A line's candidate segments and its ground-truth entities as (start, length, kind)."""

    segments: Segments
    entities: list[tuple[int, int, int]]


def _build_example(
    line: str, spans: Sequence[Span], kinds: Sequence[str]
) -> _Example | None:
    if not line.strip():
        return None
    tokens = Tokens(line)
    starts, lengths, segment_features = map(
        np.concatenate, zip(*(grid.segments() for grid in tokens.grids()))
    )
    features = np.hstack(
        [
            segment_features,
            tokens.openings()[starts],
            tokens.closings()[starts + lengths - 1],
        ]
    )
    segments = Segments(starts, lengths, features)
    entities = []
    for span in spans:
        start, end = np.searchsorted(tokens.starts, span[1:])
        if ((segments.first == start) & (segments.length == end - start)).any():
            entities.append((start, end - start, kinds.index(span.kind)))
        else:
            warnings.warn(
                f"{span} is not learned: it must be 1 to {MAX_SEGMENT_LENGTH} tokens of one line"
            )
    return _Example(segments, sorted(entities))


def _compute_gradients(
    model: SemiMarkovCrf, batch: Sequence[_Example]
) -> tuple[np.ndarray, ...]:
    """Compute the gradients of the negative log-likelihood for a batch.

    Return the active feature ids, their weight gradients and the transition gradients.
    """
    starts, lengths, features = map(np.concatenate, zip(*(ex.segments for ex in batch)))
    line_indices = np.repeat(
        np.arange(len(batch)), [len(ex.segments.first) for ex in batch]
    )
    scores = np.full(
        ((starts + lengths).max(), MAX_SEGMENT_LENGTH, len(batch), len(model.kinds)),
        -np.inf,
    )
    scores[starts, lengths - 1, line_indices] = model.scores(features)
    score_grads, transition_grads = compute_marginals(scores, model.transitions)
    for line_index, example in enumerate(batch):
        for start, length, kind in example.entities:
            score_grads[start, length - 1, line_index, kind] -= 1
        for (start, length, kind), (next_start, _, next_kind) in pairwise(
            example.entities
        ):
            transition_grads[kind, next_kind] -= start + length == next_start
    score_grads = score_grads[starts, lengths - 1, line_indices]
    is_active = np.abs(score_grads).max(axis=1) > 1e-6
    feature_ids, inverse = np.unique(features[is_active], return_inverse=True)
    weight_grads = [
        np.bincount(
            inverse.ravel(), np.repeat(column, features.shape[1]), len(feature_ids)
        )
        for column in score_grads[is_active].T
    ]
    return feature_ids, np.column_stack(weight_grads), transition_grads


def train(
    lines: Sequence[tuple[str, Sequence[Span]]], epochs: int = 3
) -> SemiMarkovCrf:
    """Maximise the conditional likelihood of short labelled lines with AdaGrad."""
    kinds = tuple(sorted({span.kind for _, spans in lines for span in spans}))
    weights = np.zeros((1 << FEATURE_BITS, len(kinds)), np.float32)
    model = SemiMarkovCrf(kinds, weights, np.zeros((len(kinds), len(kinds))))
    examples = [
        example
        for line, spans in lines
        if kinds and (example := _build_example(line, spans, kinds))
    ]
    weight_sq_sums = np.full_like(weights, 0.1)
    transition_sq_sums = np.ones_like(model.transitions)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for batch in batched(rng.permutation(len(examples)), _BATCH_LINES):
            feature_ids, weight_grads, transition_grads = _compute_gradients(
                model, [examples[i] for i in batch]
            )
            weight_sq_sums[feature_ids] += weight_grads**2
            weights[feature_ids] -= (
                _LEARNING_RATE * weight_grads / np.sqrt(weight_sq_sums[feature_ids])
            )
            transition_sq_sums += transition_grads**2
            model.transitions[:] -= (
                _LEARNING_RATE * transition_grads / np.sqrt(transition_sq_sums)
            )
    return model

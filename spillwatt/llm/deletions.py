"""Hashed deletion neighbourhoods for edit-distance search.

Two sequences are within ``k`` edits only if deleting at most ``k`` elements from each makes them
equal (Bocek et al., "Fast similarity search in large dictionaries", 2007).
"""

from collections.abc import Iterator, Sequence

import numpy as np

from spillwatt.llm.arrays import Ragged, SpanHasher, slice_by_weight, ragged_ranges

_VARIANTS_PER_BATCH = 1 << 18


def _probe_widths(lengths: np.ndarray, max_edits: int) -> np.ndarray:
    """Return maximum segment widths, truncated to three leading bits so similar lengths mostly agree."""
    widths = lengths // (max_edits + 1)
    dropped_bits = np.maximum(np.frexp(widths)[1] - 3, 0)
    return widths >> dropped_bits << dropped_bits


class DeletionNeighbourhoods:
    """Generates hashed deletion variants of sequences, and probes for prefiltering candidates."""

    def __init__(self, sequences: Ragged):
        self._starts = sequences.offsets[:-1]
        self._ends = sequences.offsets[1:]
        self._hasher = SpanHasher(sequences.values)

    def variants(
        self, max_edits: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield all variants with up to ``max_edits`` deletions, in (sequence, hash, gaps) batches.

        A gap encodes a deletion's position in the variant; deletions at the same position are
        numbered consecutively. The union of two equal variants' gaps has one entry per edit between
        their source sequences.
        """
        rows = np.arange(len(self._starts))
        return self._variants(rows, np.empty((len(rows), 0), np.int64), max_edits)

    def _variants(
        self, rows: np.ndarray, deleted: np.ndarray, max_edits: int
    ) -> Iterator[tuple]:
        starts = self._starts[rows]
        ends = self._ends[rows]
        num_deleted = deleted.shape[1]
        span_starts = [starts, *(deleted.T + 1)]
        span_ends = [*deleted.T, ends]
        spans = enumerate(zip(span_starts, span_ends))
        hashes = sum(
            self._hasher.of(start, end, start - starts - n) for n, (start, end) in spans
        )
        gaps = (deleted - starts[:, None] - np.arange(num_deleted)) * max_edits
        for n in range(1, num_deleted):
            gaps[:, n] = np.maximum(gaps[:, n], gaps[:, n - 1] + 1)
        yield rows, hashes, gaps
        if num_deleted < max_edits:
            candidate_counts = ends - span_starts[-1]
            for chunk in slice_by_weight(candidate_counts, _VARIANTS_PER_BATCH):
                next_positions = ragged_ranges(
                    span_starts[-1][chunk], candidate_counts[chunk]
                )
                parents = next_positions.owners + chunk.start
                next_deleted = np.column_stack(
                    [deleted[parents], next_positions.values]
                )
                yield from self._variants(rows[parents], next_deleted, max_edits)

    def probes(self, max_edits: int, min_length: int) -> Ragged:
        """Return segment hashes such that any two sequences within ``max_edits`` share at least one.

        Among ``max_edits`` leading segments and one trailing segment, at least one is unedited, and
        segment ``n`` is then shifted by at most ``n``. The shorter sequence determines the segment
        width. Sequences shorter than ``min_length``, which must exceed ``max_edits``, have no probes.
        """
        lengths = self._ends - self._starts
        base_widths = _probe_widths(lengths, max_edits)
        shorter_widths = _probe_widths(
            np.maximum(lengths - max_edits, min_length), max_edits
        )
        hashes, valid_masks = [], []
        for width, is_needed in (
            (base_widths, True),
            (shorter_widths, shorter_widths < base_widths),
        ):
            positions = [
                n * width + shift
                for n in range(max_edits)
                for shift in range(-n, n + 1)
            ]
            for position in [*positions, lengths - width]:
                is_valid = (
                    (lengths >= min_length) & is_needed & (position + width <= lengths)
                )
                start = self._starts + position * is_valid
                hashes.append(self._hasher.of(start, start + width * is_valid))
                valid_masks.append(is_valid)
        offsets = np.arange(len(lengths) + 1) * len(hashes)
        return Ragged(np.ravel(hashes, "F"), offsets).where(np.ravel(valid_masks, "F"))


def is_within_edit_distance(left: Sequence, right: Sequence, max_edits: int) -> bool:
    """Check whether the Levenshtein distance between two sequences is at most ``max_edits``."""
    if not max_edits or abs(len(left) - len(right)) > max_edits:
        return left == right
    first_mismatch = next(
        (n for n, (a, b) in enumerate(zip(left, right)) if a != b), None
    )
    return first_mismatch is None or any(
        is_within_edit_distance(
            left[first_mismatch + a :], right[first_mismatch + b :], max_edits - 1
        )
        for a, b in ((1, 1), (1, 0), (0, 1))
    )

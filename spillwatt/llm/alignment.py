"""Banded local alignment of two sequences (Chao et al., CABIOS 1992)."""

from typing import NamedTuple

import numpy as np

_MATCH, _MISMATCH, _GAP = 2, -1, 1


class Alignment(NamedTuple):
    """An alignment's ``score``, number of ``matched`` items, and text span ``[first, end)``."""

    score: int
    matched: int
    first: int
    end: int


def align(
    pattern: np.ndarray, text: np.ndarray, min_diag: int, max_diag: int
) -> Alignment:
    """Return the best Smith-Waterman alignment pairing ``pattern[i]`` only with ``text[i + d]``.

    ``d`` ranges from ``min_diag`` to ``max_diag``, so the cost is independent of the text length.
    The score matrix has one row per pattern item and one column per diagonal.
    """
    band_width = max_diag - min_diag + 1
    positions = np.arange(len(pattern))[:, None] + np.arange(min_diag, max_diag + 1)
    in_bounds = (positions >= 0) & (positions < len(text))
    is_match = in_bounds & (text.take(positions, mode="clip") == pattern[:, None])
    pair_scores = np.where(is_match, _MATCH, _MISMATCH)
    gap_penalties = _GAP * np.arange(band_width)
    matrix = np.zeros((len(pattern) + 1, band_width + 1), np.int64)
    for prev_row, row, row_scores in zip(matrix, matrix[1:], pair_scores):
        candidates = np.maximum(
            np.maximum(prev_row[:-1] + row_scores, prev_row[1:] - _GAP), 0
        )
        row[:-1] = np.maximum.accumulate(candidates + gap_penalties) - gap_penalties

    row, column = divmod(int(matrix.argmax()), band_width + 1)
    score, matches = int(matrix[row, column]), []
    while cell_score := matrix[row, column]:
        if cell_score == matrix[row - 1, column] + pair_scores[row - 1, column]:
            row -= 1
            matches += [row + min_diag + column] * bool(is_match[row, column])
        elif cell_score == matrix[row - 1, column + 1] - _GAP:
            row, column = row - 1, column + 1
        else:
            column -= 1
    return Alignment(
        score, len(matches), min(matches, default=0), max(matches, default=-1) + 1
    )

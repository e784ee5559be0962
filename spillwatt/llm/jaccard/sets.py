"""Build shingle sets and compute their pairwise intersection and union sizes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spillwatt.llm.arrays import (
    Ragged,
    find,
    lengths_to_offsets,
    ragged_ranges,
    find_run_starts,
    rolling_hashes,
)
from spillwatt.llm.words import hash_strings, word_hashes

_SHINGLES_PER_BATCH = 4_096


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's sorted, distinct ``width``-word shingle hashes, with A-Z lower-cased.

    A text with fewer than ``width`` words yields one shingle; a text without words yields none.
    """
    words = word_hashes(pc.ascii_lower(texts))
    offsets = lengths_to_offsets(
        np.where(words.lengths, np.maximum(words.lengths, width), 0)
    )
    padded = np.zeros(offsets[-1], np.uint64)
    padded[ragged_ranges(offsets[:-1], words.lengths).values] = words.values
    shingles = rolling_hashes(Ragged(padded, offsets), width)
    for row_index in range(len(texts)):
        shingles.row(row_index).sort()
    is_first = np.zeros(len(shingles.values) + 1, bool)
    is_first[find_run_starts(shingles.values)] = is_first[shingles.offsets] = True
    return shingles.where(is_first[:-1])


def marks(sets: Ragged) -> np.ndarray:
    """Return a 63-bit hash of each set. Collisions are rare but possible."""
    return (hash_strings(sets.rows()) >> np.uint64(1)).view(np.int64)


def _find_shared_values(left: Ragged, right: Ragged) -> np.ndarray:
    """Return the sorted values that can appear in the intersection of two different sets."""
    values = np.sort(left.values)
    if left is right:
        values = values[1:][values[1:] == values[:-1]]
    else:
        values = values[find(np.sort(right.values), values) >= 0]
    return values[find_run_starts(values)]


def _iter_incidence_blocks(sets: Ragged, shared_values: np.ndarray):
    """Yield the 0/1 incidence matrix of sets by shared values, a few thousand columns at a time."""
    columns = find(shared_values, sets.values)
    order = np.flatnonzero(columns >= 0)
    order = order[np.argsort(columns[order] // _SHINGLES_PER_BATCH, kind="stable")]
    rows, (block_ids, columns) = sets.owners[order], np.divmod(
        columns[order], _SHINGLES_PER_BATCH
    )
    bounds = [*find_run_starts(block_ids), len(block_ids)]
    for start, end in zip(bounds, bounds[1:]):
        matrix = np.zeros(
            (len(sets.lengths), min(len(shared_values), _SHINGLES_PER_BATCH)),
            np.float32,
        )
        matrix[rows[start:end], columns[start:end]] = 1
        yield matrix


def compute_overlap_sizes(left: Ragged, right: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return the exact intersection and union sizes for every pair of left and right sets."""
    shared_values = _find_shared_values(left, right)
    intersection = np.zeros((len(left.lengths), len(right.lengths)), np.int64)
    for left_block, right_block in zip(
        _iter_incidence_blocks(left, shared_values),
        _iter_incidence_blocks(right, shared_values),
    ):
        intersection += (left_block @ right_block.T).astype(np.int64)
    if left is right:
        np.fill_diagonal(intersection, left.lengths)
    return intersection, left.lengths[:, None] + right.lengths - intersection

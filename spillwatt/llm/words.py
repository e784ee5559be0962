"""Word splitting, hashing and per-word result caching."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from spillwatt.llm.arrays import Ragged, list_offsets, to_numpy


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and per-text offsets."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), list_offsets(word_lists)


def hash_strings(strings: Iterable[str | bytes]) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64)


def digest_sequences(sequences: Ragged) -> pa.Array:
    """Return a 128-bit hash of each sequence, assumed to identify it uniquely."""
    return pa.array(map(xxhash.xxh3_128_digest, sequences.rows()), pa.binary())


def hash_split_words(words: pa.Array, offsets: np.ndarray) -> Ragged:
    """Return the word hashes of texts that are already split into words."""
    encoded = words.dictionary_encode()
    hashes = hash_strings(to_numpy(encoded.dictionary.cast(pa.binary())))
    return Ragged(hashes[to_numpy(encoded.indices)], offsets)


def word_hashes(texts: pa.Array) -> Ragged:
    """Split each text into words and return their hashes."""
    return hash_split_words(*split_words(texts))


class WordCache:
    """Applies a per-word function to texts, computing it only on cache misses.

    ``compute`` maps an array of words to one list of numbers per word. The first ``capacity``
    distinct words, which typically include the frequent ones, are cached; later words are
    recomputed in every call where they appear.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.ListArray], capacity: int = 1 << 19
    ):
        self._compute = compute
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._results = compute(self._words)

    def __call__(self, texts: pa.Array) -> Ragged:
        """Return the concatenated per-word results for each text."""
        words, offsets = split_words(texts.cast(pa.string()))
        encoded = words.dictionary_encode()
        word_results = Ragged.of(self._lookup(encoded.dictionary).take(encoded.indices))
        return Ragged(word_results.values, word_results.offsets[offsets])

    def _lookup(self, distinct_words: pa.Array) -> pa.ListArray:
        # Probe with the cached words to avoid building a hash table of them on every call.
        matches = to_numpy(pc.index_in(self._words, distinct_words).fill_null(-1))
        indices = np.full(len(distinct_words), -1)
        indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = distinct_words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(misses))
        results = pa.concat_arrays([self._results, self._compute(misses)])
        self._words = pa.concat_arrays(
            [self._words, misses[: self._capacity - len(self._words)]]
        )
        self._results = results[: len(self._words)]
        return results.take(indices)

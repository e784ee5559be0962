"""Candidate segment generation and segment-level feature extraction.

Every sequence of at most ``MAX_SEGMENT_LENGTH`` consecutive tokens within a line is a candidate.
"""

import sys
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from spillwatt.llm import lexicon
from spillwatt.llm.arrays import HASH_MULTIPLIER, mix64, lengths_to_offsets, to_numpy
from spillwatt.llm.pii.patterns import extract_digits, luhn_sum

MAX_SEGMENT_LENGTH = 16
FEATURE_BITS = 18

_CONTEXT_TOKENS = 4
_STARTS_PER_BATCH = 2_048
# With more token classes than this, there are too many subsets to enumerate.
_LISTED_CLASSES = 6
_WILDCARD = -1
_LENGTHS = np.arange(1, MAX_SEGMENT_LENGTH + 1)[:, None]
_HASH_POWERS = HASH_MULTIPLIER ** (_LENGTHS - 1).astype(np.uint64)

_GAZETTEERS = {
    "given": lexicon.GIVEN_NAMES,
    "title": lexicon.TITLES,
    "street": lexicon.STREET_WORDS,
    "month": lexicon.MONTHS,
}
_TOKEN_CLASSES = (
    "digits",
    "mixed",
    "lower",
    "upper",
    "capital",
    *_GAZETTEERS,
    *"@.,-/:([",
    "other",
)
_LOWER, _UPPER, _CAPITAL = map(_TOKEN_CLASSES.index, ("lower", "upper", "capital"))
_WORD_TO_CLASS = {
    word: _TOKEN_CLASSES.index(name)
    for name, words in reversed(_GAZETTEERS.items())
    for word in words
}


class Segments(NamedTuple):
    """Candidate segments, each with a ``first`` token, a ``length`` and a row of feature ids."""

    first: np.ndarray
    length: np.ndarray
    features: np.ndarray


class SegmentGrid(NamedTuple):
    """A grid of segments with one row per length and one column per start token in ``firsts``.

    ``within`` flags the candidates, which are the segments that fit within a line. ``features``
    holds the feature ids of each template, in an array that broadcasts to the grid.
    """

    firsts: np.ndarray
    within: np.ndarray
    features: list[np.ndarray]

    def segments(self, mask: np.ndarray | bool = True) -> Segments:
        """Return the candidates selected by ``mask``, ordered by start token and then length."""
        columns, rows = np.divmod(
            np.flatnonzero((self.within & mask).T), MAX_SEGMENT_LENGTH
        )
        feature_grids = (
            np.broadcast_to(ids, self.within.shape) for ids in self.features
        )
        features = np.array([ids[rows, columns] for ids in feature_grids], np.int32)
        return Segments(self.firsts[columns], rows + 1, features.T)


def iter_batch_slices(count: int) -> Iterator[slice]:
    """Yield slices that split ``count`` start tokens into batches, keeping each grid small."""
    for offset in range(0, count, _STARTS_PER_BATCH):
        yield slice(offset, min(offset + _STARTS_PER_BATCH, count))


def last_token_values(values: np.ndarray) -> np.ndarray:
    """Return each segment's last token value by length and start token, or 0 past the text."""
    return sliding_window_view(
        np.append(values, np.zeros(MAX_SEGMENT_LENGTH, values.dtype)),
        MAX_SEGMENT_LENGTH,
    ).T


def _accumulate_over_segments(operation: np.ufunc, values: np.ndarray) -> np.ndarray:
    """Aggregate ``last_token_values`` over whole segments; ``ufunc.accumulate`` is much slower."""
    totals = np.empty(values.shape, values.dtype)
    totals[0] = values[0]
    for row in range(1, MAX_SEGMENT_LENGTH):
        operation(totals[row - 1], values[row], out=totals[row])
    return totals


@cache
def _build_char_masks() -> tuple[np.ndarray, np.ndarray]:
    """Build code point lookup tables for alphanumeric characters and for all token characters."""
    chars = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    return np.strings.isalnum(chars), ~np.strings.isspace(chars) | (chars == "\n")


def _tokenize(text: str) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Return the token start and end offsets, the token ids and the vocabulary they index.

    A token is a run of alphanumeric characters, a newline, or any other non-whitespace character.
    """
    code_points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    is_alnum, in_token = (table.take(code_points) for table in _build_char_masks())
    is_boundary = np.ones(len(code_points) + 1, bool)
    is_boundary[1:-1] = ~(is_alnum[1:] & is_alnum[:-1])
    spans = np.stack(
        [
            np.flatnonzero(in_token & is_boundary[:-1]),
            np.flatnonzero(in_token & is_boundary[1:]) + 1,
        ]
    )
    buffers = map(
        pa.py_buffer,
        (
            lengths_to_offsets(spans[1] - spans[0]) * code_points.itemsize,
            code_points[in_token],
        ),
    )
    tokens = pa.Array.from_buffers(pa.large_binary(), spans.shape[1], [None, *buffers])
    encoded = tokens.dictionary_encode()
    token_ids = to_numpy(encoded.indices)
    positions = np.empty(len(encoded.dictionary), np.int64)
    positions[token_ids] = np.arange(len(token_ids))
    return (
        spans,
        token_ids,
        [text[start:end] for start, end in zip(*spans[:, positions].tolist())],
    )


def _shape(token_class: str, size: int | str = "", exceeds_byte: bool = False) -> int:
    return xxhash.xxh3_64_intdigest(f"{token_class} {size} {exceeds_byte}") >> 1


@lru_cache(maxsize=1 << 16)
def _encode_non_alpha_token(token: str) -> tuple[int, ...]:
    """Return the ``_encode_tokens`` attributes of a token that is not purely alphabetic."""
    if token == "\n":
        return (0,) * 6
    word_hash = xxhash.xxh3_64_intdigest(token.lower()) >> 1
    if not token.isalnum():
        token_class = token if token in _TOKEN_CLASSES else "other"
        return (
            word_hash,
            xxhash.xxh3_64_intdigest(token) >> 1,
            _TOKEN_CLASSES.index(token_class),
            0,
            0,
            0,
        )
    token_class = "digits" if token.isdigit() else "mixed"
    digits = extract_digits(token)
    exceeds_byte = token_class == "digits" and len(token) == 3 and token > "255"
    shape = _shape(token_class, min(len(token), 5 + len(token) // 8, 8), exceeds_byte)
    return (
        word_hash,
        shape,
        _TOKEN_CLASSES.index(token_class),
        len(digits),
        luhn_sum(digits),
        luhn_sum(digits + "0"),
    )


def _encode_tokens(tokens: list[str]) -> np.ndarray:
    """Encode tokens as rows of word hash, shape, class, digit count and a Luhn sum per parity."""
    table = np.zeros((6, len(tokens)), np.int64)
    words = list(map(str.lower, tokens))
    is_alpha, is_title, is_upper = (
        np.fromiter(map(predicate, tokens), bool)
        for predicate in (str.isalpha, str.istitle, str.isupper)
    )
    gazetteer_classes = np.fromiter(
        map(_WORD_TO_CLASS.get, words, repeat(_CAPITAL)), np.int64
    )
    table[0] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64
    ) >> np.uint64(1)
    table[2] = np.where(is_title, gazetteer_classes, np.where(is_upper, _UPPER, _LOWER))
    table[1] = np.take(
        [_shape(token_class) for token_class in _TOKEN_CLASSES], table[2]
    )
    non_alpha = np.flatnonzero(~is_alpha)
    table.T[non_alpha] = np.reshape(
        [_encode_non_alpha_token(tokens[i]) for i in non_alpha], (-1, 6)
    )
    return table


def _hash_features(
    namespace: str, templates: list[tuple[np.ndarray, ...]], start: int = 0
) -> list[np.ndarray]:
    """Hash each template's parts into an array of feature ids shaped like its first part."""
    feature_ids = []
    for template_id, (first_part, *other_parts) in enumerate(templates, start):
        hashes = first_part.view(np.uint64) ^ np.uint64(
            xxhash.xxh3_64_intdigest(namespace, template_id)
        )
        hashes *= HASH_MULTIPLIER
        for part in other_parts:
            hashes ^= part.view(np.uint64)
            hashes *= HASH_MULTIPLIER
        hashes >>= np.uint64(64 - FEATURE_BITS)
        feature_ids.append(hashes.view(np.int64))
    return feature_ids


def _content_features(
    class_masks: np.ndarray,
    space_counts: np.ndarray,
    first_class: np.ndarray,
    last_class: np.ndarray,
    digit_counts: np.ndarray,
    luhn_status: np.ndarray,
) -> list[np.ndarray]:
    """Hash the content templates, numbered after the four in ``Tokens.sequence_features``."""
    templates = [
        (class_masks, np.minimum(space_counts, 4)),
        (class_masks, first_class, last_class),
        (np.minimum(digit_counts, 24),),
        (luhn_status,),
    ]
    return _hash_features("segment", templates, start=4)


def possible_content_features(lookahead_key: int) -> list[np.ndarray | slice]:
    """Return, per template, all content features possible for a start token's lookahead key."""
    if lookahead_key == _WILDCARD:
        return [slice(None)] * 4
    lookahead_mask, first_class = divmod(lookahead_key, 2 * len(_TOKEN_CLASSES))
    classes = [
        class_id
        for class_id in range(len(_TOKEN_CLASSES))
        if lookahead_mask >> class_id & 1
    ]
    subsets = [1 << first_class // 2]
    for class_id in set(classes) - {first_class // 2}:
        subsets += [subset | 1 << class_id for subset in subsets]
    last_classes = [
        2 * class_id + has_space for class_id in classes for has_space in (0, 1)
    ]
    class_masks, last_class = np.meshgrid(
        subsets, np.resize(last_classes, max(len(last_classes), MAX_SEGMENT_LENGTH))
    )
    space_counts = np.arange(len(last_class))[:, None]
    has_digits = any(
        _TOKEN_CLASSES[class_id] in ("digits", "mixed") for class_id in classes
    )
    digit_counts, luhn_status = (
        np.arange(size if has_digits else 1) for size in (25, 3)
    )
    return _content_features(
        class_masks,
        space_counts,
        np.array([first_class]),
        last_class,
        digit_counts,
        luhn_status,
    )


def _find_cue_words(words: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Return the latest ordinary word in each token's context window, as a cue for what follows."""
    positions = np.arange(len(words))
    is_word = np.isin(
        classes, [_TOKEN_CLASSES.index(name) for name in ("lower", "upper", "capital")]
    )
    last_word_pos = np.maximum.accumulate(
        np.where(is_word, positions, -_CONTEXT_TOKENS)
    )
    return np.where(
        positions - last_word_pos < _CONTEXT_TOKENS, words[last_word_pos], 0
    )


class Tokens:
    """A tokenized text, with token offsets in ``starts`` and ``ends``.

    A segment has the start features (``openings``) of its first token, the end features
    (``closings``) of its last, and segment-level features. Only the segment-level features need to
    be scored separately for every segment.
    """

    def __init__(self, text: str):
        spans, token_ids, vocabulary = _tokenize(text + "\n")
        table = _encode_tokens(vocabulary)
        # All-zero tokens pad the end of each line and, via negative indices, the start of the text.
        positions = np.repeat(
            np.arange(len(token_ids)),
            np.where(table[0] == 0, _CONTEXT_TOKENS, 1)[token_ids],
        )
        self.starts, self.ends = spans.take(positions, axis=1)
        self._words, shapes, classes, digit_counts, luhn_sums, shifted_sums = (
            table.take(token_ids[positions], axis=1)
        )
        is_newline = self._words == 0
        has_space = np.ones(len(shapes), np.int64)
        has_space[1:] = (
            (self.starts[1:] > self.ends[:-1]) | is_newline[1:] | is_newline[:-1]
        )
        self._shapes = mix64((shapes + has_space).view(np.uint64))
        self._classes = 2 * classes + has_space
        self._cues = np.roll(_find_cue_words(self._words, classes), 1)

        self._in_line = last_token_values(~is_newline)
        self._spaced = last_token_values(has_space)
        self._last_classes = last_token_values(self._classes)
        self._class_bits = last_token_values(~is_newline << classes)
        self._fine = last_token_values(self._shapes)
        self._coarse = last_token_values(
            mix64(self._classes.view(np.uint64) + HASH_MULTIPLIER)
        )

        # Prefix sums give any span's totals in one subtraction. Which digits the Luhn checksum
        # doubles depends on where the span ends, so keep one prefix sum per parity.
        self._digits = lengths_to_offsets(digit_counts)
        self._digits_after = last_token_values(self._digits[1:])
        self._checksums = np.stack(
            [
                lengths_to_offsets(
                    np.where(self._digits[1:] % 2 == parity, luhn_sums, shifted_sums)
                )
                for parity in (0, 1)
            ]
        )

    def __len__(self) -> int:
        return len(self.starts) - _CONTEXT_TOKENS

    def openings(self) -> np.ndarray:
        """Return the features shared by all segments that start at each token."""
        words = self._words
        shapes = self._shapes
        classes = self._classes
        first = np.arange(len(self))
        templates = [
            (0 * first,),
            (self._cues[first], classes[first]),
            (words[first - 1],),
            (words[first - 2], words[first - 1]),
            (words[first - 2], classes[first]),
            (words[first],),
            (shapes[first - 1], shapes[first]),
            (classes[first - 2], classes[first - 1], classes[first]),
        ]
        return np.array(_hash_features("opening", templates), np.int32).T

    def closings(self) -> np.ndarray:
        """Return the features shared by all segments that end at each token."""
        words = self._words
        shapes = self._shapes
        classes = self._classes
        last = np.arange(len(self))
        templates = [
            (words[last],),
            (words[last + 1], classes[last + 1]),
            (shapes[last], shapes[last + 1]),
            (classes[last], classes[last + 1], classes[last + 2]),
        ]
        return np.array(_hash_features("closing", templates), np.int32).T

    def outlooks(self) -> np.ndarray:
        """Return a lookahead key per token, encoding its class and those its segments can reach."""
        lookahead_masks = np.bitwise_or.reduce(self._class_bits[:, : len(self)])
        keys = lookahead_masks * 2 * len(_TOKEN_CLASSES) + self._classes[: len(self)]
        return np.where(
            np.bitwise_count(lookahead_masks) > _LISTED_CLASSES, _WILDCARD, keys
        )

    def grids(self, starts: np.ndarray | None = None) -> Iterator[SegmentGrid]:
        """Yield batches of candidates and their features for ``starts`` (default: all tokens)."""
        starts = np.arange(len(self)) if starts is None else starts
        for batch in iter_batch_slices(len(starts)):
            within_line = _accumulate_over_segments(
                np.logical_and, self._in_line[:, starts[batch]]
            )
            yield SegmentGrid(starts[batch], within_line, self._features(starts[batch]))

    def _checked(self, starts: np.ndarray, digit_counts: np.ndarray) -> np.ndarray:
        """Return each segment's Luhn status: 2 valid, 1 invalid, 0 too few digits for a card."""
        card_candidates = np.flatnonzero(digit_counts >= 13)
        luhn_status = np.zeros(
            digit_counts.shape if len(card_candidates) else 1, np.int64
        )
        rows, columns = np.divmod(card_candidates, digit_counts.shape[1])
        start = starts[columns]
        end = start + rows + 1
        parity = self._digits[end] % 2
        checksums = self._checksums[parity, end] - self._checksums[parity, start]
        luhn_status.put(card_candidates, 1 + (checksums % 10 == 0))
        return luhn_status

    def sequence_features(self, starts: np.ndarray | slice) -> list[np.ndarray]:
        """Return features for each segment's length and sequence of token shapes and classes."""
        shape_hash, class_hash = (
            _accumulate_over_segments(
                np.add, np.multiply(hashes[:, starts], _HASH_POWERS, order="C")
            )
            for hashes in (self._fine, self._coarse)
        )
        templates = [
            (_LENGTHS,),
            (shape_hash,),
            (class_hash,),
            (class_hash, self._cues[starts]),
        ]
        return _hash_features("segment", templates)

    def content_features(self, starts: np.ndarray) -> list[np.ndarray]:
        """Return features for the token classes, spaces and digits in each segment."""
        digit_counts = self._digits_after[:, starts] - self._digits[starts]
        space_counts = (
            _accumulate_over_segments(np.add, self._spaced[:, starts])
            - self._spaced[0, starts]
        )
        class_masks = _accumulate_over_segments(
            np.bitwise_or, self._class_bits[:, starts]
        )
        boundary_classes = self._classes[starts], self._last_classes[:, starts]
        return _content_features(
            class_masks,
            space_counts,
            *boundary_classes,
            digit_counts,
            self._checked(starts, digit_counts),
        )

    def _features(self, starts: np.ndarray) -> list[np.ndarray]:
        return self.sequence_features(starts) + self.content_features(starts)

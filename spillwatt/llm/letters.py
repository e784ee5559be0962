"""Utilities for converting text to Unicode code points and tokenizing it into words."""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spillwatt.llm.arrays import Ragged, lengths_to_offsets, to_numpy
from spillwatt.llm.words import split_words

_SPACE = ord(" ")
# In UTF-8, bytes >= 0x80 belong to multi-byte characters, and bytes >= 0xC0 are leading bytes.
_NOT_ASCII, _LEADING = 0x80, 0xC0


def _to_utf8_bytes(texts: pa.Array) -> Ragged:
    """Return the UTF-8 bytes of each text, treating nulls as empty strings."""
    texts = texts.cast(pa.string()).fill_null("")
    offsets = lengths_to_offsets(to_numpy(pc.binary_length(texts)))
    if not offsets[-1]:
        return Ragged(np.empty(0, np.uint8), offsets)
    _, offsets_buffer, data_buffer = texts.buffers()
    start = np.frombuffer(offsets_buffer, np.int32)[texts.offset]
    return Ragged(np.frombuffer(data_buffer, np.uint8, offsets[-1], start), offsets)


def _to_string_array(utf8: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(utf8)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)


def _decode_utf8(utf8: np.ndarray) -> np.ndarray:
    return np.frombuffer(utf8.tobytes().decode().encode("utf-32-le"), np.uint32)


def code_points(texts: pa.Array) -> Ragged:
    """Return the Unicode code points of each text."""
    lengths = to_numpy(pc.utf8_length(texts).fill_null(0))
    return Ragged(
        _decode_utf8(_to_utf8_bytes(texts).values), lengths_to_offsets(lengths)
    )


@cache
def _word_char_mask(digits: bool) -> np.ndarray:
    """Return a mask of the alphabetic code points, or alphanumeric ones if ``digits`` is true."""
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    return np.strings.isalnum(characters) if digits else np.strings.isalpha(characters)


def extract_words(texts: pa.Array, digits: bool = False) -> tuple[pa.Array, np.ndarray]:
    """Return lowercase alphabetic tokens (alphanumeric if ``digits``) and per-text offsets."""
    utf8 = _to_utf8_bytes(texts)
    is_word_char = _word_char_mask(digits)
    table = bytes(
        n if n >= _NOT_ASCII or is_word_char[n] else _SPACE for n in range(256)
    )
    cleaned = np.frombuffer(bytearray(utf8.values).translate(table), np.uint8)
    multibyte_idx = np.flatnonzero(cleaned >= _NOT_ASCII)
    char_idx = np.cumsum(cleaned[multibyte_idx] >= _LEADING) - 1
    cleaned[
        multibyte_idx[~is_word_char[_decode_utf8(cleaned[multibyte_idx])][char_idx]]
    ] = _SPACE
    return split_words(pc.utf8_lower(_to_string_array(cleaned, utf8.offsets)))


def separate_punctuation(texts: pa.Array, punctuation: str) -> pa.Array:
    """Insert a space before each ASCII ``punctuation`` character that follows an ASCII letter."""
    utf8 = _to_utf8_bytes(texts)
    table = bytes(chr(byte) in punctuation for byte in range(256))
    positions = (
        np.flatnonzero(np.frombuffer(utf8.values[1:].tobytes().translate(table), bool))
        + 1
    )
    prev_bytes = utf8.values[positions - 1]
    positions = positions[
        (prev_bytes < _NOT_ASCII) & _word_char_mask(False)[prev_bytes]
    ]
    new_offsets = utf8.offsets + np.searchsorted(positions, utf8.offsets)
    return _to_string_array(np.insert(utf8.values, positions, _SPACE), new_offsets)

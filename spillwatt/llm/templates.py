"""Text templates: token sequences with numbers, names and units replaced by typed slots."""

import re
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spillwatt.llm import lexicon
from spillwatt.llm.arrays import Ragged, list_offsets, to_numpy
from spillwatt.llm.words import hash_strings, split_words

_NUMBER_PATTERN = r"\d+(?:[.,/:]\d+)*"
_UNIT_SYMBOLS = "$€£¥%°"
_TOKEN_PATTERN = re.compile(
    rf"{_NUMBER_PATTERN}|[^\W\d_]+|(?<![{_UNIT_SYMBOLS}])[{_UNIT_SYMBOLS}](?![{_UNIT_SYMBOLS}])"
)
_PUNCTUATION = "!\"#&'()*+,-./:;<=>?@[\\]^_`{|}~"

LITERAL = 0
SLOT_TYPES = ("literal", "name", "number", *lexicon.UNITS)


class Template(NamedTuple):
    """Tokenized texts, with each token's lowercase spelling hash and its index in SLOT_TYPES."""

    spellings: np.ndarray
    types: np.ndarray
    offsets: np.ndarray

    @property
    def verbatim(self) -> Ragged:
        """The token hashes of each text as written, ignoring case and punctuation."""
        return Ragged(self.spellings, self.offsets)

    @property
    def canonical(self) -> Ragged:
        """The token hashes of each text, with typed placeholders for numbers, names and units."""
        placeholders = hash_strings(f"<{name}>" for name in SLOT_TYPES)[self.types]
        return Ragged(
            np.where(self.types == LITERAL, self.spellings, placeholders), self.offsets
        )


@cache
def _build_word_lookup() -> pa.RecordBatch:
    """Build a lookup table from known words to their fixed ``type`` and canonical ``spelling``."""
    rows = [(word, LITERAL, word) for word in lexicon.SENTENCE_OPENERS]
    rows += [(word, SLOT_TYPES.index("number"), word) for word in lexicon.NUMBER_WORDS]
    for dimension, units in lexicon.UNITS.items():
        for spellings in (unit.split("/") for unit in units.split()):
            plurals = [f"{spelling}s" for spelling in spellings if len(spelling) > 1]
            slot_type = SLOT_TYPES.index(dimension)
            rows += [
                (spelling, slot_type, spellings[0]) for spelling in spellings + plurals
            ]
    return pa.record_batch(
        [list(column) for column in zip(*rows)], ["word", "type", "spelling"]
    )


def _tokenize_words(words: pa.Array) -> pa.ListArray:
    """Tokenize each word. Most are alphabetic once punctuation is trimmed and skip the regex."""
    trimmed = pc.ascii_trim(words, _PUNCTUATION)
    is_alpha = to_numpy(pc.utf8_is_alpha(trimmed))
    single_tokens = pa.ListArray.from_arrays(
        np.arange(len(trimmed) + 1, dtype=np.int32), trimmed
    )
    regex_tokens = pa.array(
        map(_TOKEN_PATTERN.findall, to_numpy(trimmed.filter(~is_alpha))),
        single_tokens.type,
    )
    indices = np.where(
        is_alpha, np.arange(len(trimmed)), len(trimmed) + np.cumsum(~is_alpha) - 1
    )
    return pa.concat_arrays([single_tokens, regex_tokens]).take(indices)


def _classify_tokens(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lowercase = pc.utf8_lower(tokens)
    lookup = _build_word_lookup()
    matches = lookup.take(pc.index_in(lowercase, lookup["word"]))
    types = np.select(
        [
            to_numpy(matches["type"].is_valid()),
            to_numpy(pc.utf8_is_decimal(pc.utf8_slice_codeunits(tokens, 0, 1))),
            to_numpy(pc.utf8_is_title(tokens)),
        ],
        [
            to_numpy(matches["type"].fill_null(LITERAL)),
            *map(SLOT_TYPES.index, ("number", "name")),
        ],
        LITERAL,
    )
    spellings = pc.coalesce(matches["spelling"], lowercase).cast(pa.binary())
    return hash_strings(to_numpy(spellings)), types.astype(np.uint8)


def canonicalise(texts: pa.Array) -> Template:
    """Split texts into runs of letters, numbers and single unit symbols, and classify each token.

    Numbers are digits or English number words, units are classified by what they measure, and a
    name is any other capitalised word that is not a common sentence opener.
    """
    words, offsets = split_words(texts.cast(pa.string()))
    encoded = words.dictionary_encode()
    tokens = _tokenize_words(encoded.dictionary)
    spellings, types = _classify_tokens(tokens.flatten())
    indices_by_word = Ragged(
        np.arange(len(types), dtype=np.int32), list_offsets(tokens)
    ).to_arrow()
    indices = Ragged.of(indices_by_word.take(encoded.indices))
    return Template(
        spellings[indices.values], types[indices.values], indices.offsets[offsets]
    )

"""Encode texts as token ids using a ``tokenizers`` vocabulary file."""

import json
import os
from collections.abc import Callable
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from spillwatt.llm.arrays import Ragged, to_numpy
from spillwatt.llm.letters import separate_punctuation
from spillwatt.llm.words import WordCache

# The split pattern of word-level BPE vocabularies. Matches never contain whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
# Normalisers whose effects never cross a whitespace boundary.
_LOCAL_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
# After a letter, _WORD_PATTERN always starts a new match at any of these characters.
_PUNCTUATION = ".,;:!?)*#$%&"
_SEPARATOR = " \x01 "
_WORDS_PER_BATCH = 512


def _steps(component: dict | None, key: str) -> list[dict]:
    return component.get(key, [component]) if component else []


def _supports_per_word_encoding(definition: dict) -> bool:
    """Check whether encoding words and punctuation separately matches encoding the full text."""
    splits_on_words = _steps(definition["pre_tokenizer"], "pretokenizers")[:1] == [
        _WORD_SPLIT
    ]
    normalisers = _steps(definition["normalizer"], "normalizers")
    added_tokens = [token["content"] for token in definition["added_tokens"]]
    return (
        splits_on_words
        and all(step in _LOCAL_NORMALISERS for step in normalisers)
        and all(
            token.split() == [token] and not set(token) & set(_PUNCTUATION)
            for token in added_tokens
        )
    )


def _encode(tokenizer: Tokenizer, strings: list[str]) -> pa.ListArray:
    encodings = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
    return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Encode each batch of words as one delimited string, which is faster than one at a time."""
    separator_ids = _encode(tokenizer, [_SEPARATOR]).flatten().to_pylist()
    chunks = [_encode(tokenizer, [])]
    for start in range(0, len(words), _WORDS_PER_BATCH):
        batch = to_numpy(words[start : start + _WORDS_PER_BATCH]).tolist()
        ids = to_numpy(_encode(tokenizer, [_SEPARATOR.join([*batch, ""])]).flatten())
        is_separator = np.isin(ids, separator_ids)
        if len(separator_ids) == 1 and is_separator.sum() == len(batch):
            offsets = np.append(0, np.flatnonzero(is_separator) + 1)
            chunks.append(Ragged(ids, offsets).where(~is_separator).to_arrow())
        else:
            chunks.append(_encode(tokenizer, batch))
    return pa.concat_arrays(chunks)


class Encoder:
    """Encodes texts as token ids, without special tokens, padding or truncation.

    If the tokenizer ``definition`` shows that whitespace only separates words, ids are cached per
    word, which is several times faster. A broadcast encoder keeps its cache across tasks and
    releases it when the worker moves on to another job.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._by_word = _supports_per_word_encoding(json.loads(definition))

    def __call__(self, texts: pa.Array) -> Ragged:
        return self._function(texts)

    @cached_property
    def _function(self) -> Callable[[pa.Array], Ragged]:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        if self._by_word:
            # Splitting off punctuation greatly reduces cache misses.
            cache = WordCache(partial(_encode_words, tokenizer))
            return lambda texts: cache(separate_punctuation(texts, _PUNCTUATION))
        return lambda texts: Ragged.of(
            _encode(tokenizer, texts.fill_null("").to_pylist())
        )

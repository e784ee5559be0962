"""Detect licence texts and notices in documents.

The templates' word trigrams are winnowed (Schleimer et al., SIGMOD 2003) into an inverted index.
Each document trigram is looked up in the index, and hits on nearby diagonals identify a candidate
template and position. A banded alignment then determines the template's coverage and matched span.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillwatt.llm.alignment import Alignment, align
from spillwatt.llm.arrays import Ragged, rolling_hashes
from spillwatt.llm.letters import extract_words
from spillwatt.llm.license_bodies import DECISIVE_TITLES
from spillwatt.llm.license_texts import LICENSE_TEXTS
from spillwatt.llm.tasks import make_text_udf
from spillwatt.llm.words import hash_split_words

# Caps the size of the broadcast index. This is several times the size of all SPDX licences combined.
MAX_TEMPLATE_WORDS = 2_000_000
_NGRAM_SIZE = 3
_WINNOW_WINDOW = 4
_PREFILTER_BITS = 22
# Minimum fraction of a template's fingerprints that must hit a position before it is aligned.
_MIN_HIT_RATIO = 0.15
# Notices up to this length must match in full: a single name or version can identify the licence.
_NOTICE_WORDS = 16
_WORD_PATTERN = re.compile(r"[^\W_]+")
_FINDING_FIELDS = {
    "license": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "matched_words": pa.int64(),
    "coverage": pa.float64(),
}


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct positions of the minimum hash per sliding window, rightmost on ties."""
    views = sliding_window_view(hashes, min(window, len(hashes)))[:, ::-1]
    return np.unique(np.arange(len(views)) + views.shape[1] - 1 - views.argmin(axis=1))


def _words(texts: pa.Array) -> Ragged:
    return hash_split_words(*extract_words(texts, digits=True))


def _prefilter_indices(ngrams: np.ndarray) -> np.ndarray:
    return (ngrams >> np.uint64(64 - _PREFILTER_BITS)).view(np.int64)


class _Template(NamedTuple):
    license: str
    words: np.ndarray
    fingerprints: int
    title: bytes


class TemplateIndex:
    """Inverted index from licence template fingerprints to (template, position) postings."""

    def __init__(
        self, texts: Mapping[str, Sequence[str]], band: int, min_coverage: float
    ):
        named_texts = [
            (name, text) for name, variants in texts.items() for text in variants
        ]
        words = _words(pa.array([text for _, text in named_texts], pa.string()))
        if (
            len(words.values) > MAX_TEMPLATE_WORDS
            or (words.lengths < _NGRAM_SIZE).any()
        ):
            limits = f"at least {_NGRAM_SIZE} words each and at most {MAX_TEMPLATE_WORDS} in all"
            raise ValueError(f"templates must have {limits}")
        self._band = band
        self._least_coverage = min_coverage
        self._templates = []
        self._postings = defaultdict(list)
        ngrams = rolling_hashes(words, _NGRAM_SIZE)
        titles = [title.tobytes() for title in _words(pa.array(DECISIVE_TITLES)).rows()]
        for template_id, (name, _) in enumerate(named_texts):
            positions = winnow(ngrams.row(template_id), _WINNOW_WINDOW)
            title = next(
                filter(words.row(template_id).tobytes().startswith, titles), b""
            )
            self._templates.append(
                _Template(name, words.row(template_id), len(positions), title)
            )
            for pos, ngram in zip(
                positions.tolist(), ngrams.row(template_id)[positions].tolist()
            ):
                self._postings[ngram].append((template_id, pos))
        # This prefilter avoids the postings lookup for nearly all trigrams.
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[_prefilter_indices(np.fromiter(self._postings, np.uint64))] = True

    def scan(self, texts: pa.Array) -> pa.ListArray:
        """Return the licence findings for each text."""
        words, findings = _words(texts), [[]] * len(texts)
        ngrams = rolling_hashes(words, _NGRAM_SIZE)
        candidate_mask = Ragged(
            self._sieve[_prefilter_indices(ngrams.values)], ngrams.offsets
        )
        for row in np.flatnonzero(candidate_mask.sums()).tolist():
            positions, diagonals = np.flatnonzero(candidate_mask.row(row)), defaultdict(
                list
            )
            for pos, ngram in zip(
                positions.tolist(), ngrams.row(row)[positions].tolist()
            ):
                for template_id, template_pos in self._postings.get(ngram, ()):
                    diagonals[template_id].append(pos - template_pos)
            matches = [
                (self._templates[template_id], alignment)
                for template_id, hits in diagonals.items()
                for alignment in self._alignments(
                    self._templates[template_id], words.row(row), hits
                )
            ]
            findings[row] = (
                _resolve_findings(texts[row].as_py(), matches) if matches else []
            )
        return pa.array(findings, pa.list_(pa.struct(_FINDING_FIELDS)))

    def _alignments(
        self, template: _Template, words: np.ndarray, hits: list[int]
    ) -> Iterator[Alignment]:
        """Align the template around each cluster of diagonals that has enough hits."""
        num_words = len(template.words)
        band = min(self._band, num_words // 2)
        hits = np.sort(hits)
        start = 0
        min_matched = (
            num_words
            if num_words <= _NOTICE_WORDS
            else num_words * self._least_coverage
        )
        while start < len(hits):
            end = int(np.searchsorted(hits, hits[start] + band, "right"))
            if end - start >= _MIN_HIT_RATIO * template.fingerprints:
                alignment = align(
                    template.words, words, hits[start] - band, hits[end - 1] + band
                )
                title_ok = (
                    not template.title
                    or template.title in words[: alignment.end].tobytes()
                )
                if alignment.matched >= min_matched and title_ok:
                    yield alignment
            start = end


def _resolve_findings(
    text: str, matches: list[tuple[_Template, Alignment]]
) -> list[tuple]:
    """Resolve overlapping alignments by score, then coverage, and return findings with spans."""
    spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
    covered, findings = np.zeros(len(spans), bool), []
    matches.sort(
        key=lambda pair: (-pair[1].score, len(pair[0].words), pair[0].license, pair[1])
    )
    for template, (_, matched, start, end) in matches:
        if not covered[start:end].any():
            covered[start:end] = True
            bounds = spans[start][0], spans[end - 1][1]
            findings.append(
                (template.license, *bounds, matched, matched / len(template.words))
            )
    return sorted(findings, key=lambda finding: finding[1])


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = LICENSE_TEXTS,
    min_coverage: float = 0.5,
    band: int = 24,
) -> DataFrame:
    """Return the ``doc_id``, distinct ``licenses`` and ``findings`` for each row.

    A finding holds the ``license``, its ``start`` and exclusive ``end`` in code points, the number
    of ``matched_words``, and ``coverage``, the fraction of the template matched. Coverage must be
    at least ``min_coverage``, and one-line notices must match in full. Matching allows substituted
    words and up to ``band`` consecutive insertions or deletions, and ignores case, punctuation and
    line breaks. Overlaps are resolved by alignment score, then coverage, then licence name. A
    template that starts with one of the ``DECISIVE_TITLES`` only matches after that title appears.

    Null and empty texts have no findings. Duplicate rows are preserved, and other columns are
    ignored.
    """
    index = docs.sparkSession.sparkContext.broadcast(
        TemplateIndex(templates, band, min_coverage)
    )
    scan_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: index.value.scan(texts),
        "array<struct<license: string, start: bigint, end: bigint, matched_words: bigint,"
        " coverage: double>>",
    )
    names = F.array_sort(F.array_distinct("findings.license")).alias("licenses")
    return docs.select("doc_id", scan_udf("text").alias("findings")).select(
        "doc_id", names, "findings"
    )

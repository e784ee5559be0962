"""Tests for sum-of-squares bin packing and the text-to-sequence round trip."""

import math
import os
from collections import Counter
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spillwatt.llm import jobs, packing, tokens
from spillwatt.llm.words import WordCache
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples

WORD_TOKENIZER_PATH = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_TOKENIZER_PATH = WORD_TOKENIZER_PATH.with_name("byte_bpe_50k.json")


def sum_squared_gap_counts(gaps):
    return sum(count**2 for gap, count in Counter(gaps).items() if gap)


@pytest.mark.parametrize("shortest", [1, 3])
@pytest.mark.parametrize("free_bins", [0, 12, math.inf])
def test_each_placement_minimises_sum_of_squares(free_bins, shortest):
    lengths, gaps = np.random.default_rng(0).integers(shortest, 21, 150), []
    for length, bin_index, offset in zip(
        lengths, *packing.pack_sum_of_squares(lengths, 20, free_bins)
    ):
        candidate_bins = [n for n, gap in enumerate(gaps) if gap >= length]
        costs = [
            sum_squared_gap_counts([*gaps[:n], gaps[n] - length, *gaps[n + 1 :]])
            for n in candidate_bins
        ]
        if len(gaps) < free_bins or not candidate_bins:
            costs.append(sum_squared_gap_counts([*gaps, 20 - length]))
        gaps += [20] if bin_index == len(gaps) else []
        assert offset == 20 - gaps[bin_index]
        gaps[bin_index] -= length
        assert gaps[bin_index] >= 0 and sum_squared_gap_counts(gaps) == min(costs)


def test_opens_new_bin_when_sum_of_squares_is_lower():
    # Reusing a bin for the last item leaves two gaps of 2 (cost 4). A new bin leaves 2, 5 and 7 (cost 3).
    bins, _ = packing.pack_sum_of_squares(np.array([8, 5, 3]), 10)
    assert bins.tolist() == [0, 1, 2]


@pytest.mark.parametrize("shortest, longest", [(1, 1500), (300, 900)])
def test_packing_wastes_under_one_percent_of_capacity(shortest, longest):
    lengths = np.random.default_rng(0).integers(shortest, longest, 20_000)
    bins, offsets = packing.find_best_packing(lengths, 2048)
    assert (offsets + lengths).max() <= 2048 and np.bincount(
        bins, lengths
    ).max() <= 2048
    assert bins.max() + 1 < 1.01 * lengths.sum() / 2048


@pytest.mark.parametrize("vocabulary", [WORD_TOKENIZER_PATH, BYTE_TOKENIZER_PATH])
def test_encoder_matches_reference_tokenizer(vocabulary):
    tokenizer = Tokenizer.from_file(str(vocabulary))
    encode = tokens.Encoder(vocabulary.read_text())
    fragments = [" ", "\n", "\x01", "'s", "́", "J̌", "ΟΣ", " ", "<|endoftext|>", "12"]
    fragments += ["a", "don", ".", ",", "!", "-"]

    @settings(deadline=None, database=None)
    @given(
        st.lists(st.sampled_from(fragments) | st.text(max_size=4), max_size=12).map(
            "".join
        )
    )
    def assert_token_ids_match(text):
        token_ids = encode(pa.array([None, text], pa.string())).row(1).tolist()
        assert token_ids == tokenizer.encode(text, add_special_tokens=False).ids

    assert_token_ids_match()


def test_word_cache_returns_correct_values_when_full():
    cache = WordCache(
        lambda words: pa.array(
            [[len(word)] for word in words.tolist()], pa.list_(pa.int8())
        ),
        2,
    )
    for _ in range(2):
        assert cache(pa.array(["a bb ccc", "dddd a"])).values.tolist() == [
            1,
            2,
            3,
            4,
            1,
        ]


def test_packed_sequences_preserve_document_token_ids(spark):
    rows = [
        *make_edge_case_rows(),
        *((n, generate_text(n, n)) for n in range(60)),
        (70, "a " * 255),
        (71, "a " * 256),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    packed_df = packing.pack_documents(
        docs_df, str(WORD_TOKENIZER_PATH), capacity=256, block_pieces=400
    )
    tokenizer = Tokenizer.from_file(str(WORD_TOKENIZER_PATH))
    expected = Counter()
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        starts = range(0, len(token_ids), 256)
        expected.update(
            (doc_id, n // 256, n, token_ids[n : n + 256].tobytes()) for n in starts
        )
    sequences = dict(
        to_sorted_tuples(packing.assemble_sequences(packed_df), "sequence_id", "ids")
    )
    actual = Counter(
        (
            p.doc_id,
            p.piece,
            p.start,
            sequences[p.sequence_id][4 * p.offset :][: 4 * p.length],
        )
        for p in packed_df.collect()
    )
    assert actual == expected
    assert max(map(len, sequences.values())) == 4 * 256
    assert packing.pack_documents(docs_df.limit(0), str(WORD_TOKENIZER_PATH)).isEmpty()


def test_job_uses_near_minimal_sequence_count(spark, supplied_tables):
    pieces = jobs.packed_pieces(spark, supplied_tables).collect()
    min_sequences = math.ceil(sum(piece.length for piece in pieces) / 2048)
    assert len({piece.sequence_id for piece in pieces}) <= min_sequences + 1
    text = (
        jobs.read_table(spark, supplied_tables, "documents")
        .where("doc_id = 1")
        .first()
        .text
    )
    token_ids = [
        *Tokenizer.from_file(str(WORD_TOKENIZER_PATH))
        .encode(text, add_special_tokens=False)
        .ids,
        0,
    ]
    checksum = next(p.ids_crc32 for p in pieces if (p.doc_id, p.piece) == (1, 0))
    assert checksum == crc32(np.array(token_ids[:2048], "<u4").tobytes())

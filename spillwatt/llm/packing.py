"""Pack documents into training sequences using sum-of-squares bin packing.

The algorithm (Csirik et al., "On the sum-of-squares algorithm for bin packing", JACM 2006) counts
open bins by remaining capacity and places each item to minimise the sum of the squared counts.
This keeps gaps of all sizes available, so most later items fill a bin exactly.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillwatt.llm.arrays import ragged_ranges, to_numpy
from spillwatt.llm.tasks import map_texts, bind_group_function, ship_package
from spillwatt.llm.tokens import Encoder
from spillwatt.operators.joins import broadcast_if_small
from spillwatt.session import materialize

_TOKEN_ID_DTYPE = np.dtype("<u4")
_NO_BIN_COST = 1 << 28
_FALLBACK_COST = _NO_BIN_COST // 2


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int, soft_bin_limit: float = math.inf
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in input order and return each item's bin and its offset within that bin.

    Moving a bin from gap ``g`` to gap ``h`` changes the sum by ``(2 N[h] + 1) - (2 N[g] - 1)``, and
    opening one by ``2 N[h] + 1``; full bins are not counted. Ties go to the fullest bin.
    Once ``soft_bin_limit`` bins are in use, a new one is opened only if the item fits in no other.
    """
    add_cost = np.ones(capacity + 1, np.int32)
    remove_cost = np.full(capacity + 1, _NO_BIN_COST, np.int32)
    add_cost[0] = 0
    bins_by_gap, num_bins = defaultdict(list), 0

    def update_costs(gap: int) -> None:
        count = len(bins_by_gap[gap])
        add_cost[gap], remove_cost[gap] = 2 * count + 1, (
            1 - 2 * count if count else _NO_BIN_COST
        )

    bins, offsets = np.empty((2, len(lengths)), np.int64)
    for item, length in enumerate(lengths.tolist()):
        remove_cost[capacity] = 0 if num_bins < soft_bin_limit else _FALLBACK_COST
        gap = length + int(
            (remove_cost[length:] + add_cost[: capacity + 1 - length]).argmin()
        )
        if gap < capacity:
            bin_id = bins_by_gap[gap].pop()
            update_costs(gap)
        else:
            bin_id, num_bins = num_bins, num_bins + 1
        if gap > length:
            bins_by_gap[gap - length].append(bin_id)
            update_costs(gap - length)
        bins[item], offsets[item] = bin_id, capacity - gap
    return bins, offsets


def find_best_packing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Try up to three strategies and return the packing with the fewest bins.

    The search stops early if a packing reaches the lower bound implied by the total length.
    Sum-of-squares opens bins in anticipation of future items, so for a finite list the soft bin
    limit is capped at that bound. Descending order works well when short items can fill the gaps,
    and small inputs do best with a limit of zero. Input order works well for medium-length items.
    """
    min_bins = math.ceil(lengths.sum() / capacity)
    longest_first = np.argsort(-lengths, kind="stable")
    input_order = np.arange(len(lengths))
    packings = []
    for order, bin_limit in (
        (longest_first, min_bins),
        (longest_first, 0),
        (input_order, min_bins),
    ):
        bins, offsets = np.empty((2, len(lengths)), np.int64)
        bins[order], offsets[order] = pack_sum_of_squares(
            lengths[order], capacity, bin_limit
        )
        packings.append((bins, offsets))
        if bins.max() < min_bins:
            break
    return min(packings, key=lambda packing: packing[0].max())


def _tokenize_and_split_batch(
    encoder: Broadcast, capacity: int, end_id: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    tokens = encoder.value(batch["text"])
    ids = np.insert(tokens.values, tokens.offsets[1:], end_id).astype(
        _TOKEN_ID_DTYPE, copy=False
    )
    pieces = ragged_ranges(
        np.zeros(len(batch), np.int64), tokens.lengths // capacity + 1
    )
    rows = pieces.owners
    starts = pieces.values * capacity
    bounds = np.append(tokens.offsets[rows] + rows + starts, len(ids))
    buffers = [
        None,
        pa.py_buffer((bounds * _TOKEN_ID_DTYPE.itemsize).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    yield pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(rows),
            "piece": pieces.values.astype(np.int32),
            "start": starts,
            "length": np.diff(bounds),
            "ids": pa.Array.from_buffers(pa.binary(), len(rows), buffers),
        }
    )


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` in the document, ``length`` and ``ids`` as
    little-endian unsigned 32-bit integers. A null or empty text produces only ``end_id``.
    """
    encoder = Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    return map_texts(
        docs.select(F.col("doc_id").cast("bigint"), "text"),
        partial(
            _tokenize_and_split_batch,
            docs.sparkSession.sparkContext.broadcast(encoder),
            capacity,
            end_id,
        ),
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def _pack_block(capacity: int, blocks: int, pieces: pa.Table) -> pa.Table:
    pieces = pieces.sort_by([("lot", "ascending"), ("row", "ascending")])
    bins, offsets = find_best_packing(to_numpy(pieces["length"]), capacity)
    sequence_ids = bins * blocks + pieces["block"][0].as_py()
    return pa.table(
        {"row": pieces["row"], "sequence_id": sequence_ids, "offset": offsets}
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 0,
    block_pieces: int = 100_000,
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece produced by ``tokenize_and_split``.

    Each sequence holds at most ``capacity`` tokens, laid out contiguously from offset 0. Pieces are
    hash-partitioned into blocks of about ``block_pieces``, so each block reflects the corpus's
    length distribution, and packed with ``find_best_packing``. That shuffle carries only lengths.

    All rows are packed, including duplicates and rows with null ids. Ties are broken by a hash of
    the piece, so the result does not depend on the partitioning. Other columns are ignored.
    """
    if min(capacity, block_pieces) < 1:
        raise ValueError("capacity and block_pieces must be positive")
    ship_package(docs.sparkSession)
    pieces = materialize(
        tokenize_and_split(docs, tokenizer_file, capacity, end_id).withColumns(
            {
                "lot": F.xxhash64("doc_id", "piece", "ids"),
                "row": F.monotonically_increasing_id(),
            }
        )
    )
    num_blocks = max(1, math.ceil(pieces.count() / block_pieces))
    assignments = materialize(
        pieces.select("row", "lot", "length", F.pmod("lot", num_blocks).alias("block"))
        .groupBy("block")
        .applyInArrow(
            bind_group_function(_pack_block, capacity, num_blocks),
            "row bigint, sequence_id bigint, offset bigint",
        )
    )
    return pieces.join(broadcast_if_small(assignments), "row").drop("row", "lot")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into each sequence's ``ids``, with ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.expr(
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "reduce(pieces.ids, binary(''), (so_far, ids) -> so_far || ids) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )

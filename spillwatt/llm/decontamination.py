"""Detect benchmark items in a corpus, even when their numbers, names and units have been changed.

Documents and items are converted to templates, and their token windows are joined on hash. Windows
that match at the same displacement form a passage. A passage counts only if its slot values map
one-to-one: the document repeats a value exactly where the item does (Baker's parameterised
matching). Verbatim word windows are joined as well, so case changes cannot hide a match.

A window that is more than two thirds slots would match any numeric table or list of names. Those
parts of an item are matched using fallback spans ("stretches") wide enough to contain as many
literal tokens as regular windows or, failing that, using the item's entire template.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillwatt.llm.arrays import (
    Ragged,
    SpanHasher,
    slice_by_weight,
    ragged_ranges,
    rolling_hashes,
)
from spillwatt.llm.documents import KEY, KEY_SCHEMA, select_keyed_texts, join_findings
from spillwatt.llm.tasks import map_texts
from spillwatt.llm.templates import LITERAL, Template, canonicalise
from spillwatt.operators.joins import broadcast_if_small
from spillwatt.session import interim_tables, materialize

# A fixed-size 16 MB bitmap filters out nearly all non-matching windows before the join.
_BITMAP_BITS = 27
_TOKENS_PER_BATCH = 1 << 19
_WINDOW_SCHEMA = """
    hash bigint, opening bigint, width int, verbatim boolean, start bigint, tokens bigint,
    slots array<bigint>"""


def _probe_bitmap(hashes: np.ndarray, bitmap: Broadcast | None) -> np.ndarray:
    """Return the indices of hashes that pass the ``bitmap`` filter, or all if it is None."""
    if bitmap is None:
        return np.arange(len(hashes))
    bits = (hashes >> np.uint64(64 - _BITMAP_BITS)).astype(np.int32)
    return np.flatnonzero(bitmap.value.take(bits >> 3) >> (bits & 7) & 1)


def _build_window_batches(
    keys: pa.RecordBatch,
    template: Template,
    starts: np.ndarray,
    widths: np.ndarray | int,
    hashes: np.ndarray,
    prefix_hashes: np.ndarray | None = None,
    verbatim: bool = False,
) -> Iterator[pa.RecordBatch]:
    """Yield record batches of the windows at token offsets ``starts``, with their slot values."""
    widths = np.broadcast_to(widths, len(starts))
    prefix_hashes = (
        pa.nulls(len(starts), pa.int64())
        if prefix_hashes is None
        else prefix_hashes.view(np.int64)
    )
    for chunk in slice_by_weight(widths, _TOKENS_PER_BATCH):
        rows = np.searchsorted(template.offsets, starts[chunk], "right") - 1
        tokens = ragged_ranges(starts[chunk], widths[chunk])
        slots = tokens.where(
            (template.types[tokens.values] != LITERAL) & (not verbatim)
        )
        columns = {name: keys[name].take(rows) for name in keys.schema.names} | {
            "hash": hashes[chunk].view(np.int64),
            "opening": prefix_hashes[chunk],
            "width": widths[chunk].astype(np.int32),
            "verbatim": np.full(len(rows), verbatim),
            "start": starts[chunk] - template.offsets[rows],
            "tokens": np.diff(template.offsets)[rows],
            "slots": Ragged(template.spellings[slots.values], slots.offsets).to_arrow(),
        }
        yield pa.record_batch(columns)


def _extract_windows(
    keys: pa.RecordBatch,
    template: Template,
    widths: Sequence[int],
    bitmap: Broadcast | None,
) -> Iterator[pa.RecordBatch]:
    """Yield windows of the given ``widths`` that pass ``bitmap`` and are at most two thirds slots."""
    for width in widths:
        for verbatim in (True, False):
            hashes = rolling_hashes(
                template.verbatim if verbatim else template.canonical, width
            )
            hits = _probe_bitmap(hashes.values, bitmap)
            rows = np.searchsorted(hashes.offsets, hits, "right") - 1
            starts = hits + (template.offsets - hashes.offsets)[rows]
            hit_hashes = hashes.values[hits]
            for batch in _build_window_batches(
                keys, template, starts, width, hit_hashes, verbatim=verbatim
            ):
                yield batch.filter(3 * Ragged.of(batch["slots"]).lengths <= 2 * width)


def _find_fallback_spans(
    items: Template, shortest: int, width: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` token offsets of the spans that replace windows with too many slots."""
    for start, end in pairwise(items.offsets.tolist()):
        literal_positions = (
            start + np.flatnonzero(items.types[start:end] == LITERAL)
        ).tolist()
        window_width = min(width, end - start)
        min_literals = window_width - 2 * window_width // 3
        if window_width < shortest or not literal_positions:
            continue
        if len(literal_positions) < min_literals:
            yield start, end
            continue
        inner_spans = [
            (low, high + 1)
            for low, high in zip(
                literal_positions, literal_positions[min_literals - 1 :]
            )
        ]
        for low, high in sorted(
            {(start, inner_spans[0][1]), *inner_spans, (inner_spans[-1][0], end)}
        ):
            if high - low > window_width:
                yield low, high


def _extract_item_windows(
    shortest: int, width: int, items: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield the items' windows, then their fallback spans with a prefix hash in ``opening``."""
    keys = items.drop_columns("text")
    template = canonicalise(items["text"])
    yield from _extract_windows(keys, template, range(shortest, width + 1), None)
    starts, ends = np.fromiter(
        _find_fallback_spans(template, shortest, width), (np.int64, 2)
    ).T
    hasher = SpanHasher(template.canonical.values)
    hashes = hasher.of(starts, ends)
    prefix_hashes = hasher.of(starts, starts + shortest)
    yield from _build_window_batches(
        keys, template, starts, ends - starts, hashes, prefix_hashes
    )


def _extract_document_windows(
    widths: Sequence[int],
    stretch_widths: Sequence[int],
    shortest: int,
    bitmap: Broadcast,
    docs: pa.RecordBatch,
) -> Iterator[pa.RecordBatch]:
    """Yield candidate windows. Fallback spans are hashed only if their prefix passes ``bitmap``."""
    keys = docs.drop_columns("text")
    template = canonicalise(docs["text"])
    yield from _extract_windows(keys, template, widths, bitmap)
    if not stretch_widths:
        return
    hasher = SpanHasher(template.canonical.values)
    positions = np.arange(len(template.types) - shortest + 1)
    positions = _probe_bitmap(hasher.of(positions, positions + shortest), bitmap)
    remaining_tokens = (
        template.offsets[np.searchsorted(template.offsets, positions, "right")]
        - positions
    )
    for width in stretch_widths:
        starts = positions[remaining_tokens >= width]
        hashes = hasher.of(starts, starts + width)
        hits = _probe_bitmap(hashes, bitmap)
        yield from _build_window_batches(
            keys, template, starts[hits], width, hashes[hits]
        )


def _build_bitmap(item_windows_df: DataFrame) -> np.ndarray:
    hashes_df = item_windows_df.select(
        F.explode(F.array("hash", "opening")).alias("hash")
    ).dropna()
    bits_df = hashes_df.select(
        F.shiftrightunsigned("hash", 64 - _BITMAP_BITS).alias("bit")
    )
    words = (
        bits_df.groupBy(F.expr("bit >> 6 AS word"))
        .agg(F.expr("bit_or(1L << int(bit & 63)) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(1 << _BITMAP_BITS - 6, "<i8")
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitmap.view(np.uint8)


def _find_consistent_passages(matches_df: DataFrame, most_conflicts: int) -> DataFrame:
    """Group matches by displacement, keeping passages with at most ``most_conflicts`` slot conflicts."""
    passages_df = matches_df.groupBy(
        *KEY, "item", "verbatim", F.expr("start - item_start AS displacement")
    ).agg(
        F.expr(
            "flatten(collect_set(sequence(item_start, item_start + width - 1))) AS covered"
        ),
        F.expr(
            "array_distinct(flatten(collect_set(arrays_zip(item_slots, slots)))) AS filled"
        ),
    )
    conflict_count = F.expr(
        "size(filled) - least(size(array_distinct(filled.item_slots)),"
        " size(array_distinct(filled.slots)))"
    )
    return passages_df.where(conflict_count <= most_conflicts)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 8,
    min_tokens: int = 13,
    min_coverage: float = 0.5,
    shortest_item: int = 5,
    most_conflicts: int = 0,
) -> DataFrame:
    """Return one row per document and leaked ``benchmark`` item (``item_id``, ``text``).

    An item is leaked if consistent passages, built from windows of ``width`` tokens, cover at least
    ``min_tokens`` of its tokens or a ``min_coverage`` fraction of them. A passage may violate the
    one-to-one slot mapping up to ``most_conflicts`` times. The output has the document key,
    ``item_id``, ``item_tokens``, ``matched_tokens``, ``coverage``, ``first_token`` (the first match
    in the document) and ``changed_slots`` (the number of item values replaced, 0 for an exact copy).

    An item shorter than a window must match in full. Items with fewer than ``shortest_item`` tokens
    are too common to indicate a leak and, like null or empty texts, never match. An item made up
    entirely of slots has no literal tokens to identify it, so it matches only with its original
    values. Duplicate rows in either input count once. Other columns are ignored.
    """
    if not 1 <= shortest_item <= width:
        raise ValueError("shortest_item must lie between 1 and width")
    spark = docs.sparkSession
    items = select_keyed_texts(
        benchmark.selectExpr("item_id AS doc_id", "text")
    ).distinct()
    with interim_tables(spark) as store:
        extract_item_windows = partial(_extract_item_windows, shortest_item, width)
        item_windows_df = store(
            map_texts(items, extract_item_windows, f"{KEY_SCHEMA}, {_WINDOW_SCHEMA}")
            .where(f"opening IS NOT NULL OR width = least(tokens, {width})")
            .selectExpr(
                "struct(doc_id AS id, text_hash, tokens) AS item",
                "hash",
                "opening",
                "width",
                "verbatim",
                "start AS item_start",
                "slots AS item_slots",
            )
        )
        distinct_widths = (
            item_windows_df.select("width", F.isnotnull("opening")).distinct().collect()
        )
        widths = [size for size, is_fallback in distinct_widths if not is_fallback]
        stretch_widths = [size for size, is_fallback in distinct_widths if is_fallback]
        bitmap = spark.sparkContext.broadcast(_build_bitmap(item_windows_df))
        extract_doc_windows = partial(
            _extract_document_windows, widths, stretch_widths, shortest_item, bitmap
        )
        row_bytes = 160 + 8 * max([width, *stretch_widths])
        matches_df = map_texts(
            select_keyed_texts(docs),
            extract_doc_windows,
            f"{KEY_SCHEMA}, {_WINDOW_SCHEMA}",
        ).join(
            broadcast_if_small(item_windows_df, row_bytes),
            ["hash", "width", "verbatim"],
        )
        changed_slots_expr = "filter(filled, slot -> slot.item_slots <> slot.slots)"
        leaks_df = (
            _find_consistent_passages(matches_df, most_conflicts)
            .groupBy(*KEY, "item")
            .agg(
                F.expr(
                    "size(array_distinct(flatten(collect_set(covered)))) AS matched_tokens"
                ),
                F.expr("min(displacement + array_min(covered)) AS first_token"),
                F.expr(
                    f"size(array_distinct(flatten(collect_set({changed_slots_expr})))) AS changed_slots"
                ),
            )
            .selectExpr(
                *KEY,
                "item.id AS item_id",
                "item.tokens AS item_tokens",
                "matched_tokens",
                "matched_tokens / item.tokens AS coverage",
                "first_token",
                "changed_slots",
            )
        )
        meets_threshold = (leaks_df.matched_tokens >= min_tokens) | (
            leaks_df.coverage >= min_coverage
        )
        return materialize(leaks_df.where(meets_threshold))


def remove_leaks(docs: DataFrame, leaks_df: DataFrame) -> DataFrame:
    """Drop the documents flagged by ``find_leaks``, leaving all other rows unchanged."""
    flagged_df = materialize(
        leaks_df.select(*KEY, F.lit(True).alias("leaks")).distinct()
    )
    return join_findings(docs, flagged_df).where("leaks IS NULL").select("doc.*")

"""Remove exact and near-duplicate lines, keeping the first occurrence.

Each distinct line emits its deletion neighbourhood as hashed join keys. Two optimisations keep the
join small without losing matches. A line that shares no probe with another line cannot have a near
duplicate, so it emits no keys. Among the lines that a variant's gaps place within the edit distance
limit, only the earliest becomes a candidate, which avoids an all-pairs join within large clusters
of similar lines.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spillwatt.llm.arrays import Ragged, list_offsets, mix64, ragged_ranges
from spillwatt.llm.deletions import DeletionNeighbourhoods, is_within_edit_distance
from spillwatt.llm.documents import (
    KEY,
    KEY_SCHEMA,
    select_keyed_texts,
    only,
    join_findings,
)
from spillwatt.llm.letters import code_points
from spillwatt.llm.screening import join_stored
from spillwatt.llm.tasks import map_texts
from spillwatt.llm.words import digest_sequences, word_hashes
from spillwatt.session import Materializer, interim_tables, materialize

_LINE_POSITION_EXPR = "struct(doc_id, text_hash, line) AS place"
_UNITS = ("word", "character")


@dataclass(frozen=True)
class LineRule:
    """Matching criteria for duplicate lines, measured in a ``unit`` of ``word`` or ``character``.

    Lines with fewer than ``shortest`` units (by default, only blank lines) are always kept.
    Two lines of at least ``shortest_near`` units may differ by ``edits`` insertions, deletions or
    substitutions; others must match exactly. Matching is case-sensitive and ignores surrounding
    whitespace. A line has roughly ``length ** edits`` variants.
    """

    unit: str = "word"
    edits: int = 1
    shortest: int = 1
    shortest_near: int = 6

    def __post_init__(self):
        if self.unit not in _UNITS:
            raise ValueError(f"unit must be one of {list(_UNITS)}")
        if not (
            0 <= self.edits < self.shortest_near
            and 1 <= self.shortest <= self.shortest_near
        ):
            raise ValueError(
                "need 0 <= edits < shortest_near and 1 <= shortest <= shortest_near"
            )

    def units(self, lines: pa.Array) -> Ragged:
        """Return the word or character hashes for each line."""
        if self.unit == "word":
            return word_hashes(lines)
        characters = code_points(pc.ascii_trim_whitespace(lines))
        return Ragged(mix64(characters.values + np.uint64(1)), characters.offsets)


def _fingerprint_lines(
    rule: LineRule, docs: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    lines = pc.split_pattern(docs["text"], "\n")
    units = rule.units(lines.flatten())
    line_numbers = ragged_ranges(
        np.zeros(len(docs), np.int64), np.diff(list_offsets(lines))
    )
    probes = DeletionNeighbourhoods(units).probes(rule.edits, rule.shortest_near)
    columns = {name: docs[name].take(line_numbers.owners) for name in KEY} | {
        "line": line_numbers.values.astype(np.int32),
        "digest": digest_sequences(units),
        "probes": probes.to_arrow(),
    }
    yield pa.record_batch(columns).filter(units.lengths >= rule.shortest)


def _variants(rule: LineRule, lines: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for rows, hashes, gaps in DeletionNeighbourhoods(
        rule.units(lines["text"])
    ).variants(rule.edits):
        gap_lists = Ragged(
            gaps.ravel().astype(np.int32), np.arange(len(rows) + 1) * gaps.shape[1]
        )
        # Deleting any unit from a run of identical units produces the same variant.
        is_duplicate = np.zeros(len(rows), bool)
        is_duplicate[1:] = (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
        variants = {
            "key": hashes.view(np.int64),
            "gaps": gap_lists.to_arrow(),
            "again": is_duplicate,
        }
        yield pa.record_batch(
            {name: lines[name].take(rows) for name in (*KEY, "line")} | variants
        )


def _verify_candidate_pairs(
    rule: LineRule, pairs: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    later = rule.units(pairs["text"])
    earlier = rule.units(pairs["earlier_text"])
    is_match = [
        is_within_edit_distance(
            later.row(i).tolist(), earlier.row(i).tolist(), rule.edits
        )
        for i in range(len(pairs))
    ]
    yield pairs.select([*KEY, "line"]).filter(is_match)


def _filter_to_duplicate_keys(
    df: DataFrame, store: Materializer, predicate: str = "true"
) -> DataFrame:
    """Keep rows whose ``key`` is duplicated among the rows matching ``predicate``.

    Only the keys are shuffled for the count.
    """
    duplicate_keys = store(
        df.where(predicate).groupBy("key").count().where("count > 1").select("key")
    )
    return join_stored(df, duplicate_keys, ["key"], "left_semi", 48)


def _find_candidate_pairs(
    variants: DataFrame, max_edits: int, store: Materializer
) -> DataFrame:
    """Pair each variant's line (``place``) with ``earlier`` lines that may be within ``max_edits``.

    Two lines that share a variant differ by one edit per gap in either line. Each variant is
    therefore indexed by every subset of its gaps and the number of remaining gaps (``other``), and
    looks up entries whose remaining gaps fit its unused edit budget. Each index entry keeps only
    its earliest line.
    """
    subsets = """transform(sequence(0, (1 << size(gaps)) - 1),
                           chosen -> filter(gaps, (_, n) -> getbit(chosen, n) = 1))"""
    entries = variants.selectExpr("*", f"explode({subsets}) AS common").selectExpr(
        "place",
        "xxhash64(key, common) AS key",
        "size(gaps) AS own",
        "own - size(common) AS other",
    )
    earliest = store(
        entries.groupBy("key", "other").agg(F.min("place").alias("earlier"))
    )
    lookups = entries.selectExpr(
        "place", "key", f"explode(sequence(0, {max_edits} - own)) AS other"
    )
    candidates = lookups.join(earliest, ["key", "other"]).where("earlier < place")
    return candidates.select("place", "earlier").distinct()


def _split_lines(text_column: str) -> Column:
    """Split text into a ``texts`` array. The one-element explode avoids re-splitting per line."""
    return F.explode(F.array(F.split(text_column, "\n"))).alias("texts")


def _group_lines_by_document(line_positions: DataFrame) -> DataFrame:
    return line_positions.groupBy(*KEY).agg(F.collect_set("line").alias("lines"))


def _find_near_duplicate_lines(
    texts: DataFrame, distinct_lines: DataFrame, rule: LineRule, store: Materializer
) -> DataFrame:
    """Return the ``distinct_lines`` that are within the edit distance limit of an earlier line."""
    probes = distinct_lines.select(
        *KEY, "line", F.explode(F.array_distinct("probes")).alias("key")
    )
    candidate_docs = store(
        _group_lines_by_document(_filter_to_duplicate_keys(probes, store))
    )
    candidate_lines = store(
        only(texts, candidate_docs, F.expr("96 + 4 * size(lines)"))
        .select(*KEY, "lines", _split_lines("text"))
        .selectExpr(
            *KEY, "inline(transform(lines, n -> struct(n AS line, texts[n] AS text)))"
        )
    )
    schema = f"{KEY_SCHEMA}, line int, key bigint, gaps array<int>, again boolean"
    variants = map_texts(candidate_lines, partial(_variants, rule), schema)
    shared_variants = store(
        _filter_to_duplicate_keys(variants, store, "NOT again").selectExpr(
            "key", "gaps", _LINE_POSITION_EXPR
        )
    )
    pairs = _find_candidate_pairs(shared_variants, rule.edits, store)
    line_texts = candidate_lines.selectExpr(
        _LINE_POSITION_EXPR, "make_valid_utf8(text) AS text"
    )
    pairs = pairs.join(line_texts, "place").join(
        line_texts.toDF("earlier", "earlier_text"), "earlier"
    )
    pairs = pairs.select("place.*", "text", "earlier_text")
    return map_texts(
        pairs, partial(_verify_candidate_pairs, rule), f"{KEY_SCHEMA}, line int"
    )


def find_duplicate_lines(docs: DataFrame, rule: LineRule = LineRule()) -> DataFrame:
    """Return each affected document's key and its zero-based duplicate line numbers as ``lines``.

    A line is a duplicate if it matches any earlier line in the corpus under ``rule``, even one that
    is itself removed. Lines are ordered by ``doc_id`` (nulls first), then by text hash for texts
    that share an id, then by position.
    """
    texts = select_keyed_texts(docs)
    schema = f"{KEY_SCHEMA}, line int, digest binary, probes array<bigint>"
    with interim_tables(docs.sparkSession) as store:
        lines = store(map_texts(texts, partial(_fingerprint_lines, rule), schema))
        lines = lines.selectExpr("*", _LINE_POSITION_EXPR)
        duplicates = lines.groupBy("digest").agg(
            F.min("place").alias("first"), F.count("*").alias("n")
        )
        duplicates = store(duplicates.where("n > 1").drop("n"))
        lines = join_stored(lines, duplicates, ["digest"], "left", 128)
        distinct_lines = lines.where("first IS NULL OR first = place")
        exact_duplicates = lines.where("first < place").select(*KEY, "line")
        return materialize(
            _group_lines_by_document(
                exact_duplicates.union(
                    _find_near_duplicate_lines(texts, distinct_lines, rule, store)
                )
            )
        )


def dedup_lines(
    docs: DataFrame,
    rule: LineRule = LineRule(),
    removed_column: str | None = "removed_lines",
) -> DataFrame:
    """Remove the lines reported by ``find_duplicate_lines`` from each row's ``text``.

    If ``removed_column`` is set, it receives the removed line numbers, overwriting any existing
    column of that name. Other columns and null or empty texts are unchanged. A text whose lines are
    all removed becomes empty. Rows with the same id and text are treated as one document and get
    the same result.
    """
    joined = join_findings(
        docs, find_duplicate_lines(docs, rule), F.expr("96 + 4 * size(lines)")
    )
    split_docs = joined.select("doc", "lines", _split_lines("doc.text"))
    retained_lines = F.expr(
        "transform(array_except(sequence(0, size(texts) - 1), lines), n -> texts[n])"
    )
    text = F.when(F.isnull("lines"), F.col("doc.text")).otherwise(
        F.array_join(retained_lines, "\n")
    )
    doc = F.col("doc").withField("text", text)
    if removed_column:
        doc = doc.withField(
            removed_column, F.expr("sort_array(ifnull(lines, array()))")
        )
    return split_docs.select(doc.alias("doc")).select("doc.*")

"""Group near-duplicate documents using an exact metric-space join of their shingle sets.

Identical sets are deduplicated first. Sets with too many private shingles (those found in no other
set) to reach the threshold are pruned, and the rest are grouped into neighbourhoods. Pivots
partition each neighbourhood into Voronoi regions, which are then searched for all links (pairs
that meet the threshold).
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillwatt.llm.documents import (
    KEY,
    KEY_SCHEMA,
    select_keyed_texts,
    only,
    join_findings,
)
from spillwatt.llm.jaccard import leaves, voronoi
from spillwatt.llm.jaccard.neighbourhoods import (
    assign_regions,
    add_private_shingle_counts,
    meets_threshold,
)
from spillwatt.llm.jaccard.sets import marks, shingle_sets
from spillwatt.llm.tasks import map_texts
from spillwatt.llm.words import digest_sequences
from spillwatt.operators import graph
from spillwatt.operators.joins import small_broadcasts, with_group_aggregates
from spillwatt.session import Materializer, interim_tables, materialize


def _compute_fingerprints(width: int, docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sets = shingle_sets(docs["text"], width)
    fingerprints = {
        "size": sets.lengths,
        "digest": digest_sequences(sets),
        "mark": marks(sets),
    }
    yield pa.record_batch({name: docs[name] for name in KEY} | fingerprints)


def _with_shingles(width: int, docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    shingles = shingle_sets(docs["text"], width).to_arrow()
    yield docs.drop_columns("text").append_column("shingles", shingles)


def _deduplicate_by_key(df: DataFrame, flags_df: DataFrame) -> DataFrame:
    """Keep one row per key, shuffling only the rows flagged as ``repeated`` in ``flags_df``."""
    if flags_df.where("repeated").isEmpty():
        return df
    return df.where("repeated IS NOT TRUE").union(
        df.where("repeated").dropDuplicates([*KEY])
    )


def _get_candidate_sets(
    texts: DataFrame,
    distinct_sets: DataFrame,
    width: int,
    threshold: Fraction,
    store: Materializer,
) -> DataFrame:
    """Return the ``shingles`` of the sets with enough shared shingles to reach the threshold."""
    candidates = store(
        add_private_shingle_counts(texts, distinct_sets, width)
        .where(meets_threshold(F.expr("size - private"), F.col("size"), threshold))
        .select("first.*", "set_id", "size", "copies")
    )
    candidate_texts = only(texts, candidates, 96, step=True)
    return map_texts(
        _deduplicate_by_key(candidate_texts, candidates).select(
            "set_id", "size", "copies", "text"
        ),
        partial(_with_shingles, width),
        "set_id bigint, size bigint, copies bigint, shingles array<bigint>",
    )


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    count_links: bool = True,
    leaf_sets: int = 1_024,
    task_shingles: int = 1 << 20,
) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles reach the Jaccard ``threshold``.

    Returns one row per input row: its key, ``n_shingles``, ``n_links`` (the number of other rows
    linked to it), ``component_id`` (the minimum ``doc_id`` in its connected component) and
    ``leads`` (true for the group's representative document). Nothing is sampled or capped, so the
    result is exact except for collisions of 64-bit shingle hashes. Each task compares two blocks,
    each limited to roughly ``leaf_sets`` sets or ``task_shingles`` shingles.

    If ``count_links`` is false, ``n_links`` is omitted. The groups are the same, but near
    duplicates linked to a pivot, however many, need no pairwise comparison.

    Words are split on ASCII whitespace and A-Z is lower-cased. A text with fewer than ``width``
    words yields one shingle. Null texts and texts without words have no links. Duplicate rows
    count as ordinary copies, and a null id represents a group only if it has no non-null id.
    Other columns are ignored.
    """
    if not 0 < threshold <= 1 or min(width, leaf_sets, task_shingles) < 1:
        raise ValueError("threshold must lie in (0, 1] and the sizes be positive")
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    texts = select_keyed_texts(docs)
    with small_broadcasts(docs.sparkSession), interim_tables(
        docs.sparkSession
    ) as store:
        schema = f"{KEY_SCHEMA}, size bigint, digest binary, mark bigint"
        fingerprints = store(
            map_texts(texts, partial(_compute_fingerprints, width), schema)
        )
        first_doc_expr = "min(struct(doc_id IS NULL AS nameless, doc_id, text_hash, n > 1 AS repeated))"
        distinct_sets = store(
            fingerprints.where("size > 0")
            .groupBy("digest", "mark", "size", *KEY)
            .agg(F.count("*").alias("n"))
            .groupBy("digest", "mark", "size")
            .agg(F.sum("n").alias("copies"), F.expr(first_doc_expr).alias("first"))
            .withColumn("set_id", F.monotonically_increasing_id())
        )
        load = F.greatest(F.col("size") / task_shingles, F.lit(1 / leaf_sets))
        sets = store(
            _get_candidate_sets(
                texts, distinct_sets, width, min_similarity, store
            ).withColumn("load", load)
        )
        initial_regions = assign_regions(sets, min_similarity, store)
        members = voronoi.partition(
            initial_regions, sets, float(1 - min_similarity), leaf_sets, store
        )
        links = store(leaves.links(members, sets, min_similarity, count_links, store))
        joined = _join_groups_to_rows(
            fingerprints, store(_assign_groups(distinct_sets, links))
        )
        return materialize(joined if count_links else joined.drop("n_links"))


def _assign_groups(distinct_sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return the per-document ``n_links`` and the group's ``leader`` for each set ``digest``."""
    components = graph.with_component(
        distinct_sets, "set_id", links.toDF("a", "b", "links")
    )
    return (
        with_group_aggregates(components, ["component"], F.min("first").alias("leader"))
        .join(
            links.groupBy("set_id").agg(F.sum("links").alias("links")), "set_id", "left"
        )
        .selectExpr("digest", "copies - 1 + ifnull(links, 0) AS n_links", "leader")
    )


def _join_groups_to_rows(fingerprints: DataFrame, groups: DataFrame) -> DataFrame:
    return fingerprints.join(groups, "digest", "left").selectExpr(
        *KEY,
        "size AS n_shingles",
        "ifnull(n_links, 0) AS n_links",
        "ifnull(leader.doc_id, doc_id) AS component_id",
        "size = 0 OR (leader.doc_id <=> doc_id AND leader.text_hash = text_hash) AS leads",
    )


def keep_group_representatives(docs: DataFrame, joined: DataFrame) -> DataFrame:
    """Keep one unmodified row of the representative document of each ``jaccard_join`` group."""
    flags_df = joined.groupBy(*KEY, "leads").agg(
        F.expr("count(*) > 1 AND leads AS repeated")
    )
    flags_df = materialize(flags_df.where("repeated OR NOT leads"))
    representatives = join_findings(docs, flags_df).where("leads IS NOT FALSE")
    return _deduplicate_by_key(representatives, flags_df).select("doc.*")

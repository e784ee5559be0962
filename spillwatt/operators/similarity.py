"""An exact similarity join for edit distances of at most two that avoids a cross join.

Each string is split into segments. Two edits affect at most two segments, so the others are
unchanged apart from being shifted by earlier insertions and deletions. Both sides therefore emit
one hash per way of masking two segments, the probe side also per possible shift, and only strings
that share a hash are compared. This is the pigeonhole filter of Li et al., "PASS-JOIN" (VLDB
2011), with the segments combined so that a signature covers most of a name.

A large group of names that differ only in a number would still share one signature. Such a skewed
signature is split by its masked substring: two strings within two edits become equal after at most
two deletions from each (Bocek et al., "Fast similarity search in large dictionaries", 2007). The
candidate count per string is then bounded by its length and the alphabet, not by the data size.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillwatt.session import materialize

MAX_EDITS = 2

# Allowed length differences for the two masked segments in the probe string.
_SHIFTS = [
    (delta1, delta2)
    for delta1, delta2 in product(range(-MAX_EDITS, MAX_EDITS + 1), repeat=2)
    if abs(delta1) + abs(delta2) <= MAX_EDITS
]


def _generate_signatures(
    texts: DataFrame, segments: int, shifts: Sequence[tuple[int, int]]
) -> DataFrame:
    """Emit one row per string, shift and segment pair.

    ``blanked`` holds the two masked segments and ``signature`` is a hash of the remainder.
    """
    shift_structs = ", ".join(
        f"struct({delta1} AS d1, {delta2} AS d2)" for delta1, delta2 in shifts
    )
    # Repartition explicitly, since Spark would size the tasks from the input before the explode.
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        texts.repartition(num_partitions, "text_id")
        .selectExpr("*", f"inline(array({shift_structs}))")
        .selectExpr("*", "length(text) - d1 - d2 AS size")
        .selectExpr("*", f"explode(sequence(0, {segments - 2})) AS i")
        .selectExpr("*", f"explode(sequence(i + 1, {segments - 1})) AS j")
        .selectExpr(
            "*",
            f"int(i * size div {segments}) AS start1",
            f"int((i + 1) * size div {segments}) + d1 AS end1",
            f"int(j * size div {segments}) + d1 AS start2",
            f"int((j + 1) * size div {segments}) + d1 + d2 AS end2",
        )
        .selectExpr(
            "text_id",
            """xxhash64(block, size, i, j, left(text, start1), substr(text, end2 + 1),
                        substr(text, end1 + 1, start2 - end1)) AS signature""",
            """substr(text, start1 + 1, end1 - start1) || substr(text, start2 + 1, end2 - start2)
               AS blanked""",
        )
    )


def _split_skewed_signatures(
    signatures: DataFrame, skewed_keys: DataFrame
) -> DataFrame:
    """Rehash skewed signatures with each variant of ``blanked`` that has up to two deletions."""
    # Deleting the position just past the end of the string is a no-op.
    delete_char_sql = "left(blanked, {0} - 1) || substr(blanked, {0} + 1)"
    return (
        signatures.join(skewed_keys, "signature", "left")
        .withColumn("blanked", F.expr("if(count IS NULL, '', blanked)"))
        .withColumn("first", F.expr("explode(sequence(1, length(blanked) + 1))"))
        .withColumn("blanked", F.expr(delete_char_sql.format("first")))
        .withColumn("second", F.expr("explode(sequence(first, length(blanked) + 1))"))
        .selectExpr(
            "text_id",
            f"xxhash64(signature, {delete_char_sql.format('second')}) AS signature",
        )
    )


def generate_candidate_pairs(
    probes: DataFrame, targets: DataFrame, segments: int, crowd: int
) -> DataFrame:
    """Return a superset of the ``probe_id`` and ``target_id`` pairs within two edits.

    Both inputs must have ``block``, ``text`` and ``text_id`` columns. A signature is treated as
    skewed when more than ``crowd`` targets share it.
    """
    target_index = _generate_signatures(targets, segments, [(0, 0)])
    skewed_keys = materialize(
        target_index.groupBy("signature").count().where(f"count > {crowd}")
    )
    probe_keys = _split_skewed_signatures(
        _generate_signatures(probes, segments, _SHIFTS), skewed_keys
    )
    target_keys = _split_skewed_signatures(target_index, skewed_keys).withColumnRenamed(
        "text_id", "target_id"
    )
    # Force a sort-merge join; Spark would otherwise broadcast a side based on its pre-explode size.
    candidates = probe_keys.join(target_keys.hint("merge"), "signature")
    return candidates.selectExpr("text_id AS probe_id", "target_id").distinct()


def find_fuzzy_matches(
    probes: DataFrame,
    targets: DataFrame,
    block: str,
    text: str,
    segments: int = 10,
    crowd: int = 32,
) -> DataFrame:
    """Find all probe and target pairs within two edits that share the blocking key ``block``.

    Returns ``block``, ``probe``, ``target`` and ``distance``. Probes cost 13 times as much as
    targets, so they should be the smaller side.
    """

    def deduplicate_texts(df: DataFrame) -> DataFrame:
        distinct_texts = (
            df.select(block, text).toDF("block", "text").dropna().distinct()
        )
        return distinct_texts.withColumn("text_id", F.xxhash64("block", "text"))

    probes = deduplicate_texts(probes)
    targets = deduplicate_texts(targets)
    # Only hashes are shuffled. Collisions add false positives, which the exact check removes.
    return (
        generate_candidate_pairs(probes, targets, segments, crowd)
        .join(probes.toDF(block, "probe", "probe_id"), "probe_id")
        .join(targets.toDF(block, "target", "target_id"), [block, "target_id"])
        .select(block, "probe", "target")
        .withColumn("distance", F.levenshtein("probe", "target", MAX_EDITS))
        .where("distance >= 0")
    )

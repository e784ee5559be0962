"""Bloom filter joins that avoid shuffling unmatched rows.

Findings usually cover a small share of the documents, but quickly become too large to broadcast. A
plain join would then shuffle the whole corpus. Instead, rows are prefiltered with a bounded-size
Bloom filter of the findings' join keys, and only those that pass are shuffled. All bits of a key
lie in one 64-bit word (Putze et al., "Cache-, hash- and space-efficient Bloom filters", 2007), so
the filter is built with an aggregation and probed with a column expression.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spillwatt.operators.joins import fits_broadcast, join_null_safe, union_by_name
from spillwatt.session import materialize

# At most 32 MB. The false positive rate is 0.5% up to 17 million keys, and 9% at 50 million.
MOST_PAGES = 1 << 16
_PAGE_WORDS = 64
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


def _locate_filter_bits(
    join_keys: Sequence[str], num_pages: int
) -> tuple[Column, Column, Column]:
    """Return a key's filter page, its word index in that page and its bit mask in that word."""
    key_hash = F.xxhash64(*join_keys)
    word_index, *bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY + 1)
    )
    masks = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
        for bit in bit_positions
    )
    mask = reduce(lambda acc, x: acc.bitwiseOR(x), masks)
    return F.shiftrightunsigned(key_hash, 32) % num_pages, word_index, mask


def add_bloom_filter_flag(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Add a ``passes`` column that is false only if the key is definitely not in ``lookup_df``.

    The join keys must have the same types on both sides. Matching is null-safe.
    """
    num_pages = min(
        MOST_PAGES,
        max(1, math.ceil(lookup_df.count() / (_PAGE_WORDS * _KEYS_PER_WORD))),
    )
    page_index, word_index, mask = _locate_filter_bits(join_keys, num_pages)
    words_expr = f"transform(sequence(0, {_PAGE_WORDS - 1}), n -> ifnull(try_element_at(filled, n), 0))"
    filter_df = materialize(
        lookup_df.groupBy(page_index.alias("_page"), word_index.alias("word"))
        .agg(F.bit_or(mask).alias("bits"))
        .groupBy("_page")
        .agg(F.expr("map_from_entries(collect_list(struct(word, bits))) AS filled"))
        .selectExpr("_page", f"{words_expr} AS _words")
    )
    might_contain = F.get("_words", word_index).bitwiseAND(mask).eqNullSafe(mask)
    joined_df = df.join(F.broadcast(filter_df), page_index == F.col("_page"), "left")
    return joined_df.withColumn("passes", might_contain).drop("_page", "_words")


def join_stored(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    row_bytes: Column | int = 64,
    null_safe: bool = False,
    step: bool = False,
) -> DataFrame:
    """Perform an exact ``inner``, ``left`` or ``left_semi`` join; nulls match if ``null_safe``.

    ``lookup_df`` is broadcast if it is small enough at ``row_bytes`` per row, with a lower
    threshold if the join is one ``step`` of many. Otherwise only rows that pass the Bloom filter
    (``add_bloom_filter_flag``) are shuffled, and a left join scans ``df`` a second time for the
    rest. A saturated filter only causes more rows to be shuffled.
    """
    if how not in ("inner", "left", "left_semi"):
        raise ValueError("how must be inner, left or left_semi")

    def join(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        if null_safe:
            return join_null_safe(left_df, right_df, join_keys, how)
        return left_df.join(right_df, list(join_keys), how)

    if fits_broadcast(lookup_df, row_bytes, step):
        return join(df, F.broadcast(lookup_df))
    df = add_bloom_filter_flag(df, lookup_df, join_keys)
    joined_df = join(df.where("passes").drop("passes"), lookup_df)
    return (
        union_by_name([joined_df, df.where("NOT passes").drop("passes")])
        if how == "left"
        else joined_df
    )

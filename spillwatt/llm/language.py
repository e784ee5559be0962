"""Language identification with bit-sliced Bloom filters over character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share hash functions and
are stored with one bit per language in each cell, so ANDing an n-gram's cells gives a bitmask of
the languages that contain it. A text is assigned the language that matches the most of its n-grams,
after correcting for each filter's false-positive rate.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spillwatt.llm.arrays import (
    Ragged,
    mix64,
    slice_by_weight,
    to_numpy,
    rolling_hashes,
)
from spillwatt.llm.letters import code_points, extract_words
from spillwatt.llm.tasks import (
    COUNTING_BATCH_BYTES,
    map_texts,
    bind_group_function,
    make_text_udf,
)
from spillwatt.session import interim_tables

UNDETERMINED = "und"
# Size limit for the broadcast filters. Allows 512 languages at the default filter size.
MAX_FILTER_BYTES = 256 << 20
_NGRAM_ORDERS = (1, 2, 3, 4, 5)
_NUM_PROBES = 3
_LETTERS_PER_BATCH = 1 << 17


def _hash_ngrams(words: pa.Array) -> list[Ragged]:
    """Return each word's n-gram hashes per order, space-padding words except for unigrams."""
    chars = code_points(
        pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
    )
    hashed = Ragged(mix64(chars.values.astype(np.uint64)), chars.offsets)
    unpadded = hashed.where(chars.values != ord(" "))
    return [
        rolling_hashes(hashed if order > 1 else unpadded, order)
        for order in _NGRAM_ORDERS
    ]


def _iter_cell_indices(grams: np.ndarray, cell_bits: int) -> Iterator[np.ndarray]:
    """Yield the n-grams' cell indices for each probe, using double hashing."""
    step = mix64(grams)
    for probe in range(_NUM_PROBES):
        yield ((grams + np.uint64(probe) * step) >> np.uint64(64 - cell_bits)).view(
            np.int64
        )


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters and false-positive rates for ``languages``, ordered most frequent first.

    ``cells`` has one row of bytes per cell, where bit ``i`` corresponds to language ``i``.
    """

    languages: tuple[str, ...]
    cells: np.ndarray
    false_positives: np.ndarray

    def containing(self, grams: np.ndarray) -> np.ndarray:
        """Return a 0/1 filter membership matrix with a row per n-gram and a column per language."""
        cell_bits = len(self.cells).bit_length() - 1
        masks = [
            self.cells.take(idx, axis=0) for idx in _iter_cell_indices(grams, cell_bits)
        ]
        bits = np.unpackbits(np.bitwise_and.reduce(masks), bitorder="little")
        return bits.reshape(-1, 8 * self.cells.shape[1])[:, : len(self.languages)]

    def _popcounts(self, words: pa.Array) -> np.ndarray:
        """Count each word's filter hits per language, with its n-gram total in the last column."""
        counts = np.zeros((len(words), len(self.languages) + 1), np.int32)
        for chunk in slice_by_weight(
            to_numpy(pc.binary_length(words)), _LETTERS_PER_BATCH
        ):
            for grams in _hash_ngrams(words[chunk]):
                hits = Ragged(self.containing(grams.values), grams.offsets)
                counts[chunk, :-1] += hits.sums(np.int32)
                counts[chunk, -1] += grams.lengths
        return counts

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Return the fraction of each text's n-grams in each language, or NaN if it has no letters.

        Given a true fraction ``s`` and false-positive rate ``f``, the expected hit rate is
        ``s + (1 - s) f``. Solving for ``s`` corrects for false positives.
        """
        words, offsets = extract_words(texts)
        encoded = words.dictionary_encode()
        word_hits = self._popcounts(encoded.dictionary)
        word_ids = to_numpy(encoded.indices)
        counts = np.stack(
            [Ragged(col[word_ids], offsets).sums() for col in word_hits.T], axis=1
        )
        hit_rates = counts[:, :-1] / np.where(counts[:, -1:], counts[:, -1:], np.nan)
        return (hit_rates - self.false_positives) / np.maximum(
            1 - self.false_positives, 1e-9
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted language (``lang_pred``) and its ``score`` for each text."""
        scores = (
            self.shares(texts) if self.languages else np.full((len(texts), 1), np.nan)
        )
        has_score = ~np.isnan(scores[:, 0])
        scores = np.nan_to_num(scores).clip(0, 1)
        lang_indices = np.where(has_score, scores.argmax(axis=1), len(self.languages))
        labels = pa.array([*self.languages, UNDETERMINED]).take(lang_indices)
        return pa.StructArray.from_arrays(
            [labels, scores.max(axis=1)], ["lang_pred", "score"]
        )


def _count_words(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for lang in batch["lang"].unique():
        words, _ = extract_words(batch["text"].filter(pc.equal(batch["lang"], lang)))
        distinct, counts = words.value_counts().flatten()
        yield pa.record_batch(
            {"lang": pa.repeat(lang, len(counts)), "text": distinct, "n": counts}
        )


def _count_ngrams(words: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for lang in words["lang"].unique():
        lang_words = words.filter(pc.equal(words["lang"], lang))
        for grams in _hash_ngrams(lang_words["text"]):
            encoded = pa.array(grams.values.view(np.int64)).dictionary_encode()
            weights = np.repeat(to_numpy(lang_words["n"]), grams.lengths)
            counts = np.bincount(to_numpy(encoded.indices), weights).astype(np.int64)
            cols = {
                "lang": pa.repeat(lang, len(counts)),
                "gram": encoded.dictionary,
                "n": counts,
            }
            yield pa.record_batch(cols)


def _build_filter(cell_bits: int, grams: pa.Table) -> pa.Table:
    bits = np.zeros(1 << cell_bits, bool)
    for idx in _iter_cell_indices(to_numpy(grams["gram"]).view(np.uint64), cell_bits):
        bits[idx] = True
    return pa.table({"lang": grams["lang"][:1], "bits": [np.packbits(bits).tobytes()]})


def fit_filters(
    train_df: DataFrame,
    cell_bits: int = 22,
    min_rate: float = 1e-6,
    max_rate_ratio: float = 3,
) -> LanguageFilters:
    """Fit a Bloom filter of ``2 ** cell_bits`` cells per language from ``text`` and ``lang``.

    An n-gram is added to a language's filter if its relative frequency is at least ``min_rate``,
    unless it is over ``max_rate_ratio`` times as frequent in another language. The first rule
    bounds the n-grams held by a filter and the task that builds it, regardless of corpus size. The
    second excludes noise from quotations and boilerplate. Rows labelled ``und`` or with a null in
    either column are ignored.
    """
    rows = train_df.select(F.col("lang").cast("string"), "text").where(
        f"lang <> '{UNDETERMINED}'"
    )
    words = map_texts(
        rows, _count_words, "lang string, text string, n bigint", COUNTING_BATCH_BYTES
    )
    words = words.groupBy("lang", "text").agg(F.sum("n").alias("n"))
    grams = map_texts(words, _count_ngrams, "lang string, gram bigint, n bigint")
    with interim_tables(train_df.sparkSession) as materialize:
        counts = materialize(grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")))
        totals = materialize(counts.groupBy("lang").agg(F.sum("n").alias("total")))
        if totals.count() << cell_bits > 8 * MAX_FILTER_BYTES:
            raise ValueError("there are too many languages for filters of this size")
        rates = counts.join(totals, "lang").selectExpr(
            "lang", "gram", "n / total AS rate"
        )
        selected_grams = (
            rates.where(F.col("rate") >= min_rate)
            .withColumn("highest", F.max("rate").over(Window.partitionBy("gram")))
            .where(F.col("rate") * max_rate_ratio >= F.col("highest"))
        )
        bitsets = selected_grams.groupBy("lang").applyInArrow(
            bind_group_function(_build_filter, cell_bits), "lang string, bits binary"
        )
        filters = sorted(
            bitsets.join(totals, "lang").collect(), key=lambda f: (-f.total, f.lang)
        )

    cells = np.zeros((1 << cell_bits, -(-len(filters) // 8)), np.uint8)
    fill_ratios = []
    for lang_index, row in enumerate(filters):
        bits = np.unpackbits(np.frombuffer(row.bits, np.uint8))
        cells[:, lang_index // 8] |= bits << lang_index % 8
        fill_ratios.append(bits.mean())
    return LanguageFilters(
        tuple(row.lang for row in filters), cells, np.array(fill_ratios) ** _NUM_PROBES
    )


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction (0 to 1) of n-grams matching that language.

    Predictions use only ``text``, scored as a whole. The result is ``und`` with a score of 0 if the
    text is null or has no letters, or if no languages were fitted. Ties go to the language with the
    most training text. All rows are kept, and existing columns with those two names are replaced.
    """
    spark = docs.sparkSession
    filters_bc = spark.sparkContext.broadcast(filters)
    predict_udf = make_text_udf(
        spark,
        lambda texts: filters_bc.value.predict(texts),
        "lang_pred string, score double",
    )
    scored = docs.select(F.struct("*").alias("doc"), predict_udf("text").alias("found"))
    doc = F.col("doc").withField("lang_pred", F.col("found.lang_pred"))
    return scored.select(
        doc.withField("score", F.col("found.score")).alias("doc")
    ).select("doc.*")

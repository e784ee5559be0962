"""Score documents by masked pseudo-likelihood (Salazar et al., ACL 2020).

Each word is masked in turn and predicted from its left and right context; a document's score is
the sum of those log-probabilities. The most frequent words have dedicated tokens. All other words
map to shared suffix tokens, and a word's probability given its token comes from exact corpus
counts, so the vocabulary is open. Both the counts and the network are fitted on the full corpus.
Words are lower-cased and split on ASCII whitespace.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillwatt.llm.arrays import Ragged, find, to_numpy
from spillwatt.llm.tasks import COUNTING_BATCH_BYTES, rebatch_by_size, map_texts
from spillwatt.llm.window_network import Adam, MaskedBatch, NetworkShape
from spillwatt.llm.words import hash_strings, split_words
from spillwatt.session import materialize

# Pseudocount for words that do not occur in the training corpus.
_UNSEEN_PSEUDOCOUNT = 0.5
_SUFFIX_LENGTH = 2
_BATCH_WORDS = 4_096
_FIRST_BATCH_WORDS = 256
_LEARNING_RATE = 0.01


def _dictionary_encode_words(
    texts: pa.Array, endings: int
) -> tuple[Ragged, np.ndarray, np.ndarray]:
    """Return the dictionary-encoded texts, plus each distinct word's hash and suffix token."""
    words, offsets = split_words(pc.utf8_lower(texts))
    encoded = words.dictionary_encode()
    hashes = hash_strings(to_numpy(encoded.dictionary.cast(pa.binary()))).view(np.int64)
    suffixes = pc.utf8_slice_codeunits(
        encoded.dictionary, -_SUFFIX_LENGTH
    ).dictionary_encode()
    tokens = (hash_strings(to_numpy(suffixes.dictionary)) % endings).astype(np.int32)
    return (
        Ragged(to_numpy(encoded.indices), offsets),
        hashes,
        tokens[to_numpy(suffixes.indices)],
    )


@dataclass(frozen=True)
class Vocabulary:
    """The first ``endings`` tokens are suffix buckets; the rest map to the sorted ``own_words``."""

    endings: int
    own_words: np.ndarray

    def encode(self, texts: pa.Array) -> tuple[Ragged, np.ndarray, np.ndarray]:
        """Return the dictionary-encoded texts, plus each distinct word's hash and token."""
        word_ids, hashes, suffix_tokens = _dictionary_encode_words(texts, self.endings)
        vocab_idx = find(self.own_words, hashes)
        return (
            word_ids,
            hashes,
            np.where(vocab_idx >= 0, self.endings + vocab_idx, suffix_tokens),
        )


@dataclass(frozen=True)
class MaskedModel:
    """A trained network with its vocabulary and the materialized ``counts`` of all words."""

    shape: NetworkShape
    vocabulary: Vocabulary
    weights: np.ndarray
    token_counts: np.ndarray
    counts: DataFrame


def _count_words(endings: int, docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    word_ids, hashes, tokens = _dictionary_encode_words(docs["text"], endings)
    yield pa.record_batch(
        {"word": hashes, "ending": tokens, "n": np.bincount(word_ids.values)}
    )


def _train_partition(
    shape: NetworkShape,
    vocabulary: Vocabulary,
    start: np.ndarray,
    rate: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train for one pass over a partition and yield the weights and number of ``words`` seen."""
    optimiser = Adam(start.copy(), rate)
    words_seen = 0
    rng = np.random.default_rng(0)
    layers = shape.unpack(optimiser.weights)
    for batch in rebatch_by_size(batches):
        word_ids, _, tokens = vocabulary.encode(batch["text"])
        sequence, positions = shape.laid_out(
            Ragged(tokens[word_ids.values], word_ids.offsets)
        )
        rng.shuffle(positions)
        while len(positions):
            # Ramp up the batch size so that small inputs still get many optimiser steps.
            batch_size = min(_BATCH_WORDS, _FIRST_BATCH_WORDS + words_seen // 64)
            batch_positions = positions[:batch_size]
            positions = positions[batch_size:]
            optimiser.step(
                MaskedBatch(shape, layers, sequence, batch_positions).gradient()
            )
            words_seen += len(batch_positions)
    if words_seen:
        yield pa.record_batch({"words": [words_seen], "weights": [optimiser.weights]})


def _average_weights(
    partition_weights: DataFrame, fallback_weights: np.ndarray
) -> np.ndarray:
    """Average the per-partition weights on the executors, weighted by word count."""
    means = (
        partition_weights.selectExpr("words", "posexplode(weights) AS (place, weight)")
        .groupBy("place")
        .agg(F.expr("sum(double(weight) * words) / sum(words) AS weight"))
        .toArrow()
    )
    weights = fallback_weights.copy()
    weights[to_numpy(means["place"])] = to_numpy(means["weight"])
    return weights


def fit_model(
    docs: DataFrame, shape: NetworkShape = NetworkShape(), rounds: int = 3
) -> MaskedModel:
    """Compute word counts and train the network in one pass over the corpus.

    Documents are split into ``rounds`` by hash. In each round, every partition trains a copy of the
    network, and the copies are averaged (McDonald et al., NAACL 2010). The weights therefore depend
    slightly on the partitioning. Null and empty texts do not contribute to training.
    """
    num_suffixes = shape.tokens // 4
    partial_counts = map_texts(
        docs.select("text"),
        partial(_count_words, num_suffixes),
        "word bigint, ending int, n bigint",
        COUNTING_BATCH_BYTES,
    )
    counts = materialize(
        partial_counts.groupBy("word", "ending").agg(F.sum("n").alias("n"))
    )
    top_words = sorted(
        counts.orderBy(F.desc("n"), "word").limit(shape.tokens - num_suffixes).collect()
    )
    token_counts = np.zeros(shape.tokens)
    for suffix_token, total in counts.groupBy("ending").sum("n").collect():
        token_counts[suffix_token] = total
    for token, word in enumerate(top_words, num_suffixes):
        token_counts[[token, word.ending]] += word.n, -word.n

    vocabulary = Vocabulary(
        num_suffixes, np.array([row.word for row in top_words], np.int64)
    )
    weights = shape.initial_weights(token_counts)
    for round_idx in range(rounds):
        train = partial(
            _train_partition,
            shape,
            vocabulary,
            weights,
            _LEARNING_RATE / (round_idx + 1),
        )
        shard = docs.where(F.pmod(F.xxhash64("text"), rounds) == round_idx)
        shard = shard.select(F.make_valid_utf8("text").alias("text"))
        weights = _average_weights(
            shard.mapInArrow(train, "words bigint, weights array<float>"), weights
        )
    return MaskedModel(shape, vocabulary, weights, token_counts, counts)


def _score_texts(shared: Broadcast, docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Compute partial scores without the log-counts of ``rare`` words, which are not broadcast."""
    shape, vocabulary, weights, token_counts, common_words, common_counts = shared.value
    word_ids, hashes, tokens = vocabulary.encode(docs["text"])
    common_idx = find(common_words, hashes)
    log_ratios = np.log(
        np.append(common_counts, 1)[common_idx] / np.maximum(token_counts, 1)[tokens]
    )
    log_probs = log_ratios[word_ids.values]
    layers = shape.unpack(weights)
    sequence, positions = shape.laid_out(
        Ragged(tokens[word_ids.values], word_ids.offsets)
    )
    for start in range(0, len(positions), _BATCH_WORDS):
        chunk = slice(start, start + _BATCH_WORDS)
        log_probs[chunk] += MaskedBatch(
            shape, layers, sequence, positions[chunk]
        ).log_probabilities()
    rare_ids = word_ids.where((common_idx < 0)[word_ids.values])
    yield pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "n_tokens": word_ids.lengths,
            "so_far": Ragged(log_probs, word_ids.offsets).sums(np.float64),
            "rare": Ragged(hashes[rare_ids.values], rare_ids.offsets).to_arrow(),
        }
    )


def _get_most_frequent_words(counts: DataFrame, max_words: int) -> pa.Table:
    """Filter words by the lowest power-of-two count threshold that keeps at most ``max_words``."""
    bucketed = counts.withColumn("level", F.length(F.bin("n")))
    sizes = sorted(bucketed.groupBy("level").count().collect(), reverse=True)
    running_totals = accumulate(size for _, size in sizes)
    top_levels = [
        level for (level, _), total in zip(sizes, running_totals) if total <= max_words
    ]
    return bucketed.where(F.col("level").isin(top_levels)).toArrow().sort_by("word")


def score_documents(
    docs: DataFrame, model: MaskedModel, max_broadcast_words: int = 1 << 19
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``pseudo_log_likelihood`` and ``pseudo_perplexity`` per row.

    The log-likelihood is in nats; lower perplexity means the text is more similar to the corpus.
    Counts for up to ``max_broadcast_words`` frequent words are broadcast and the rest are joined,
    so that limit only affects performance.

    Null texts and texts without words score 0 and have null perplexity. Duplicate rows and rows
    with null ids are preserved, and other columns are ignored.
    """
    common_words = _get_most_frequent_words(model.counts, max_broadcast_words)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.shape, model.vocabulary, model.weights, model.token_counts)
        + (to_numpy(common_words["word"]), to_numpy(common_words["n"]))
    )
    partial_scores = materialize(
        map_texts(
            docs.select(F.col("doc_id").cast("bigint"), "text"),
            partial(_score_texts, broadcast_model),
            "doc_id bigint, n_tokens bigint, so_far double, rare array<bigint>",
        ).withColumn("row", F.monotonically_increasing_id())
    )
    rare_log_counts = (
        partial_scores.select("row", F.explode("rare").alias("word"))
        .join(model.counts, "word", "left")
        .groupBy("row")
        .agg(F.sum(F.ln(F.coalesce("n", F.lit(_UNSEEN_PSEUDOCOUNT)))).alias("rest"))
    )
    return partial_scores.join(rare_log_counts, "row", "left").selectExpr(
        "doc_id",
        "n_tokens",
        "so_far + ifnull(rest, 0) AS pseudo_log_likelihood",
        "exp(try_divide(-pseudo_log_likelihood, n_tokens)) AS pseudo_perplexity",
    )

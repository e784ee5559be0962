"""Jobs that apply each operator, with its production settings, to a directory of corpus tables."""

import os
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spillwatt.llm import (
    decontamination,
    language,
    likelihood,
    packing,
    search,
    sharding,
)
from spillwatt.llm.jaccard.join import jaccard_join
from spillwatt.llm.licenses import scan_licenses
from spillwatt.llm.line_dedup import dedup_lines
from spillwatt.llm.pii import patterns, scan

NUM_SHARDS = 40
SEQUENCE_TOKENS = 2048
_VOCABULARY_FILE = "word_bpe_49k.json"
_RECORD_OVERHEAD_BYTES = 16
_QUANTISATION_STEPS = 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the corpus table stored as ``<name>.parquet`` in ``data_dir``."""
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth embedding by quantised inner product."""
    is_finite_expr = "abs(double(x)) < double('inf')"
    vectors = read_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id",
        f"transform(embedding, x -> if({is_finite_expr}, floor({_QUANTISATION_STEPS} * double(x)), NULL))"
        " AS embedding",
    )
    return search.top_k(vectors.where("vec_id % 100 = 0"), vectors, k=10)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of 40 shards of nearly equal byte size, with identical texts co-located.

    Null text is treated as an empty string.
    """
    manifest = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        f"bigint(ifnull(octet_length(text), 0)) + {_RECORD_OVERHEAD_BYTES} AS size",
        "crc32(ifnull(text, '')) AS text_crc32",
        "unhex(sha2(ifnull(text, ''), 256)) AS digest",
    )
    sharded = sharding.assign_shards(
        manifest, F.col("size"), F.col("digest"), NUM_SHARDS
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def pack(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents with the word-level vocabulary in ``tokenizer_dir``, or in $TOKENIZER_DIR."""
    vocabulary_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], _VOCABULARY_FILE
    )
    packed = packing.pack_documents(docs, vocabulary_path, SEQUENCE_TOKENS)
    return packed.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's checksum and position in the packed 2048-token sequences."""
    return pack(read_table(spark, data_dir, "documents"), tokenizer_dir).drop("ids")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, training on two thirds; the rest are ``held_out``."""
    docs = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "text", "lang", "crc32(string(doc_id)) % 3 <=> 1 AS held_out"
    )
    filters = language.fit_filters(docs.where("NOT held_out"))
    return language.identify_languages(docs, filters).drop("text", "lang")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items each document contains, verbatim or with substituted values."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs, benchmark).drop("text_hash")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the lines in each document that differ from an earlier line by at most one word."""
    deduplicated = dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.selectExpr(
        "doc_id", "size(removed_lines) AS n_removed", "removed_lines", "text"
    )


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the pattern-based ones."""
    docs = read_table(spark, data_dir, "documents")
    pattern_spans = F.filter("spans", lambda span: span.kind.isin(*patterns.KINDS))
    return scan.find_personal_data(docs, scan.fit_model(docs)).select(
        "doc_id",
        *(
            F.expr(
                f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in patterns.KINDS
        ),
        F.sha2(_format_spans(pattern_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by Jaccard similarity of at least 0.75 on five-word shingles."""
    joined = jaccard_join(read_table(spark, data_dir, "documents"))
    return joined.select("doc_id", "n_shingles", "component_id", "n_links")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a model trained on the whole corpus."""
    docs = read_table(spark, data_dir, "documents")
    return likelihood.score_documents(docs, likelihood.fit_model(docs))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licence texts and notices in each document, with their coverage and spans."""
    return scan_licenses(read_table(spark, data_dir, "documents"))

"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the input schema.
Every stage accepts nulls in any column, passes extra columns through, processes texts of any
length without truncation, and handles empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spillwatt.llm import decontamination, jobs, language
from spillwatt.llm.jaccard.join import jaccard_join, keep_group_representatives
from spillwatt.llm.line_dedup import dedup_lines
from spillwatt.session import interim_tables

# Minimum fraction of a text's n-grams that must match its top language for it to be identified.
MIN_LANGUAGE_SCORE = 0.3


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit language filters on the labelled documents and keep texts in a recognised language.

    ``lang`` is overwritten with the prediction. Null texts and texts without letters are dropped;
    duplicate rows are kept. If there is no labelled text, the input is returned unchanged.
    """
    filters = language.fit_filters(docs)
    if not filters.languages:
        return docs
    scored_df = language.identify_languages(
        docs.select(F.struct("*").alias("doc"), "text"), filters
    )
    filtered_df = scored_df.where(F.col("score") >= MIN_LANGUAGE_SCORE)
    return filtered_df.select(
        F.col("doc").withField("lang", filtered_df.lang_pred).alias("doc")
    ).select("doc.*")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, update ``n_chars``, and drop documents that become blank as a result.

    Texts that were already null or empty are kept, as are duplicate rows.
    """
    deduped_df = dedup_lines(docs.select(F.struct("*").alias("doc"), "doc_id", "text"))
    filtered_df = deduped_df.where(
        (F.size("removed_lines") == 0) | F.col("text").rlike(r"\S")
    )
    doc = F.col("doc").withField("text", filtered_df.text)
    doc = doc.withField("n_chars", F.length("text").cast("bigint"))
    return filtered_df.select(doc.alias("doc")).select("doc.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each group of near duplicates.

    Duplicate rows are reduced to one. Texts without words belong to no group and are all kept.
    """
    return keep_group_representatives(docs, jaccard_join(docs, count_links=False))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    leaks_df = decontamination.find_leaks(
        docs, jobs.read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.remove_leaks(docs, leaks_df)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs in chunks, with their positions in the packed sequences.

    A null or empty text yields only the end token ID. Duplicate rows are packed separately.
    """
    return jobs.pack(docs)


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing each result to shared storage."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, packing_stage) = STAGES
    with interim_tables(spark) as store:
        for _, stage in cleaning_stages:
            docs = store(stage(spark, docs, sf_dir))
        # Packing materializes its own output, so it stays valid after the interim tables are dropped.
        return packing_stage(spark, docs, sf_dir)

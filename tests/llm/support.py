"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spillwatt.sources.frames import create_small_dataframe

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = "doc row key size lines text_hash leads repeated leaks found set_id count a.b".split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ta ri vo pe du"
) -> str:
    """Generate a line of random words, determined by the seed."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(text: str, rng: random.Random, num_edits: int) -> str:
    """Apply random word substitutions, insertions and deletions to the text."""
    words = text.split(" ")
    for _ in range(num_edits):
        pos, (num_deleted, num_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[pos : pos + num_deleted] = [f"x{rng.randrange(10**6)}"] * num_inserted
    return " ".join(words)


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang) tuples."""
    records = [dict(zip(("doc_id", "text", "lang"), row)) for row in rows]
    return create_small_dataframe(spark, records, DOCUMENT_SCHEMA).repartition(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each of ``CONFLICTING_COLUMNS`` as a literal column containing its own name."""
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def make_edge_case_rows() -> list[tuple]:
    """Return rows with null, empty, blank and very long texts, duplicate rows and ids, and null ids."""
    duplicate_row = (904, generate_text(904, 30))
    return [
        (900, None),
        (901, ""),
        (902, " \n\t "),
        (903, generate_text(903, 60_000)),
        duplicate_row,
        duplicate_row,
        (905, generate_text(905, 30)),
        (905, generate_text(906, 30)),
        (None, generate_text(907, 30)),
        (None, None),
        (908, "ü" * 50_000),
        (909, "😀 Straße İstanbul ǅ é \x00 \x01 中文"),
    ]


def write_table(data_dir: Path, name: str, **columns: pa.Array | list) -> str:
    """Write a job input table to ``<data_dir>/<name>.parquet`` and return the directory."""
    pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def run_sql(sql: str, data_dir: str, table_name: str) -> pa.Table:
    """Run a DuckDB query against one Parquet table in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
        return conn.sql(sql).to_arrow_table()

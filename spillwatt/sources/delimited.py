"""Parsing and header validation for delimited files with schema drift."""

import hashlib
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SNAKE_CASE_PATTERN = re.compile(r"[a-z][a-z0-9]*(_[a-z0-9]+)*")
_METADATA_COLUMNS = {"file_id", "file_period", "write"}

# Match a field up to the next delimiter outside double quotes.
_FIELD_PATTERN = r'((?:"[^"]*+"|[^\Q%1$s\E])*+)\Q%1$s\E'


def split_fields(line: Column, delimiter: Column) -> Column:
    """Split a line into fields, keeping quotes. The delimiter is one non-alphanumeric character."""
    quote_aware_split = F.regexp_extract_all(
        F.concat(line, delimiter), F.printf(F.lit(_FIELD_PATTERN), delimiter)
    )
    simple_split = F.split(line, F.concat(F.lit("\\"), delimiter))
    return F.when(line.contains('"'), quote_aware_split).otherwise(simple_split)


def unquote(field: Column) -> Column:
    """Remove a field's enclosing quotes and unescape the doubled quotes within them."""
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)


def _strip(text: Column) -> Column:
    return F.regexp_replace(text, r"(?U)\A\s+|\s+\z", "")


def check_headers(files_df: DataFrame) -> DataFrame:
    """Split each ``header_line`` on ``delimiter`` and validate it against ``required_columns``.

    Adds ``names``, ``missing_columns``, ``extra_columns`` and ``valid``. Matching is case-sensitive
    and ignores a byte-order mark, enclosing quotes and surrounding whitespace.
    """
    header = F.regexp_replace(F.ifnull("header_line", F.lit("")), "\\A\ufeff", "")
    header_names = F.transform(
        split_fields(header, F.col("delimiter")),
        lambda field: _strip(unquote(_strip(field))),
    )
    return files_df.withColumn("names", header_names).selectExpr(
        "*",
        "array_except(required_columns, names) AS missing_columns",
        "array_except(array_remove(names, ''), required_columns) AS extra_columns",
        "size(array_except(required_columns, names)) = 0 AS valid",
    )


def stored_name(name: str) -> str:
    """Return the sanitized column name used to store a header field.

    Snake-case names are unchanged unless they collide with a metadata column. All others are
    normalized and suffixed with a hash of the original, because Spark resolves names
    case-insensitively and misinterprets some punctuation.
    """
    if _SNAKE_CASE_PATTERN.fullmatch(name) and name not in _METADATA_COLUMNS:
        return name
    tokens = re.findall("[a-z0-9]+", name.lower())
    return (
        f"{'_'.join(['col', *tokens])}__{hashlib.sha256(name.encode()).hexdigest()[:8]}"
    )


def read_delimited(
    spark: SparkSession,
    paths: Sequence[str],
    header_names: Sequence[str],
    delimiter: str,
    base_path: str | None = None,
    header: bool = True,
) -> DataFrame:
    """Read files that share ``header_names`` into string columns.

    Spark binds CSV fields by position, so each distinct header needs a separate call. Blank lines
    and lines with the wrong field count are dropped, and empty fields become null. For duplicate
    column names, the first occurrence is kept. ``base_path`` enables partition discovery for
    ``name=value`` directories. Use ``header=False`` for part files that have no header row.
    """
    columns_by_position = {
        header_names.index(name): stored_name(name) for name in header_names if name
    }
    columns = [
        columns_by_position.get(position, f"_unused_{position}")
        for position in range(len(header_names))
    ]
    df = spark.read.options(
        sep=delimiter,
        header=header,
        escape='"',
        mode="DROPMALFORMED",
        # Column pruning would stop the parser from detecting rows with the wrong field count.
        columnPruning=False,
        **({"basePath": base_path} if base_path else {}),
    ).csv(list(paths), schema=", ".join(f"`{column}` string" for column in columns))
    return df.drop(*(set(columns) - set(columns_by_position.values())))

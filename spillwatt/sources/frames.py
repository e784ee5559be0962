"""Helpers for building DataFrames with a given schema."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], schema_or_ddl: StructType | str
) -> DataFrame:
    """Create a small DataFrame from dicts; missing keys become null and extra keys are ignored.

    Converting through Arrow embeds the rows in the query plan with a known size, so using the
    DataFrame does not start Python workers.
    """
    schema = (
        StructType.fromDDL(schema_or_ddl)
        if isinstance(schema_or_ddl, str)
        else schema_or_ddl
    )
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def select_string_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns``, adding any that are missing from ``df`` as null string columns."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            c if c in existing_columns else f"CAST(NULL AS STRING) AS {c}"
            for c in columns
        )
    )

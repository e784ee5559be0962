"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from decimal import Decimal
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from spillwatt.operators.samples import read_curtailment_samples
from spillwatt.sources.datasets import CURTAILMENT_COLUMNS, WIND, Dataset
from spillwatt.sources.frames import create_small_dataframe
from spillwatt.sources.tables import SCHEMAS

HEADER = ";".join(CURTAILMENT_COLUMNS)


def sample(
    id_ons, time, generation="0", reference=None, final=None, reason=None, **overrides
) -> dict:
    """Build a staged curtailment row."""
    return {
        "id_ons": id_ons,
        "din_instante": time,
        "val_geracao": generation,
        "val_geracaoreferencia": reference,
        "val_geracaoreferenciafinal": final,
        "cod_razaorestricao": reason,
        "file_period": (time or "2026-03")[:7],
        **overrides,
    }


def make_curtailed_sample(
    id_ons, time, mwh: float, made: float = 0, reason: str = "ENE", **overrides
) -> dict:
    """Build a half-hour sample with ``mwh`` MWh curtailed and ``made`` MWh generated."""
    return sample(
        id_ons,
        time,
        f"{2 * made:g}",
        f"{2 * (made + mwh):g}",
        None,
        reason,
        **overrides,
    )


def reading(series: str, time: str, value: float, **overrides) -> dict:
    """Build a subsystem series row, defaulting to the north-east (NE) subsystem."""
    fields = {"series_name": series, "din_instante": time, "val_medida": str(value)}
    return {"id_subsistema": "NE", **fields, **overrides}


def make_stake(stake_id: int, ceg: str, cnpj: str, percent: int | str) -> dict:
    """Build a plant ownership row."""
    return {
        "stake_id": stake_id,
        "ceg": ceg,
        "cnpj": cnpj,
        "ownership_pct": Decimal(percent),
    }


def archive(*versions: tuple[str, str, Iterable[Mapping]]) -> dict[str, list[dict]]:
    """Build the two wind file archive tables from (period, publication date, rows) tuples."""
    files, lines = [], []
    for file_id, (period, published_on, rows) in enumerate(versions):
        metadata = {
            "file_url": f"version {file_id}",
            "published_at": datetime.fromisoformat(published_on),
        }
        files.append(
            {
                "file_id": file_id,
                "dataset": WIND.name,
                "file_period": period,
                **metadata,
            }
            | {"header_line": HEADER, "crlf": False}
        )
        numbered_lines = enumerate(map(csv_line, rows))
        lines += [
            {"file_id": file_id, "line_id": n, "line_text": text}
            for n, text in numbered_lines
        ]
    return {"published_files": files, "published_lines": lines}


def csv_line(row: Mapping, columns: Iterable[str] = CURTAILMENT_COLUMNS) -> str:
    """Serialize a row as a semicolon-delimited line of a published file."""
    return ";".join(row.get(column) or "" for column in columns)


def create_input_df(
    spark: SparkSession, table: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with the schema of the given input table."""
    return create_small_dataframe(spark, rows, SCHEMAS[table])


class FakeStaging:
    """In-memory staging area that serves the given rows, keyed by table name."""

    def __init__(self, spark: SparkSession, **tables: Iterable[Mapping]):
        self._frames = {
            name: create_input_df(spark, name, rows) for name, rows in tables.items()
        }

    def staged(self, dataset: Dataset) -> DataFrame | None:
        return self._frames.get(dataset.table)


def create_wind_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Create a DataFrame of wind samples in the format the operators expect."""
    return read_curtailment_samples(FakeStaging(spark, curtailment_wind=rows))


@cache
def arrow_schema(table: str) -> pa.Schema:
    """Return an input table's Arrow schema via DuckDB, whose type names nearly match Spark's."""
    ddl = SCHEMAS[table].replace("_ntz", "").replace("array<string>", "string[]")
    ddl = ddl.translate(str.maketrans("<>", "()", ":"))
    with duckdb.connect() as conn:
        conn.execute(f"CREATE TABLE shape ({ddl})")
        return conn.sql("FROM shape").to_arrow_table().schema


def add_parquet_file(folder: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Add one Parquet file to an input table."""
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(
        pa.Table.from_pylist(list(rows), arrow_schema(table)), table_dir / file_name
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables, leaving unspecified ones empty."""
    for name in SCHEMAS:
        add_parquet_file(folder, name, tables.get(name, []))
    return str(folder)


@cache
def _connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    conn = duckdb.connect()
    for name in SCHEMAS:
        path = Path(folder) / f"{name}.parquet"
        file_pattern = path / "*.parquet" if path.is_dir() else path
        conn.execute(f"CREATE VIEW {name} AS FROM '{file_pattern}'")
    return conn


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run DuckDB SQL over a folder of input tables."""
    with _connect_duckdb(folder).cursor() as cursor:
        return cursor.sql(sql).to_arrow_table()


def start_jobs(
    spark: SparkSession, jobs: Mapping[str, Callable], folder: str
) -> dict[str, Future]:
    """Run jobs in a thread pool, since query planning dominates run time on small tables."""

    def collect_result(job: Callable) -> pa.Table:
        return job(spark, folder).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(collect_result, job) for name, job in jobs.items()}


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so floating-point error cannot reorder rows."""
    sort_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields.sort(key=lambda field: (pa.types.is_floating(field.type), field.name))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match in any order, within floating-point tolerance."""
    assert {f.name: f.type for f in actual.schema} == {
        f.name: f.type for f in expected.schema
    }
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            for n, pair in enumerate(
                zip(actual[name].to_pylist(), expected[name].to_pylist())
            ):
                assert _values_match(*pair), [
                    table.slice(n, 1).to_pylist() for table in (actual, expected)
                ]

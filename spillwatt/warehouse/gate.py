"""Data quality checks on each staged period, optionally enforced before a refresh publishes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillwatt.operators import audits, plants
from spillwatt.operators.samples import IDENTITY_COLUMNS, PLANT_KEYS
from spillwatt.session import materialize
from spillwatt.sources.datasets import MART_DATASETS
from spillwatt.sources.frames import create_small_dataframe, select_string_columns
from spillwatt.warehouse.layout import Warehouse

_INPUT_COLUMNS = (
    "file_period",
    "id_ons",
    *IDENTITY_COLUMNS,
    "din_instante",
    "val_geracao",
)
_COUNT_COLUMNS = (
    "row_count",
    "missing_ids",
    "bad_times",
    "bad_numbers",
    "unresolved_rows",
)


@dataclass(frozen=True)
class Gate:
    """Percentage thresholds for staged periods, checked against the ``register`` of current plants.

    A period needs at least ``floor_pct`` of its dataset's mean row count. Missing or invalid IDs,
    timestamps and generation values may each affect at most ``nulls_pct`` of its rows, and at most
    ``unresolved_pct`` may reference an unknown plant.
    """

    register: DataFrame
    floor_pct: int = 50
    nulls_pct: int = 5
    unresolved_pct: int = 25

    def periods(self, warehouse: Warehouse) -> DataFrame:
        """Return counts and ``failed_checks`` per staged dataset and period, including empty ones."""
        staged_periods = [
            {"dataset": dataset.name, "file_period": period}
            for dataset in MART_DATASETS
            for period in warehouse.staging(dataset).notes()
        ]
        counts = create_small_dataframe(
            warehouse.spark, staged_periods, "dataset string, file_period string"
        ).join(self._counts(warehouse), ["dataset", "file_period"], "left")
        failure_conditions = {
            "nulls": f"""100 * greatest(missing_ids, bad_times, bad_numbers)
                         > {self.nulls_pct} * row_count""",
            "referential": f"100 * unresolved_rows > {self.unresolved_pct} * row_count",
            "row_floor": f"""row_count = 0 OR 100 * row_count * count(*) OVER (PARTITION BY dataset)
                             < {self.floor_pct} * sum(row_count) OVER (PARTITION BY dataset)""",
        }
        check_exprs = [
            F.when(F.expr(condition), name)
            for name, condition in failure_conditions.items()
        ]
        failed_checks = F.array_compact(F.array(check_exprs))
        return counts.fillna(0, _COUNT_COLUMNS).withColumn(
            "failed_checks", failed_checks
        )

    def _counts(self, warehouse: Warehouse) -> DataFrame:
        """Count rows and defects per period in one scan, which also feeds registry matching."""
        df = select_string_columns(
            create_small_dataframe(warehouse.spark, [], "source string"),
            ["source", *_INPUT_COLUMNS],
        )
        for dataset in MART_DATASETS:
            if (staged := warehouse.staged(dataset)) is not None:
                df = df.union(
                    select_string_columns(staged, _INPUT_COLUMNS).select(
                        F.lit(dataset.name), *_INPUT_COLUMNS
                    )
                )
        keys = [*PLANT_KEYS, *IDENTITY_COLUMNS, "file_period"]
        counts = materialize(audits.count_defects(df, keys))
        matches = plants.match_to_registry(counts, self.register)
        unresolved_expr = (
            "if(method IS NOT NULL AND registry_ceg IS NULL, row_count, 0)"
        )
        return (
            counts.join(matches, PLANT_KEYS, "left")
            .withColumn("unresolved_rows", F.expr(unresolved_expr))
            .groupBy(F.col("source").alias("dataset"), "file_period")
            .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        )

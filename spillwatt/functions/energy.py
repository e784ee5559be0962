"""Column expressions for curtailment: energy a plant could have produced but was ordered not to."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from spillwatt.functions.numeric import as_column, safe_divide
from spillwatt.functions.parsing import is_non_empty, number


@dataclass(frozen=True)
class MeasureColumns:
    """Names of the string columns used to compute curtailment. Measures are in average MW."""

    generation: str = "val_geracao"
    reference: str = "val_geracaoreferencia"
    final_reference: str = "val_geracaoreferenciafinal"
    reason: str = "cod_razaorestricao"


OPERATOR_COLUMNS = MeasureColumns()


def generation_mw(columns: MeasureColumns = OPERATOR_COLUMNS) -> Column:
    """Return actual output, or 0 if unparseable. Negative when an idle plant draws power."""
    return F.coalesce(number(columns.generation), F.lit(0.0))


def baseline_mw(columns: MeasureColumns = OPERATOR_COLUMNS) -> Column:
    """Return potential output: the final reference (even if 0), else the provisional, else 0."""
    return F.coalesce(
        number(columns.final_reference), number(columns.reference), F.lit(0.0)
    )


def baseline_origin(columns: MeasureColumns = OPERATOR_COLUMNS) -> Column:
    """Return the source used by :func:`baseline_mw`: ``final``, ``reference`` or ``none``."""
    return (
        F.when(number(columns.final_reference).isNotNull(), "final")
        .when(number(columns.reference).isNotNull(), "reference")
        .otherwise("none")
    )


def curtailed_mwh(
    hours: Column | float, columns: MeasureColumns = OPERATOR_COLUMNS
) -> Column:
    """Return the energy curtailed in a sample lasting ``hours``; never null or negative.

    A shortfall counts only when a restriction reason is recorded. It is clamped at zero per sample
    so that output above the baseline cannot offset other samples in a sum.
    """
    shortfall = F.greatest(baseline_mw(columns) - generation_mw(columns), F.lit(0.0))
    return F.when(is_non_empty(columns.reason), shortfall * hours).otherwise(0.0)


def curtailment_rate(
    curtailed: Column | str = "curtailed_mwh",
    observed: Column | str = "gen_observed_mwh",
) -> Column:
    """Return curtailed / potential energy, unclamped; null unless potential energy is positive."""
    curtailed = as_column(curtailed)
    return safe_divide(curtailed, curtailed + as_column(observed))

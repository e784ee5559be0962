"""Data-quality checks on the mart, all evaluated in one pass."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from spillwatt.errors import QualityError
from spillwatt.sources.frames import create_small_dataframe


@dataclass(frozen=True)
class Check:
    """A data-quality check that counts the rows matching a SQL ``condition``.

    The check passes when no rows match or, if ``wanted`` is set, only when at least one does.
    Rows where the condition is null are not counted. ``counted`` labels the count in the result.
    """

    name: str
    condition: str
    counted: str
    wanted: bool = False


NON_EMPTY = Check("non_empty", "true", "rows", wanted=True)
RATE_IN_RANGE = Check(
    "rate_in_0_1", "curtailment_rate NOT BETWEEN 0 AND 1", "rows out of range"
)
ENERGY_NOT_NEGATIVE = Check(
    "curtailed_non_negative", "curtailed_mwh < 0", "negative rows"
)
ID_PRESENT = Check("id_ons_present", "coalesce(id_ons, '') = ''", "null ids")
MONTH_FORMAT = Check(
    "month_format", r"NOT month RLIKE r'\A\d{4}-\d{2}\z'", "malformed months"
)
SOURCE_VALID = Check(
    "source_valid", "source NOT IN ('wind', 'solar')", "invalid sources"
)

MART_CHECKS = (
    NON_EMPTY,
    RATE_IN_RANGE,
    ENERGY_NOT_NEGATIVE,
    ID_PRESENT,
    MONTH_FORMAT,
    SOURCE_VALID,
)


def evaluate_checks(df: DataFrame, checks: Sequence[Check] = MART_CHECKS) -> DataFrame:
    """Return one row per check, passed or failed, with columns ``name``, ``ok`` and ``detail``."""
    result_structs = []
    for check in checks:
        match_count = F.expr(f"count_if({check.condition})")
        result_structs.append(
            F.struct(
                F.lit(check.name).alias("name"),
                (match_count > 0 if check.wanted else match_count == 0).alias("ok"),
                F.format_string("%d %s", match_count, F.lit(check.counted)).alias(
                    "detail"
                ),
            )
        )
    return df.agg(F.array(*result_structs).alias("outcomes")).selectExpr(
        "inline(outcomes)"
    )


@dataclass(frozen=True)
class CheckResults:
    """The collected results of all checks on one table."""

    outcomes: list[Row]

    @property
    def failed(self) -> list[str]:
        """Names of the failed checks, sorted alphabetically."""
        return sorted(outcome.name for outcome in self.outcomes if not outcome.ok)

    def __str__(self) -> str:
        violations = [
            f"{outcome.name} ({outcome.detail})"
            for outcome in self.outcomes
            if not outcome.ok
        ]
        return (
            f"failed checks: {', '.join(violations)}"
            if violations
            else "all checks passed"
        )

    def require(self) -> None:
        """Raise a single ``QualityError`` listing all failed checks, if there are any."""
        if self.failed:
            raise QualityError(str(self))

    def as_frame(self, spark: SparkSession) -> DataFrame:
        """Return the results in the :func:`evaluate_checks` schema without rerunning the checks."""
        records = map(Row.asDict, self.outcomes)
        return create_small_dataframe(
            spark, records, "name string, ok boolean, detail string"
        )


def run_checks(df: DataFrame, checks: Sequence[Check] = MART_CHECKS) -> CheckResults:
    """Run all checks eagerly and return the collected results."""
    return CheckResults(evaluate_checks(df, checks).collect())

"""Error metrics for evaluating models on held-out data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Evaluation:
    """Mean errors of a model and a naive baseline; both are ``None`` if there are no cases."""

    metric: str
    cases: int
    model_error: float | None
    naive_error: float | None


EVALUATION_SCHEMA = (
    "metric string, cases bigint, model_error double, naive_error double"
)


def _evaluate(
    df: DataFrame, metric: str, power: int, label_col: str, *prediction_cols: str
) -> Evaluation:
    errors = [
        f"avg(pow(abs({col} - double({label_col})), {power}))"
        for col in prediction_cols
    ]
    valid_df = df.dropna(subset=[label_col, *prediction_cols])
    return Evaluation(metric, *valid_df.selectExpr("count(*)", *errors).first())


def mean_squared_error(
    df: DataFrame, label_col: str, model_col: str, naive_col: str
) -> Evaluation:
    """Compute the model and baseline MSE over rows with a label and both predictions."""
    return _evaluate(df, "mean squared error", 2, label_col, model_col, naive_col)


def mean_absolute_error(
    df: DataFrame, label_col: str, model_col: str, naive_col: str
) -> Evaluation:
    """Compute the model and baseline MAE over rows with a label and both predictions."""
    return _evaluate(df, "mean absolute error", 1, label_col, model_col, naive_col)

"""Infer whether a bond is tax-favoured infrastructure debt when its offer has no flag.

The order of precedence is the bond's own flag, a flag on an earlier offer of the same bond, and
finally a regularised logistic regression on the bond's terms and its issuer's plants.
Cross-validation grouped by issuer measures how well the model's deviation from the base rate of
favoured bonds generalises to unseen issuers. The model is then fitted on all labelled bonds, and
its predictions are shrunk towards the base rate accordingly.
"""

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillwatt.functions.parsing import parse_company_id
from spillwatt.models.evaluation import Evaluation, mean_squared_error
from spillwatt.operators.finance import with_bond_id
from spillwatt.operators.joins import get_latest_per_key, union_by_name
from spillwatt.session import materialize, run_concurrently

_NUM_FOLDS = 4

# Favoured bonds finance a project: they tend to be long-dated, secured, and issued by plant owners
# around the time a plant is commissioned. Missing values are imputed as 0.
_FEATURES = (
    "least(datediff(maturity, issue_date) / 365.25D, 30) * int(maturity > issue_date)",
    "int(maturity IS NULL OR issue_date IS NULL)",
    "year(issue_date) - 2020",
    "log1p(greatest(double(volume), 0))",
    "int(size(guarantees) > 0)",
    "log1p(owned_mw)",
    "try_divide(renewable_mw, owned_mw)",
    "int(issue_date <= add_months(last_start, 24))",
)


def _aggregate_issuer_capacity(stakes: DataFrame, plants: DataFrame) -> DataFrame:
    owned_mw = "greatest(double(capacity_mw * ownership_pct / 100), 0)"
    return (
        stakes.join(plants, "ceg")
        .groupBy("cnpj")
        .agg(
            F.expr(f"sum({owned_mw}) AS owned_mw"),
            F.expr(
                f"sum({owned_mw}) FILTER (WHERE plant_type IN ('EOL', 'UFV')) AS renewable_mw"
            ),
            F.expr("max(commercial_op_date) AS last_start"),
        )
    )


def _build_bond_features(
    offers: DataFrame, stakes: DataFrame, plants: DataFrame
) -> DataFrame:
    latest_flag = "max_by(lei12431_flag, offer_id) FILTER (WHERE lei12431_flag IS NOT NULL) AS known"
    bonds = get_latest_per_key(
        with_bond_id(offers), ["bond_id"], ["offer_id"], F.expr(latest_flag)
    )
    features = ", ".join(f"zeroifnull(double({feature}))" for feature in _FEATURES)
    return (
        bonds.withColumn("cnpj", parse_company_id())
        .join(_aggregate_issuer_capacity(stakes, plants), "cnpj", "left")
        .selectExpr(
            "offer_id",
            "isin",
            "cnpj",
            "lei12431_flag",
            "known",
            f"array({features}) AS terms",
            f"pmod(xxhash64(coalesce(cnpj, bond_id)), {_NUM_FOLDS}) AS fold",
        )
    )


def _fit_and_score(training: DataFrame, bonds: DataFrame) -> DataFrame:
    """Fit on ``training``; add the base rate (``naive``) and model probability (``modelled``)."""
    base_rate = training.selectExpr("avg(label)").first()[0]
    bonds = bonds.withColumn("naive", F.lit(0.5 if base_rate is None else base_rate))
    if base_rate in (None, 0, 1):
        return bonds.withColumn("modelled", F.col("naive"))
    regression = LogisticRegression(regParam=0.05, tol=1e-4, probabilityCol="chances")
    probability = vector_to_array("chances")[1].alias("modelled")
    return regression.fit(training).transform(bonds).select(*bonds.columns, probability)


def tag(
    offers: DataFrame, stakes: DataFrame, plants: DataFrame
) -> tuple[DataFrame, Evaluation]:
    """Tag each bond with ``favoured``, its ``probability`` and the ``basis`` for the tag.

    ``basis`` is ``declared``, ``earlier_offer``, ``model``, or ``base_rate`` if cross-validation
    gives the model zero weight. Also return the cross-validated errors of the model and base rate.
    """
    bonds = materialize(_build_bond_features(offers, stakes, plants)).withColumns(
        {"features": array_to_vector("terms"), "label": F.col("known").cast("double")}
    )
    labelled_df = bonds.where("known IS NOT NULL")
    splits = [
        (labelled_df.where(f"fold <> {n}"), labelled_df.where(f"fold = {n}"))
        for n in range(_NUM_FOLDS)
    ]
    *fold_predictions, scored_df = run_concurrently(
        offers.sparkSession,
        [partial(_fit_and_score, *split) for split in [*splits, (labelled_df, bonds)]],
    )
    holdout_df = materialize(
        union_by_name(fold_predictions).select("label", "modelled", "naive")
    )
    slope = "try_divide(sum((label - naive) * (modelled - naive)), sum(pow(modelled - naive, 2)))"
    model_weight = min(max(holdout_df.selectExpr(slope).first()[0] or 0.0, 0.0), 1.0)
    probability = f"coalesce(label, naive + {model_weight}D * (modelled - naive))"
    tags = scored_df.selectExpr(
        "offer_id",
        "isin",
        "cnpj",
        "lei12431_flag",
        f"{probability} > 0.5 AS favoured",
        f"{probability} AS probability",
        f"""CASE WHEN lei12431_flag IS NOT NULL THEN 'declared'
                 WHEN known IS NOT NULL THEN 'earlier_offer'
                 ELSE '{"model" if model_weight else "base_rate"}' END AS basis""",
    )
    return tags, mean_squared_error(holdout_df, "label", "modelled", "naive")

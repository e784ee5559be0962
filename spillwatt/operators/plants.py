"""The regulator's plant registry and entity resolution of the operator's plants against it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillwatt.functions.parsing import normalize_name, parse_plant_code
from spillwatt.functions.periods import month_label, month_start
from spillwatt.operators.joins import get_latest_per_key, join_lookup
from spillwatt.operators.samples import (
    IDENTITY_COLUMNS,
    PLANT_KEYS,
    filter_identified,
    timed,
)
from spillwatt.operators.similarity import find_fuzzy_matches
from spillwatt.session import materialize


def get_current_plants(entries: DataFrame) -> DataFrame:
    """Return the latest registry entry for each valid plant code, with its ``entries`` count."""
    valid_entries = entries.where(parse_plant_code().isNotNull())
    return get_latest_per_key(
        valid_entries, ["ceg"], ["entry_id"], F.expr("count(*) AS entries")
    )


def _aggregate_plant_attributes(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the maximum name, code and state for each key."""
    # Deduplicate first so that the sort aggregate required for strings does not sort every sample.
    # The optimizer would discard a plain distinct() before max() as redundant.
    distinct_attributes = (
        samples.groupBy(*keys, *IDENTITY_COLUMNS).count().where("count > 0")
    )
    return distinct_attributes.groupBy(*keys).agg(
        F.expr("max(nom_usina) AS plant_name"),
        F.expr("max(ceg) AS ceg"),
        F.expr("max(id_estado) AS uf"),
    )


def build_attribute_history(samples: DataFrame) -> DataFrame:
    """Build a monthly SCD Type 2 history of plant attributes, each version valid until the next."""
    samples_with_month = timed(filter_identified(samples)).withColumn(
        "month", month_start("sample_time")
    )
    window_sql = "OVER (PARTITION BY source, id_ons ORDER BY month)"
    attributes_sql = "struct(plant_name, ceg, uf)"
    versions = (
        _aggregate_plant_attributes(samples_with_month, [*PLANT_KEYS, "month"])
        .selectExpr(
            "*", f"{attributes_sql} <=> lag({attributes_sql}) {window_sql} AS unchanged"
        )
        .where("NOT unchanged")
        .withColumn("valid_from", month_label("month"))
    )
    return versions.selectExpr(
        *PLANT_KEYS,
        f"row_number() {window_sql} AS version_no",
        "plant_name",
        "ceg",
        "uf",
        "valid_from",
        f"lead(valid_from) {window_sql} AS valid_to",
    )


def match_to_registry(samples: DataFrame, plants: DataFrame) -> DataFrame:
    """Resolve each sampled plant to a ``registry_ceg`` by code, falling back to name and state.

    ``method`` is ``ceg``, ``name``, ``ambiguous`` (multiple name matches) or ``none``. The plant's
    ``uf`` and normalized name (``plain``) are included for :func:`find_name_candidates`.
    """
    sampled_plants = _aggregate_plant_attributes(
        filter_identified(samples), PLANT_KEYS
    ).select(*PLANT_KEYS, "ceg", "uf", normalize_name("plant_name").alias("plain"))
    # Aggregate duplicate names first so that a common name cannot fan out the join.
    name_counts = (
        _get_name_lookup(plants)
        .groupBy("uf", "plain")
        .agg(F.expr("count(*) AS namesakes"), F.expr("min(ceg) AS by_name"))
    )
    code_matches = join_lookup(
        sampled_plants, plants.selectExpr("ceg", "ceg AS by_code"), ["ceg"], "left"
    )
    return join_lookup(code_matches, name_counts, ["uf", "plain"], "left").selectExpr(
        *PLANT_KEYS,
        """CASE WHEN by_code IS NOT NULL THEN 'ceg' WHEN namesakes = 1 THEN 'name'
                WHEN namesakes > 1 THEN 'ambiguous' ELSE 'none' END AS method""",
        "coalesce(by_code, if(namesakes = 1, by_name, NULL)) AS registry_ceg",
        "uf",
        "plain",
    )


def _get_name_lookup(plants: DataFrame) -> DataFrame:
    """Return the registry entries with a non-null state and normalized name."""
    entries = plants.select(
        "uf", normalize_name("plant_name").alias("plain"), "ceg", "plant_name"
    )
    return entries.dropna(subset=["uf", "plain"])


def find_name_candidates(
    matches: DataFrame, plants: DataFrame, max_candidates: int = 3
) -> DataFrame:
    """Find each unmatched plant's closest registry names in its state, within edit distance 2."""
    unmatched = materialize(
        matches.where("method = 'none'").select(*PLANT_KEYS, "uf", "plain")
    )
    # Ties are broken by lowest code, so only a name's first max_candidates entries can qualify.
    entries = materialize(
        _get_name_lookup(plants)
        .selectExpr("*", "row_number() OVER (PARTITION BY uf, plain ORDER BY ceg) AS n")
        .where(f"n <= {max_candidates}")
    )
    rank_sql = (
        "row_number() OVER (PARTITION BY uf, probe ORDER BY distance, ceg) AS position"
    )
    top_candidates = (
        find_fuzzy_matches(unmatched, entries, block="uf", text="plain")
        .join(entries.withColumnRenamed("plain", "target"), ["uf", "target"])
        .selectExpr("*", "probe AS plain", rank_sql)
        .where(f"position <= {max_candidates}")
    )
    return join_lookup(unmatched, top_candidates, ["uf", "plain"]).selectExpr(
        *PLANT_KEYS,
        "position",
        "ceg AS registry_ceg",
        "plant_name AS registry_name",
        "distance",
    )

"""Incrementally update the plant dimension from registry entries."""

from pyspark.sql import DataFrame

from spillwatt.operators.plants import get_current_plants
from spillwatt.warehouse.layout import Warehouse


def upsert_plants(warehouse: Warehouse, entries: DataFrame) -> DataFrame:
    """Upsert registry entries into the plant dimension and return the updated dimension.

    Entries are stored by ``entry_id``, and each affected CEG code is recomputed from its history.
    Batches may therefore arrive out of order, overlap or be replayed.
    """
    history = warehouse.table("plant_register")
    dimension = warehouse.table("dim_plant")
    history.upsert(entries, ["entry_id"])
    affected_history = history.read().join(
        entries.select("ceg").distinct(), "ceg", "left_semi"
    )
    dimension.upsert(get_current_plants(affected_history), ["ceg"])
    return dimension.read()

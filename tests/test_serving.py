"""Tests for the persisted star schema and the outputs served from it."""

import json
from pathlib import Path

from spillwatt.crosscheck import get_query
from spillwatt.plans.serving import jobs
from spillwatt.warehouse import views
from spillwatt.warehouse.layout import Warehouse
from tests.support import assert_same_rows, run_sql, make_stake, write_tables


def test_rebuild_is_idempotent_and_tables_are_readable_in_new_session(
    spark, warehouse, messy_tables
):
    first_build = jobs.warehouse_build(spark, messy_tables, warehouse.root).toArrow()
    assert_same_rows(
        jobs.warehouse_build(spark, messy_tables, warehouse.root).toArrow(), first_build
    )
    new_session = spark.newSession()
    table_names = views.register_tables(Warehouse(new_session, warehouse.root))
    assert sorted(table_names) == sorted(first_build["table_name"].to_pylist())
    for job in ("plant_monthly", "plant_monthly_extended"):
        expected = run_sql(get_query(job), messy_tables)
        stored_df = new_session.table("mart_plant_monthly").select(
            *expected.column_names
        )
        assert_same_rows(stored_df.toArrow(), expected)


def test_export_replaces_previous_version_and_preserves_nulls_and_accents(
    spark, warehouse, tmp_path
):
    for name in ("Antiga", "Geração"):
        owners = [make_stake(1, "C", "1", 50) | {"razao_social": name}]
        input_dir = write_tables(tmp_path / name, plant_owners=owners)
        assert (
            jobs.company_cards_json(spark, input_dir, warehouse.root)
            .first()
            .razao_social
            == name
        )
    pointer_path = f"{warehouse.root}/exports/company_cards/current.json"
    current_export = json.loads(warehouse.storage.first_line(pointer_path))
    part_files = Path(current_export["folder"].removeprefix("file:")).glob("part-*")
    assert "".join(file.read_text() for file in part_files) == (
        '{"cnpj":"1","razao_social":"Geração","bond_debt":0.00,"leverage":null,"coverage":null,'
        '"flagged_facts_12m":0,"monthly":[],"plants":[{"ceg":"C","plant_name":null,'
        '"ownership_pct":50.0,"curtailed_gwh":0.0}],"maturities":[]}\n'
    )

"""Tests for the JSON report and the SQL views."""

import json
from datetime import datetime
from pathlib import Path

from spillwatt.crosscheck import get_query
from spillwatt.plans.mart.jobs import sql_views
from spillwatt.plans.reports import jobs
from tests.support import run_sql, sample, to_sorted_tuples, write_tables


def written(output_dir: Path) -> str:
    return (output_dir / "report.json").read_text(encoding="utf-8")


def test_report_has_ordered_sections_and_matches_written_file(
    spark, messy_tables, tmp_path
):
    def query_section(query_name, columns, order_by="position"):
        query = f"SELECT {columns} FROM ({get_query(query_name)}) ORDER BY {order_by}"
        return run_sql(query, messy_tables).to_pylist()

    report = (
        jobs.report_json(spark, messy_tables, tmp_path).first().asDict(recursive=True)
    )
    assert json.loads(written(tmp_path)) == report
    assert '"É"' in written(tmp_path)
    assert (
        datetime.strptime(report.pop("generated"), "%Y-%m-%d %H:%M") <= datetime.now()
    )
    assert report == {
        "range": query_section(
            "kpi_totals", "first_month AS start, last_month AS end", "1"
        )[0],
        "unit": "GWh",
        "kpi": query_section("kpi_totals", "wind, solar, total, rate_pct", "1")[0],
        "monthly": query_section("monthly_trend", "*", "month NULLS LAST"),
        "subsystem": query_section("subsystem_breakdown", "name, wind, solar"),
        "reasons": query_section("reason_breakdown", "code, wind, solar"),
        "states": query_section("top_states", "uf, name, total"),
    }


def test_empty_report_overwrites_previous_file_and_preserves_nulls(
    spark, empty_tables, tmp_path
):
    (tmp_path / "report.json").write_text("{}")
    jobs.report_json(spark, empty_tables, tmp_path)
    report = json.loads(written(tmp_path))
    assert report["range"] == {"start": None, "end": None}
    assert report["kpi"] == {"wind": 0.0, "solar": 0.0, "total": 0.0, "rate_pct": None}
    assert [
        report[section] for section in ("monthly", "subsystem", "reasons", "states")
    ] == [[]] * 4


def test_total_is_rounded_after_summing_and_ranking_uses_mwh(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        curtailment_wind=[sample("B", "2026-03-01", "1753", "2000", None, "ENE")],
        curtailment_solar=[sample("C", "2026-03-01", "0", "280", None, "ENE")],
    )
    assert jobs.kpi_totals(spark, input_dir).first()[:3] == (0.1, 0.1, 0.3)
    assert jobs.reason_totals(spark, input_dir).first().total == 0.2
    columns = ("position", "id_ons", "curtailed_gwh", "curtailment_pct")
    ranking = to_sorted_tuples(jobs.top_plants(spark, input_dir), *columns)
    assert ranking == [(1, "C", 0.1, 100), (2, "B", 0.1, 12.4)]


def test_sql_views_support_ad_hoc_queries(spark, messy_tables):
    sql = """SELECT (SELECT count(*) FROM staged_generation_hourly),
                    (SELECT count(DISTINCT source) FROM mart_plant_monthly)"""
    assert sql_views(spark, messy_tables, sql=sql).first() == (770, 2)

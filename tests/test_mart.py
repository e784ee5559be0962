"""Tests for building, validating, publishing and incrementally merging the mart."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from spillwatt.errors import MissingDataError, QualityError
from spillwatt.operators import mart, quality
from spillwatt.plans.mart import jobs
from spillwatt.sources.frames import create_small_dataframe
from spillwatt.warehouse.incremental import StagedBatch, merge_batch
from tests.support import FakeStaging, sample, to_sorted_tuples, write_tables

WIND_SAMPLES = [
    sample("A", "2026-02-28 23:30:00", "8", "20", None, "ENE"),
    sample("A", "2026-03-01 00:00:00", "8", "20", "0", "ENE"),
    sample("A", "2026-03-01 00:30:00", "n/a", "20", "1,5", "CNF"),
    sample(None, "2026-03-01 00:00:00", "0", "400", None, "REL"),
]
SOLAR_SAMPLES = [
    sample("A", "2026-03-01 12:00:00", "4", "16", None, "XXX"),
    sample("B", "2026-03-01 00:00:00", "0", "0"),
]
NEGATIVE_GENERATION_SAMPLE = sample("C", "2026-03-01 00:00:00", "-4", "8", None, "ENE")
GENERATION = [
    sample("A", "2026-03-01 00:00:00", "7"),
    sample("A", "2026-03-01 01:00:00", None),
    sample("Z", "2026-03-01 00:00:00", "9"),
]


def staged(spark, wind=WIND_SAMPLES, solar=SOLAR_SAMPLES, generation=GENERATION):
    return FakeStaging(
        spark,
        curtailment_wind=wind,
        curtailment_solar=solar,
        generation_hourly=generation,
    )


def merge_staged_delivery(warehouse, staging):
    return merge_batch(warehouse, StagedBatch(warehouse.spark, staging))


def list_partition_files(warehouse, month):
    return to_sorted_tuples(
        warehouse.mart.read()
        .where(f"month = '{month}'")
        .selectExpr("input_file_name()")
    )


def test_mart_matches_hand_calculated_values(spark):
    mart_df = mart.build_mart(
        staged(spark, [*WIND_SAMPLES, NEGATIVE_GENERATION_SAMPLE])
    )
    assert to_sorted_tuples(mart_df, *mart.KEYS, *mart.MEASURES) == [
        ("A", "solar", "2026-03", 6.0, 2.0, 7.0, 0.75),
        ("A", "wind", "2026-02", 6.0, 4.0, None, 0.6),
        ("A", "wind", "2026-03", 10.0, 4.0, 7.0, 0.7143),
        ("B", "solar", "2026-03", 0.0, 0.0, None, None),
        ("C", "wind", "2026-03", 6.0, -2.0, None, 1.5),
    ]


def test_mart_requires_curtailment_but_not_generation(spark):
    mart_df = mart.build_mart(FakeStaging(spark, curtailment_wind=WIND_SAMPLES))
    assert mart_df.columns == mart.COLUMNS
    assert to_sorted_tuples(mart_df, "generation_mwh") == [(None,), (None,)]
    with pytest.raises(MissingDataError):
        mart.build_mart(FakeStaging(spark, generation_hourly=GENERATION))


def test_unparseable_timestamp_raises_unless_plant_id_is_missing(spark):
    assert mart.build_mart(staged(spark, [sample("", "soon")])).count() == 2
    with pytest.raises(PySparkException, match="unreadable din_instante: 'soon'"):
        mart.build_mart(staged(spark, [sample("A", "soon")])).collect()


def test_stored_mart_is_ordered_by_curtailed_energy(
    spark, messy_tables, many_partitions
):
    files = sorted(jobs.plant_monthly(spark, messy_tables).inputFiles())
    curtailed_mwh = [
        mwh
        for file in files
        for mwh in pq.read_table(file)["curtailed_mwh"].to_pylist()
    ]
    assert len(files) > 1
    assert curtailed_mwh == sorted(curtailed_mwh, reverse=True)


@pytest.mark.parametrize(
    ("check", "column", "passing", "failing"),
    [
        (
            quality.RATE_IN_RANGE,
            "curtailment_rate double",
            [0.0, 1.0, None],
            [-0.1, 1.5],
        ),
        (quality.ENERGY_NOT_NEGATIVE, "curtailed_mwh double", [0.0, None], [-1.0]),
        (quality.ID_PRESENT, "id_ons string", [" "], [None, ""]),
        (quality.MONTH_FORMAT, "month string", ["2026-13"], ["2026-3", "2026-03-01"]),
        (quality.MONTH_FORMAT, "month string", [None], ["2026-03\n", "x2026-03"]),
        (
            quality.SOURCE_VALID,
            "source string",
            ["wind", "solar", None],
            ["hydro", "Wind"],
        ),
    ],
)
def test_quality_check_accepts_valid_and_rejects_invalid_values(
    spark, check, column, passing, failing
):
    def run_check(values):
        df = create_small_dataframe(
            spark, [{column.split()[0]: value} for value in values], column
        )
        return quality.evaluate_checks(df, [check]).first()

    assert run_check(passing) == (check.name, True, f"0 {check.counted}")
    assert run_check(passing + failing) == (
        check.name,
        False,
        f"{len(failing)} {check.counted}",
    )


def test_quality_gate_reports_all_violations_in_one_error(spark):
    invalid_df = mart.build_mart(staged(spark, [NEGATIVE_GENERATION_SAMPLE])).replace(
        "solar", "hydro"
    )
    with pytest.raises(
        QualityError, match=r"rate_in_0_1 \(1 rows.*source_valid \(2 invalid"
    ):
        quality.run_checks(invalid_df).require()
    assert quality.run_checks(invalid_df.limit(0)).failed == ["non_empty"]


def test_quality_gate_job_returns_results_or_raises_if_strict(spark, tmp_path):
    input_dir = write_tables(tmp_path, curtailment_wind=[NEGATIVE_GENERATION_SAMPLE])
    assert to_sorted_tuples(
        jobs.quality_gate(spark, input_dir).where("NOT ok"), "name"
    ) == [("rate_in_0_1",)]
    with pytest.raises(QualityError):
        jobs.quality_gate(spark, input_dir, strict=True)


def test_guarded_publish_keeps_last_valid_mart(spark, tmp_path):
    valid_sample = sample("A", "2026-01-05 10:00:00", "8", "20", None, "ENE")
    input_dir = write_tables(
        tmp_path, curtailment_wind=[valid_sample, NEGATIVE_GENERATION_SAMPLE]
    )
    assert to_sorted_tuples(jobs.guarded_publish(spark, input_dir)) == [
        (1, 1, [], True, 1, 6.0),
        (2, 2, ["rate_in_0_1"], False, 1, 6.0),
    ]


def test_merge_matches_full_rebuild_and_skips_unaffected_partitions(spark, warehouse):
    initial_rows = [
        sample("A", day, "0.001", "1", None, "ENE")
        for day in ("2025-11-01", "2025-12-01")
    ]
    initial_rows.append(sample("A", "2026-01-01"))
    late_rows = [initial_rows[1] | {"file_period": "2026-03"}, sample("A", None, "3")]
    generation_rows = [sample("A", "2026-01-01", "5", file_period="2026-03")]
    merge_staged_delivery(warehouse, staged(spark, initial_rows, [], []))
    november_files = list_partition_files(warehouse, "2025-11")

    expected = to_sorted_tuples(
        mart.build_mart(staged(spark, initial_rows + late_rows, [], generation_rows))
    )
    for _ in range(2):
        assert (
            to_sorted_tuples(
                merge_staged_delivery(
                    warehouse, staged(spark, late_rows, [], generation_rows)
                )
            )
            == expected
        )
    assert list_partition_files(warehouse, "2025-11") == november_files


def test_revised_delivery_replaces_samples_only_in_its_own_dataset(spark, warehouse):
    late_sample = sample("A", "2025-12-01", "3", file_period="2026-03")
    merge_staged_delivery(
        warehouse, staged(spark, [late_sample, NEGATIVE_GENERATION_SAMPLE])
    )
    merged_df = merge_staged_delivery(
        warehouse, FakeStaging(spark, curtailment_wind=[NEGATIVE_GENERATION_SAMPLE])
    )
    assert to_sorted_tuples(merged_df) == to_sorted_tuples(
        mart.build_mart(staged(spark, [NEGATIVE_GENERATION_SAMPLE]))
    )

    generation_rows = [sample("C", "2026-03-01", "1")]
    merged_df = merge_staged_delivery(
        warehouse, FakeStaging(spark, generation_hourly=generation_rows)
    )
    assert to_sorted_tuples(merged_df) == to_sorted_tuples(
        mart.build_mart(
            staged(spark, [NEGATIVE_GENERATION_SAMPLE], SOLAR_SAMPLES, generation_rows)
        )
    )


def test_merge_extends_mart_built_from_input_tables(spark, warehouse, tmp_path):
    jobs.plant_monthly(
        spark, write_tables(tmp_path, curtailment_wind=WIND_SAMPLES), warehouse.root
    )
    april_rows = [sample("A", "2026-04-01", "3")]
    merged_df = merge_staged_delivery(warehouse, staged(spark, april_rows, [], []))
    assert to_sorted_tuples(merged_df) == to_sorted_tuples(
        mart.build_mart(staged(spark, WIND_SAMPLES + april_rows, [], []))
    )
    assert jobs.plant_monthly(spark, tmp_path, warehouse.root).count() == 2


def test_merge_rejects_mart_without_totals(spark, warehouse):
    warehouse.mart.overwrite(mart.build_mart(staged(spark, WIND_SAMPLES)))
    with pytest.raises(MissingDataError):
        merge_staged_delivery(warehouse, staged(spark, [NEGATIVE_GENERATION_SAMPLE]))

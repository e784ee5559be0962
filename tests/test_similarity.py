"""Tests for the edit-distance join against a brute-force comparison of all pairs."""

import random

import duckdb
import pyarrow as pa
import pytest

from spillwatt.operators.similarity import generate_candidate_pairs, find_fuzzy_matches
from spillwatt.plans.registers.jobs import plant_name_candidates, plant_registry_match
from spillwatt.sources.frames import create_small_dataframe
from tests.support import sample, to_sorted_tuples, write_tables


def add_typos(rng: random.Random, text: str) -> str:
    for _ in range(rng.randint(0, 3)):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", "a", "b", " "])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize(("segments", "crowd"), [(3, 10**6), (10, 8), (10, 1)])
def test_fuzzy_match_finds_all_pairs_within_two_edits(spark, segments, crowd):
    rng = random.Random(segments)
    base_texts = [
        "".join(rng.choices("ab ", k=length)) for length in [*range(40)] * 2 + [900]
    ]
    rows_by_side = {
        side: [
            {"block": rng.choice(["x", "x", "y", None]), "text": add_typos(rng, text)}
            for text in base_texts * 3
        ]
        + [{"block": "x", "text": text} for text in [*base_texts, None]]
        for side in ("probes", "targets")
    }
    with duckdb.connect() as conn:
        for side, rows in rows_by_side.items():
            conn.register(side, pa.Table.from_pylist(rows))
        expected = conn.sql(
            """SELECT DISTINCT block, p.text, t.text, levenshtein(p.text, t.text) AS distance
               FROM probes p JOIN targets t USING (block) WHERE distance <= 2"""
        ).fetchall()
    input_dfs = [
        create_small_dataframe(spark, rows, "block string, text string")
        for rows in rows_by_side.values()
    ]
    assert to_sorted_tuples(
        find_fuzzy_matches(*input_dfs, "block", "text", segments, crowd)
    ) == sorted(expected)


def test_candidate_pairs_are_pruned_for_names_with_common_prefix(spark):
    def make_prefixed_names(count: int, salt: str):
        name_expr = (
            f"'ventos de santa eugenia ' || substr(md5(id || '{salt}'), 1, 6) AS text"
        )
        return spark.range(count).selectExpr(
            "'BA' AS block", name_expr, "id AS text_id"
        )

    pairs_df = generate_candidate_pairs(
        make_prefixed_names(200, "a"),
        make_prefixed_names(5000, "b"),
        segments=10,
        crowd=8,
    )
    assert pairs_df.count() < 0.01 * 200 * 5000


def test_registry_match_methods_and_top_three_candidates(spark, tmp_path):
    names = ["Serra Azul"] + ["Vento Leste"] * 4 + ["Vento Lest", "Água Boa"]
    registry_rows = [
        {"entry_id": n, "ceg": f"C{n}", "plant_name": name, "uf": "BA"}
        for n, name in enumerate(names)
    ]
    plants = [("C0", "x"), ("-", "AGUA-BOA"), (None, "vento leste"), ("", "Vento Les")]
    samples = [
        sample(str(plant_id), None, ceg=ceg, nom_usina=name, id_estado="BA")
        for plant_id, (ceg, name) in enumerate(plants, 1)
    ]
    input_dir = write_tables(
        tmp_path, curtailment_wind=samples, plant_registry=registry_rows
    )
    assert to_sorted_tuples(
        plant_registry_match(spark, input_dir), "id_ons", "method", "registry_ceg"
    ) == [
        ("1", "ceg", "C0"),
        ("2", "name", "C6"),
        ("3", "ambiguous", None),
        ("4", "none", None),
    ]
    top_candidates = to_sorted_tuples(
        plant_name_candidates(spark, input_dir), "position", "registry_ceg", "distance"
    )
    assert top_candidates == [(1, "C5", 1), (2, "C1", 2), (3, "C2", 2)]

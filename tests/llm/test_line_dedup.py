"""Tests for line deduplication, checked against a brute-force pairwise comparison."""

import random

import pyarrow as pa
import pytest

from spillwatt.llm import jobs
from spillwatt.llm.deletions import DeletionNeighbourhoods
from spillwatt.llm.line_dedup import LineRule, dedup_lines
from tests.llm.support import (
    create_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples


def edit_distance(left, right) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def brute_force_deduplicate(rows, rule):
    seen = []
    for doc_id, text in rows:
        retained_lines, removed_indices = [], []
        for line_index, line in enumerate(text.split("\n")):
            units = line.split() if rule.unit == "word" else line.strip()
            if len(units) >= rule.shortest and any(
                edit_distance(units, other)
                <= (
                    rule.edits
                    if min(len(units), len(other)) >= rule.shortest_near
                    else 0
                )
                for other in seen
            ):
                removed_indices.append(line_index)
            else:
                retained_lines.append(line)
            seen.append(units)
        yield doc_id, "\n".join(retained_lines), removed_indices


@pytest.mark.parametrize(
    "rule", [LineRule(), LineRule(edits=2), LineRule("character", 2, 4, 7)]
)
def test_dedup_lines_matches_brute_force(spark, rule):
    rng = random.Random(0)
    base_lines = [generate_text(n, n, "a b") for n in (6, 7, 9, 12, 26, 40)]

    def generate_line():
        if rng.random() < 0.3:
            base_line = rng.choice(
                base_lines if rule.unit == "word" else base_lines[:2]
            )
            return apply_random_edits(base_line, rng, rng.randrange(4))
        return " ".join(rng.choices("abcd", k=rng.randrange(9)))

    rows = [(n, "\n".join(generate_line() for _ in range(5))) for n in range(50)]
    deduped_df = dedup_lines(create_documents_df(spark, rows), rule)
    assert to_sorted_tuples(deduped_df, "doc_id", "text", "removed_lines") == list(
        brute_force_deduplicate(rows, rule)
    )


def test_removes_short_lines_only_on_exact_match_and_keeps_blank_lines(spark):
    # The lines are synthetic test data.
    text = "Home\n\nRead more\n \nhttps://example.org/a/b\n这一段没有空格"
    deduped_df = dedup_lines(
        create_documents_df(spark, [(1, text), (2, f"{text}\nRead less\nHouse")])
    )
    expected = [(1, text, []), (2, "\n \nRead less\nHouse", [0, 2, 4, 5])]
    assert to_sorted_tuples(deduped_df, "doc_id", "text", "removed_lines") == expected


def has_shared_probe(left: str, right: str, rule: LineRule) -> bool:
    neighbourhoods = DeletionNeighbourhoods(rule.units(pa.array([left, right])))
    probes = neighbourhoods.probes(rule.edits, rule.shortest_near)
    return not set(probes.row(0)).isdisjoint(probes.row(1))


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_lines_within_edit_distance_share_probe_at_every_length(edits):
    rng = random.Random(edits)
    rule = LineRule(edits=edits)
    for word_count in [*range(rule.shortest_near + edits, 300)] * 5:
        line = generate_text(rng.randrange(10**6), word_count)
        assert has_shared_probe(line, apply_random_edits(line, rng, edits), rule)


def test_long_lines_with_only_common_prefix_share_no_probe():
    left, right = (
        f"{generate_text(0, 30)} {generate_text(seed, 70)}" for seed in (1, 2)
    )
    assert not has_shared_probe(left, right, LineRule())


def test_keeps_first_line_of_large_near_duplicate_cluster(spark, monkeypatch):
    monkeypatch.setattr("spillwatt.operators.joins.BROADCAST_BYTES", 0)
    rows = [
        (n, f"this page was viewed {n} times so far\n{generate_text(n, 8)}")
        for n in range(5000)
    ]
    deduped_df = dedup_lines(create_documents_df(spark, rows))
    expected = [rows[0], *((n, generate_text(n, 8)) for n in range(1, 5000))]
    assert to_sorted_tuples(deduped_df, "doc_id", "text") == expected


def test_long_repeated_word_runs_avoid_candidate_pair_explosion(spark):
    rows = [
        (n, " ".join(["la"] * word_count))
        for n, word_count in enumerate([100_000, 100_001, 100_003])
    ]
    deduped_df = dedup_lines(create_documents_df(spark, rows))
    assert to_sorted_tuples(deduped_df, "doc_id", "removed_lines") == [
        (0, []),
        (1, [0]),
        (2, []),
    ]


def test_handles_edge_case_rows(spark):
    long_near_duplicate = apply_random_edits(
        generate_text(903, 60_000), random.Random(1), 1
    )
    repeated_text = "\n".join(["the same line again"] * 20_000)
    rows = [
        (1, generate_text(907, 30) + "\r\nown\n"),
        (950, long_near_duplicate),
        (951, repeated_text),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows() + rows)
    )
    deduped_rows = [(1, "own\n"), (950, ""), (951, "the same line again")]
    expected_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows() + deduped_rows)
    )
    assert to_sorted_tuples(
        dedup_lines(docs_df).drop("removed_lines")
    ) == to_sorted_tuples(expected_df)
    assert dedup_lines(docs_df.limit(0)).isEmpty()


def test_job_output_has_no_duplicate_lines(spark, supplied_tables):
    deduped_rows = jobs.deduplicated_lines(spark, supplied_tables).collect()
    lines = [
        line for row in deduped_rows for line in row.text.split("\n") if line.split()
    ]
    assert (
        len(lines) == len(set(lines)) and sum(row.n_removed for row in deduped_rows) > 0
    )

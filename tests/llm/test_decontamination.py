"""Tests for benchmark decontamination. All questions are synthetic."""

import re

import pytest

from spillwatt.llm import decontamination, jobs
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples

QUESTION_TEMPLATE = (
    "{} walks {} {} to meet {} near the mill, and then {} walks {} {} back home. "
    "How far did {} walk in all?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Alice", 12, "km", "Bob", "Alice", 7, "km", "Alice"
)
CASES = {
    "copied": BENCHMARK_ITEM,
    "shouted": "!! ".join(BENCHMARK_ITEM.upper().split()),
    "other values": QUESTION_TEMPLATE.format(
        "Zoë", "3.5", "miles", "Ravi", "Zoë", "one", "mile", "Zoë"
    ),
    "names mixed up": QUESTION_TEMPLATE.format(
        "Zoë", 3, "miles", "Ravi", "Ravi", 4, "miles", "Omar"
    ),
    "other measure": QUESTION_TEMPLATE.format(
        "Zoë", 3, "kg", "Ravi", "Zoë", 4, "kg", "Zoë"
    ),
    "a phrase only": "How far did Alice walk in all?",
    "part of a long item": " ".join(generate_text(50, 60).split()[20:35]),
    "short item": "What is the tallest known fern",
    "tiny item": "Why not",
    "figures": " ".join(map(str, range(100, 130))),
}


def benchmark(spark):
    items = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (None, generate_text(50, 60)),
        (3, "What is the tallest known fern?"),
    ]
    items += [(4, "Why not?"), (5, None), (6, ""), (7, " ".join(map(str, range(30))))]
    return with_conflicting_columns(
        create_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")
    )


@pytest.fixture(scope="module")
def docs(spark):
    cases = enumerate(CASES.values())
    rows = [
        (i, f"{generate_text(i, 40)} {text} {generate_text(i + 20, 9)}")
        for i, text in cases
    ]
    return with_conflicting_columns(
        create_documents_df(spark, rows + make_edge_case_rows())
    )


def test_detects_copies_and_consistent_variants(spark, docs):
    leaks_df = decontamination.find_leaks(docs, benchmark(spark))
    actual = to_sorted_tuples(
        leaks_df, "doc_id", "item_id", "matched_tokens", "first_token", "changed_slots"
    )
    assert [(list(CASES)[doc_id], *rest) for doc_id, *rest in actual] == [
        ("copied", 1, 25, 40, 0),
        ("shouted", 1, 25, 40, 0),
        ("other values", 1, 25, 40, 5),
        # Token windows containing a different unit type (kg instead of km) do not match.
        ("other measure", 1, 20, 44, 3),
        ("part of a long item", None, 15, 40, 0),
        ("short item", 3, 6, 40, 0),
    ]


def test_detects_slot_heavy_items_with_substituted_values(spark):
    def make_sort_question(start):
        return f"sort the list {' '.join(map(str, range(start, start + 40)))} from low to high"

    items = [
        "Convert 5 km to miles",
        "Calculate 12 + 7 * 3 - 4 / 2 + 9",
        make_sort_question(0),
    ]
    texts = [
        "Convert 8 miles to km",
        "Calculate 1 + 2 * 3 - 5 / 8 + 13",
        make_sort_question(100),
    ]
    texts += [
        "Convert 8 km to km",
        "Calculate 1 + 1 * 3 - 5 / 8 + 13",
        CASES["figures"],
    ]
    docs_df = create_documents_df(
        spark, [(i, f"{generate_text(i, 9)} {text}") for i, text in enumerate(texts)]
    )
    items = create_documents_df(spark, enumerate(items)).withColumnRenamed(
        "doc_id", "item_id"
    )
    leaks_df = decontamination.find_leaks(docs_df, items)
    actual = to_sorted_tuples(leaks_df, "doc_id", "item_id", "coverage", "first_token")
    assert actual == [(i, i, 1, 9) for i in range(3)]


def test_allows_slot_conflicts_up_to_limit(spark, docs):
    leaks_df = decontamination.find_leaks(docs, benchmark(spark), most_conflicts=2)
    assert (list(CASES).index("names mixed up"),) in to_sorted_tuples(
        leaks_df, "doc_id"
    )


def test_removes_only_contaminated_rows(spark):
    contaminated_rows = [
        (None, BENCHMARK_ITEM),
        (905, f"{generate_text(1, 80_000)} {BENCHMARK_ITEM}"),
        (2, BENCHMARK_ITEM),
        (2, BENCHMARK_ITEM),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows() + contaminated_rows)
    )
    clean_df = decontamination.remove_leaks(
        docs_df, decontamination.find_leaks(docs_df, benchmark(spark))
    )
    assert to_sorted_tuples(clean_df) == to_sorted_tuples(
        with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    )


def test_handles_empty_input(spark, docs):
    assert decontamination.find_leaks(docs.limit(0), benchmark(spark)).isEmpty()
    assert decontamination.find_leaks(docs, benchmark(spark).limit(0)).isEmpty()


def test_job_matches_brute_force_13_gram_search(spark, supplied_tables):
    def iter_ngram_sets(table_name):
        for row in jobs.read_table(spark, supplied_tables, table_name).collect():
            words = re.findall(r"\w+", row.text.lower())
            yield row[0], {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    items = list(iter_ngram_sets("benchmark"))
    expected = [
        (doc_id, item_id)
        for doc_id, doc_ngrams in iter_ngram_sets("documents")
        for item_id, item_ngrams in items
        if doc_ngrams & item_ngrams
    ]
    actual = to_sorted_tuples(
        jobs.benchmark_leaks(spark, supplied_tables), "doc_id", "item_id"
    )
    assert expected and actual == sorted(expected)

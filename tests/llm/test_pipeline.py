"""Tests for the corpus pipeline and its individual stages."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spillwatt.llm import jobs
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    write_table,
)
from tests.support import to_sorted_tuples

FOOTER_TEMPLATE = "thank you for reading page {} of this site"


@pytest.fixture
def folder(tmp_path):
    return write_table(
        tmp_path, "benchmark", item_id=[0], text=[generate_text(500, 30)]
    )


def test_each_stage_drops_expected_documents(spark, folder, tmp_path):
    rows = [
        (n, f"{generate_text(n, 200)}\n{FOOTER_TEMPLATE.format(n)}", "xx")
        for n in range(10)
    ]
    rows += [
        (10, generate_text(10, 30_000), None),
        (None, generate_text(11, 50), "xx"),
        rows[3],
    ]
    rows += [
        (20, None, "xx"),
        (21, "", None),
        (22, "12345", "xx"),
        (23, "щука и ёж", None),
    ]
    rows += [(30, generate_text(1, 200), "xx"), (40, generate_text(2, 190), "xx")]
    rows += [(50, f"{generate_text(50, 100)} {generate_text(500, 30)}", "xx")]
    docs_df, dropped_ids_by_stage = (
        with_conflicting_columns(create_documents_df(spark, rows)),
        {},
    )
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, folder).write.parquet(str(tmp_path / name))
        output_df = spark.read.parquet(str(tmp_path / name))
        assert name == "packing" or output_df.dtypes == docs_df.dtypes
        input_counts, output_counts = (
            Counter(row.doc_id for row in df.collect()) for df in (docs_df, output_df)
        )
        dropped_ids_by_stage[name] = sorted(input_counts - output_counts)
        docs_df, cleaned_df = output_df, docs_df
    assert dropped_ids_by_stage == {
        "language_id": [20, 21, 22, 23],
        "line_dedup": [30],
        "near_duplicates": [3, 40],
        "decontamination": [50],
        "packing": [],
    }
    assert to_sorted_tuples(cleaned_df.where("text LIKE '%thank you%'"), "doc_id") == [
        (0,)
    ]
    assert cleaned_df.where(
        "NOT (n_chars <=> length(text) AND lang <=> 'xx')"
    ).isEmpty()


def test_exact_duplicate_with_single_word_line_is_not_packed(spark, folder):
    text = f"{generate_text(1, 200)}\n{generate_text(1, 1)}\n{generate_text(2, 200)}"
    rows = [(1, text, "xx"), (2, text, "xx"), (3, generate_text(3, 200), "xx")]
    create_documents_df(spark, rows).write.parquet(f"{folder}/documents.parquet")
    assert to_sorted_tuples(
        corpus_pipeline.run(spark, folder).select("doc_id").distinct()
    ) == [(1,), (3,)]


def test_document_with_many_lines_is_split_once(spark, folder):
    lines = [f"line {n} here" for n in range(150_000)]
    docs_df = create_documents_df(spark, [(1, "\n".join([*lines, lines[0]]))])
    (deduped_row,) = corpus_pipeline.remove_repeated_lines(
        spark, docs_df, folder
    ).collect()
    assert deduped_row.text == "\n".join(lines)


@pytest.mark.parametrize(
    "name, gone",
    [
        # Document 909 contains letters, but none from its labelled language.
        ("language_id", {None, 900, 901, 902, 909}),
        ("line_dedup", set()),
        ("near_duplicates", {904}),
        ("decontamination", set()),
        ("packing", set()),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, folder, name, gone):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(*row, "xx") for row in make_edge_case_rows()])
    )
    output_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, folder)
    input_counts, output_counts = (
        Counter(row.doc_id for row in df.collect()) for df in (docs_df, output_df)
    )
    assert input_counts - output_counts == Counter(gone)


def test_language_id_keeps_all_documents_when_corpus_is_unlabelled(spark, folder):
    docs_df = create_documents_df(spark, make_edge_case_rows())
    assert to_sorted_tuples(
        corpus_pipeline.identify_language(spark, docs_df, folder)
    ) == to_sorted_tuples(docs_df)


def test_empty_input_produces_empty_output(spark, folder):
    create_documents_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()


def test_most_supplied_documents_are_packed(spark, supplied_tables):
    packed_df = corpus_pipeline.run(spark, supplied_tables)
    assert 800 < packed_df.select("doc_id").distinct().count() < 950


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        jobs.personal_data,
        jobs.document_likelihoods,
        jobs.document_licenses,
    ],
)
def test_jobs_tolerate_invalid_utf8(spark, folder, job):
    # Deliberately corrupt the text with invalid UTF-8 bytes.
    docs_df = create_documents_df(
        spark,
        [(1, f"{generate_text(1, 9)} 1", "xx"), (2, "All rights reserved.", "xx")],
    )
    corrupted_df = docs_df.withColumn(
        "text", F.expr("text || string(X'C320FF') || text")
    )
    corrupted_df.write.parquet(f"{folder}/documents.parquet")
    assert to_sorted_tuples(job(spark, folder), "doc_id") == [(1,), (2,)]

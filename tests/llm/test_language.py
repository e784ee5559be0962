"""Tests for language identification on held-out texts."""

from itertools import groupby
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spillwatt.llm import jobs, language
from spillwatt.llm.letters import extract_words
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    write_table,
)
from tests.support import to_sorted_tuples

# Ten synthetic languages, enough to require two-byte bitmasks.
LETTER_PAIRS = enumerate(zip("bcdfghjklé", "mnpqrstvwя"))
SYLLABLES = {f"l{i}": f"{a}a {a}e o{b} {b}{a}i" for i, (a, b) in LETTER_PAIRS}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (i, generate_text(i, 300, syllables), lang)
        for i, (lang, syllables) in enumerate(SYLLABLES.items())
    ]
    return create_documents_df(
        spark, [*rows, (20, None, "l0"), (21, "zzz", None), (22, "123", "empty")]
    )


def test_held_out_accuracy(spark, supplied_tables):
    ground_truth_df = jobs.read_table(spark, supplied_tables, "documents")
    rows = (
        jobs.document_languages(spark, supplied_tables)
        .join(ground_truth_df, "doc_id")
        .collect()
    )
    assert len(rows) == ground_truth_df.count()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98
    assert all(0 <= row.score <= 1 for row in rows)


def test_excludes_held_out_labels_from_training(spark, tmp_path):
    langs = ["hidden" if crc32(str(i).encode()) % 3 == 1 else "seen" for i in range(12)]
    texts = [generate_text(i, 20) for i in range(12)]
    data_dir = write_table(
        tmp_path, "documents", doc_id=list(range(12)), text=texts, lang=langs
    )
    assert set(
        to_sorted_tuples(jobs.document_languages(spark, data_dir), "lang_pred")
    ) == {("seen",)}


def test_predicts_all_languages_using_full_text(labelled):
    filters = language.fit_filters(labelled)
    texts = [
        generate_text(99, 10, syllables).upper() for syllables in SYLLABLES.values()
    ]
    texts.append(
        generate_text(1, 5_000, SYLLABLES["l0"])
        + " "
        + generate_text(2, 20_000, SYLLABLES["l9"])
    )
    assert filters.predict(pa.array(texts)).field("lang_pred").tolist() == [
        *SYLLABLES,
        "l9",
    ]


def test_corrects_for_false_positives_in_saturated_filters(labelled):
    filters = language.fit_filters(labelled, cell_bits=9)
    unseen_text = "".join(
        map(chr, np.random.default_rng(0).integers(0x4E00, 0x9000, 20_000))
    )
    assert filters.false_positives.min() > 0.2
    assert np.abs(filters.shares(pa.array([unseen_text]))).max() < 0.03


def test_handles_edge_case_rows(spark, labelled):
    rows = [*make_edge_case_rows(), (1, "12 + 3 = 15 …")]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows)).withColumn(
        "score", F.lit("old")
    )
    predictions = language.identify_languages(
        docs_df, language.fit_filters(labelled)
    ).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        assert 0 <= row.score <= (row.lang_pred != "und") and row.found == "found"
    empty_filters = language.fit_filters(docs_df.limit(0))
    fallback_predictions = to_sorted_tuples(
        language.identify_languages(docs_df, empty_filters), "lang_pred", "score"
    )
    assert set(fallback_predictions) == {("und", 0)}
    assert language.identify_languages(docs_df.limit(0), empty_filters).isEmpty()


def test_extract_words_splits_on_non_letters():
    text = "L'été—c’est 2x «Größe» 中文_ok 😀x"
    words, offsets = extract_words(pa.array(["skipped", None, text])[1:])
    expected = [
        "".join(chars).lower()
        for is_letter, chars in groupby(text, str.isalpha)
        if is_letter
    ]
    assert (words.tolist(), offsets.tolist()) == (expected, [0, 0, len(expected)])

"""Tests for license detection, including winnowing and sequence alignment."""

import random

import numpy as np
import pytest

from spillwatt.llm import jobs, licenses
from spillwatt.llm.alignment import align
from spillwatt.llm.license_texts import LICENSE_TEXTS
from tests.llm.support import (
    create_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples

MIT = " ".join(LICENSE_TEXTS["MIT"][-1].split())


def findings(spark, texts, **options):
    scanned_df = licenses.scan_licenses(
        create_documents_df(spark, enumerate(texts)), **options
    )
    return [row.findings for row in sorted(scanned_df.collect())]


def test_winnowing_selects_minimum_hash_per_window():
    hashes = np.random.default_rng(0).permutation(200)
    expected = {i + int(hashes[i : i + 4].argmin()) for i in range(197)}
    assert licenses.winnow(hashes, 4).tolist() == sorted(expected)


@pytest.mark.parametrize("seed", range(10))
def test_banded_alignment_matches_reference_score_matrix(seed):
    rng = np.random.default_rng(seed)
    scores = np.zeros((21, 41), int)
    pattern = rng.integers(0, 4, 20)
    text = rng.integers(0, 4, 40)
    min_diagonal = -3
    max_diagonal = 3 * seed
    for i, j in np.ndindex(20, 40):
        if min_diagonal <= j - i <= max_diagonal:
            match_score = scores[i, j] + (2 if pattern[i] == text[j] else -1)
            scores[i + 1, j + 1] = max(
                0, match_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
    assert align(pattern, text, min_diagonal, max_diagonal).score == scores.max()


def test_distinguishes_each_template_from_similar_licenses(spark):
    templates = [
        (name, text) for name, variants in LICENSE_TEXTS.items() for text in variants
    ]
    texts = [
        f"é😀 {generate_text(1, 20)}\n{text}\n{generate_text(2, 20)}"
        for _, text in templates
    ]
    for (name, template), text, (finding,) in zip(
        templates, texts, findings(spark, texts), strict=True
    ):
        assert (finding.license, finding.coverage) == (name, 1)
        assert text[finding.start : finding.end] == template.strip(" \n./")


def test_handles_modified_partial_and_repeated_licenses(spark):
    comment = "# " + apply_random_edits(MIT, random.Random(0), 12).lower().replace(
        ", ", ",\n# "
    )
    modified, partial, too_short, repeated, other_version = findings(
        spark,
        [
            comment,
            MIT[:700],
            MIT[:200],
            f"{MIT} {generate_text(1, 70_000)} {MIT}",
            "Licensed under the Apache License, Version 1.1.",
        ],
    )
    assert modified[0].license == "MIT" and 0.9 < modified[0].coverage < 1
    assert 0.6 < partial[0].coverage < 0.75
    assert [finding.coverage for finding in repeated] == [1, 1]
    assert too_short == other_version == []


def test_match_spans_full_license_terms(spark):
    endings = {
        "Unlicense": "OTHER DEALINGS IN THE SOFTWARE",
        "ISC": "PERFORMANCE OF THIS SOFTWARE",
        "Apache-2.0": "END OF TERMS AND CONDITIONS",
        "GPL-3.0": "END OF TERMS AND CONDITIONS",
    }
    texts = [" ".join(LICENSE_TEXTS[name][-1].split()) for name in endings]
    for name, text, (finding,) in zip(
        endings, texts, findings(spark, texts), strict=True
    ):
        assert (finding.license, finding.start) == (name, 0)
        assert text[: finding.end].endswith(endings[name])


def test_does_not_match_same_terms_with_different_title(spark):
    # This license text is altered for the test.
    retitled_text = LICENSE_TEXTS["GPL-3.0"][-1].replace(
        "GNU GENERAL", "GNU AFFERO GENERAL"
    )
    assert findings(spark, [retitled_text]) == [[]]


def test_supports_custom_templates(spark):
    (finding,), mit_findings = findings(
        spark, [generate_text(5, 40), MIT], templates={"own": [generate_text(5, 50)]}
    )
    assert (finding.license, finding.matched_words, mit_findings) == ("own", 40, [])


def test_handles_edge_case_rows(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows())
    )
    assert to_sorted_tuples(licenses.scan_licenses(docs_df)) == [
        (doc_id, [], []) for (doc_id,) in to_sorted_tuples(docs_df, "doc_id")
    ]
    assert licenses.scan_licenses(docs_df.limit(0)).isEmpty()


def test_job_detects_all_notices_found_by_substring_search(spark, supplied_tables):
    docs_df = jobs.read_table(spark, supplied_tables, "documents")
    rows = (
        jobs.document_licenses(spark, supplied_tables).join(docs_df, "doc_id").collect()
    )
    for name in ("MIT", "Apache-2.0", "GPL-3.0", "CC-BY-NC-4.0"):
        expected_ids = {
            row.doc_id for row in rows if LICENSE_TEXTS[name][0] in row.text
        }
        assert expected_ids and expected_ids <= {
            row.doc_id for row in rows if name in row.licenses
        }
    assert all(
        "licen" in r.text.lower() or "rights" in r.text.lower()
        for r in rows
        if r.licenses
    )

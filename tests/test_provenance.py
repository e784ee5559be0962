"""Tests for parsing and summarizing the manifest log."""

import pytest

from spillwatt.crosscheck import get_query
from spillwatt.operators import provenance
from spillwatt.plans.audits import jobs
from spillwatt.sources.manifest import parse_log
from tests.support import assert_same_rows, create_input_df, run_sql


def log(spark, *lines):
    rows = [
        {"line_no": line_no, "line_text": text} for line_no, text in enumerate(lines)
    ]
    return parse_log(create_input_df(spark, "manifest_log", rows))


# Deliberately corrupted log lines.
@pytest.mark.parametrize(
    "text",
    [
        '{"source": "a"',
        "null",
        "3",
        "[{}]",
        "{'source': 'a'}",
        "{} more",
        "{}{}",
        "{},{}",
        '{"source":"a","x":NaN}',
        '{"source":"a"},null] junk',
        '{},{"bytes":1}] junk',
    ],
)
def test_malformed_log_line_raises_even_on_count(spark, text):
    with pytest.raises(Exception, match="MALFORMED|not one JSON object"):
        log(spark, "{}", text).count()


def test_blank_lines_are_ignored_and_empty_objects_kept(spark):
    assert [row.line_no for row in log(spark, "", " {} ", "\t").collect()] == [1]


def test_summary_requires_source_and_period(spark):
    with pytest.raises(Exception, match="line 0 has no source or period"):
        provenance.summarize_manifest(log(spark, '{"source": "a"}')).count()


def test_missing_log_yields_empty_summary(spark, tmp_path, warehouse):
    assert jobs.manifest_summary(spark, str(tmp_path)).count() == 0
    assert provenance.summarize_manifest(warehouse.manifest.records()).count() == 0


def test_revisions_are_counted_across_partitions(spark, messy_tables, many_partitions):
    expected = run_sql(get_query("manifest_revisions"), messy_tables)
    assert_same_rows(jobs.manifest_revisions(spark, messy_tables).toArrow(), expected)

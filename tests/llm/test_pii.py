"""Tests for PII detection with regex patterns and the semi-Markov CRF. All test data is synthetic."""

import re
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spillwatt.llm import jobs
from spillwatt.llm.pii import crf, examples, scan, segments
from spillwatt.llm.pii.patterns import find_pattern_spans
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    write_table,
)
from tests.support import to_sorted_tuples

FRAGMENTS = [*"a@._+- (\n😀1", "a@b.c", "0.25.", "256", "4111111111111111", "+49 1234"]


@pytest.fixture(scope="module")
def model(spark):
    return scan.fit_model(
        create_documents_df(spark, [(n, generate_text(n, 40)) for n in range(100)])
    )


def find_reference_spans(text):
    def extract_digits(matched_text):
        return [int(char) for char in matched_text if char.isdigit()]

    def is_luhn_valid(digits):
        return (
            sum(sum(divmod(d * (1 + n % 2), 10)) for n, d in enumerate(digits[::-1]))
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 13 <= len(extract_digits(m)) <= 19
            and is_luhn_valid(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    candidates = (
        (kind, m, is_valid)
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span())
        for kind, match, is_valid in candidates
        if is_valid(match[0])
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_linear_time_patterns_match_reference_regexes(parts):
    assert find_pattern_spans("".join(parts)) == find_reference_spans("".join(parts))


def enumerate_labellings(num_tokens, min_start=0):
    """Yield every set of non-overlapping entities, each up to two tokens long and of one of two kinds."""
    yield []
    for start in range(min_start, num_tokens):
        for end in range(start + 1, min(start + 2, num_tokens) + 1):
            for rest in enumerate_labellings(num_tokens, end):
                yield from ([(start, end, kind), *rest] for kind in (0, 1))


@pytest.mark.parametrize("seed", range(5))
def test_marginals_and_viterbi_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(0, 2, (5, 2, 1, 2))
    transitions = rng.normal(0, 2, (2, 2))
    scores[4, 1] = -np.inf
    labellings = list(enumerate_labellings(5))
    weights = []
    segment_weights = np.zeros_like(scores)
    transition_weights = np.zeros_like(transitions)
    for entities in labellings:
        segment_indices = [
            (start, end - start - 1, 0, kind) for start, end, kind in entities
        ]
        transition_indices = [
            (a[2], b[2]) for a, b in pairwise(entities) if a[1] == b[0]
        ]
        weights.append(
            np.exp(
                sum(scores[i] for i in segment_indices)
                + sum(transitions[j] for j in transition_indices)
            )
        )
        for accumulator, indices in (
            (segment_weights, segment_indices),
            (transition_weights, transition_indices),
        ):
            for index in indices:
                accumulator[index] += weights[-1]
    for marginals, unnormalised in zip(
        crf.compute_marginals(scores, transitions),
        (segment_weights, transition_weights),
    ):
        assert np.allclose(marginals, unnormalised / sum(weights))
    candidates = [
        (pos + n + 1, pos, kind, score)
        for (pos, n, _, kind), score in np.ndenumerate(scores)
    ]
    assert crf.viterbi_decode(candidates, transitions) == labellings[np.argmax(weights)]


@settings(max_examples=300, deadline=None, database=None)
@given(st.text() | st.text("aZ7_ .\n\t\0\x1c\x85é²😀"))
def test_tokenizer_matches_reference_regex(text):
    spans, token_ids, vocabulary = segments._tokenize(text + "\n")
    actual = [
        (start, end, vocabulary[token_id])
        for start, end, token_id in zip(*spans, token_ids)
    ]
    assert actual == [
        (*m.span(), m[0]) for m in re.finditer(r"[^\W_]+|[\S\n]", text + "\n")
    ]


def test_grids_cover_all_segments_and_pruning_preserves_spans(model):
    lines = [line for line, _ in examples.generate_labelled_lines([], 300, seed=3)]
    text = "\n".join(lines)
    tokens = segments.Tokens(text)
    grids = [grid.segments() for grid in tokens.grids()]
    starts, lengths, features = map(np.concatenate, zip(*grids))
    token_counts = [len(re.findall(r"[^\W_]+|\S", line)) for line in lines]
    assert len(grids) > 1
    assert len(starts) == sum(
        min(n + 1, segments.MAX_SEGMENT_LENGTH)
        for count in token_counts
        for n in range(count)
    )
    ends = starts + lengths
    feature_groups = features, tokens.openings()[starts], tokens.closings()[ends - 1]
    scores = sum(map(model.scores, feature_groups))
    rows, kinds = np.nonzero(scores > -2 * model.transitions.max(initial=0))
    candidates = list(
        zip(ends[rows], starts[rows], kinds, scores[rows, kinds].tolist())
    )
    assert model.spans(text) == [
        (model.kinds[kind], tokens.starts[start], tokens.ends[end - 1])
        for start, end, kind in crf.viterbi_decode(candidates, model.transitions)
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*FRAGMENTS, "Maria", "Dr", "May", "AB", "Ab", "²", ":", "/"])
    )
)
def test_lookahead_covers_content_features_of_every_segment(parts):
    tokens = segments.Tokens("".join(parts))
    feature_ids = np.arange(1 << segments.FEATURE_BITS)
    for starts, _, features in (grid.segments() for grid in tokens.grids()):
        for token_index, lookahead in enumerate(tokens.outlooks().tolist()):
            content_features = features[starts == token_index, 4:].T
            for actual, possible in zip(
                content_features,
                segments.possible_content_features(lookahead),
                strict=True,
            ):
                assert np.isin(actual, feature_ids[possible]).all()


def test_skips_full_feature_extraction_for_most_plain_text_tokens(model, monkeypatch):
    token_counts = []
    original_checked = segments.Tokens._checked

    def checked_spy(tokens, starts, digits):
        token_counts.append(digits.shape[1])
        return original_checked(tokens, starts, digits)

    monkeypatch.setattr(segments.Tokens, "_checked", checked_spy)
    text = f"{generate_text(1, 5000)}\n\nask Mr. O'Brien"
    assert [text[start:end] for _, start, end in model.spans(text)] == ["O'Brien"]
    assert sum(token_counts) < 500
    assert model.spans("") == model.spans(" \n\n") == []


def test_precision_and_recall_on_held_out_lines(model):
    lines = examples.generate_labelled_lines(
        generate_text(7, 500, "ba ce di fo gu hy").split(), 400, seed=1
    )
    expected = {(n, span) for n, (_, spans) in enumerate(lines) for span in spans}
    predicted = {
        (n, span) for n, (line, _) in enumerate(lines) for span in model.spans(line)
    }
    assert len(expected & predicted) >= 0.9 * max(len(expected), len(predicted))


def test_model_detects_pii_missed_by_patterns(model):
    text = (
        "😀 Please ask Maria Okafor, who lives at 48 Maple Street, to write to m.o@example.org or "
        "mo [at] example [dot] org today.\nHer number is (212) 555-0187 and she was born on "
        "1984-03-17. Version 2.0 of the General Public License came out in 1991 and has 12 parts."
    )
    assert scan.mask_spans(text, scan.find_pii_spans(text, model)) == (
        "😀 Please ask [name], who lives at [address], to write to [email] or "
        "[other_email] today.\nHer number is [other_phone] and she was born on "
        "[birth_date]. Version 2.0 of the General Public License came out in 1991 and has 12 parts."
    )


def test_model_splits_adjacent_entities_merged_by_patterns(model):
    text = "ask Dr. Quill on +1 (212) 555-0187 4111111111111111 now"
    expected = "ask Dr. [name] on [other_phone] [other_card] now"
    assert scan.mask_spans(text, scan.find_pii_spans(text, model)) == expected


def test_masks_entities_without_digits_or_two_capitalised_words(spark, model):
    # The names and the password are synthetic test data.
    cases = {
        "my name is JOHN SMITH": "my name is [name]",
        "signed, John F. Quill": "signed, [name]",
        "ask Mr. O'Brien": "ask Mr. [name]",
        "password: correcthorse": "password: [secret]",
    }
    masked_df = scan.find_personal_data(
        create_documents_df(spark, enumerate(cases), 1), model
    )
    assert to_sorted_tuples(masked_df, "doc_id", "masked_text") == list(
        enumerate(cases.values())
    )


def test_line_labels_are_independent_of_surrounding_lines(model):
    lines = [line for line, _ in examples.generate_labelled_lines([], 100, seed=2)] + [
        "",
        " ",
        "",
    ]
    text = "\n".join(lines)
    masked_per_line = [
        scan.mask_spans(line, scan.find_pii_spans(line, model)) for line in lines
    ]
    assert (
        scan.mask_spans(text, scan.find_pii_spans(text, model)).split("\n")
        == masked_per_line
    )


def test_handles_edge_case_rows(spark, model):
    long_token_rows = [(1, "a" * 300_000 + "@"), (2, "7" * 100_000 + ".1.1.1")]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows() + long_token_rows)
    )
    masked_df = scan.find_personal_data(docs_df, model)
    assert to_sorted_tuples(masked_df, "doc_id", "masked_text") == to_sorted_tuples(
        docs_df, "doc_id", "text"
    )
    assert scan.find_personal_data(docs_df.limit(0), model).isEmpty()


def test_job_lists_spans_by_kind(spark, tmp_path):
    texts = ["é 10.0.0.1 and b@x.example or a@x.example", None]
    texts.append(f"{generate_text(1, 9000)} +1 (555) 010-0199")
    input_dir = write_table(tmp_path, "documents", doc_id=[1, 2, 3], text=texts)
    spans = [
        "email:15:26,email:30:41,ip:2:10",
        "",
        f"phone:{len(texts[2]) - 17}:{len(texts[2])}",
    ]
    counts = [(1, 2, 1, 0, 0), (2, 0, 0, 0, 0), (3, 0, 0, 0, 1)]
    expected = [
        (*row, sha256(doc_spans.encode()).hexdigest(), doc_spans)
        for row, doc_spans in zip(counts, spans)
    ]
    assert to_sorted_tuples(jobs.personal_data(spark, input_dir)) == expected

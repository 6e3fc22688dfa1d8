"""All names, addresses and numbers in these tests are synthetic."""

import hashlib
import re
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pubsync.errors import InvalidInput
from pubsync.llm import crf, jobs, pii
from pubsync.llm.frames import read_table
from pubsync.llm.pii import (
    LABELLED_SCHEMA,
    train_tagger,
    with_masked_text,
    with_pii_spans,
)
from pubsync.llm.pii_examples import (
    generate_synthetic_examples,
    create_synthetic_examples_df,
)
from pubsync.llm.pii_rules import find_rule_spans
from pubsync.llm.word_shapes import Tokens
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    get_physical_plan,
    prose,
    table,
    add_conflicting_columns,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid_match(kind, matched_text):
    digits = [int(digit) for digit in re.findall("[0-9]", matched_text)][::-1]
    luhn = sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])
    if kind == "ip":
        return max(map(int, matched_text.split("."))) <= 255
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def find_reference_matches(text):
    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid_match(kind, match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(create_synthetic_examples_df(spark))


FRAGMENTS = [
    *"a@.-+ (é🙂0",
    "@b.c",
    "1.2",
    ".0255",
    ".256",
    "4111 1111",
    "-11111111",
    "+49 30",
]


@settings(max_examples=1_500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_rule_spans_match_reference_patterns(text):
    assert find_rule_spans(text) == find_reference_matches(text)


@pytest.mark.parametrize("repeated", ["a", "1", "1 ", " @a.b", "+1 "])
def test_rules_avoid_quadratic_time_on_repetitive_input(repeated):
    assert find_rule_spans(repeated * 300_000 + "!1.2.3." + "9" * 5_000) == []


def test_precision_and_recall_on_held_out_examples(tagger):
    texts, expected = zip(*generate_synthetic_examples(1_000, seed=1), strict=True)
    predicted, expected = (
        {(n, span) for n, text_spans in enumerate(spans) for span in text_spans}
        for spans in (tagger.spans(list(texts)), expected)
    )
    assert len(predicted & expected) >= 0.95 * max(len(predicted), len(expected))


def test_evaluation_reports_metrics_per_kind_with_edge_case_rows(spark, tagger):
    email, name = ("email", 0, 15), ("name", 8, 17)
    rows = [
        *[("ada@example.org", [email, email, None])] * 2,
        ("ada@example.org", None),
        ("Ask Dr. Ada Quill", [name, ("staff:badge", 0, 3), ("name", 2, 2)]),
        ("Ask Dr. Ada Quill", [("name", 8, 11)]),
        ("From 192.0.2.7", []),
        (None, [name]),
    ]
    labelled_df = add_conflicting_columns(
        table(spark, rows, LABELLED_SCHEMA), "truth", "kind"
    )
    assert sorted(pii.evaluate_tagger(labelled_df, tagger).collect()) == [
        ("email", 2, 3, 2, 2 / 3, 1.0),
        ("ip", 0, 1, 0, 0.0, None),
        ("name", 2, 2, 1, 0.5, 0.5),
        ("staff:badge", 1, 0, 0, None, 0.0),
    ]
    assert (
        pii.evaluate_tagger(table(spark, [], LABELLED_SCHEMA), tagger).collect() == []
    )


def test_masks_pii_in_handwritten_sentences(spark, tagger):
    cases = {
        "Please ask Dr. Ada Quill, who lives at 12 Mill Lane.": (
            "Please ask Dr. [NAME], who lives at [ADDRESS]."
        ),
        "🙂 Zoë was born on 4 March 1988; SSN 000-12-3456.": (
            "🙂 Zoë was born on [BIRTH_DATE]; SSN [ID_NUMBER]."
        ),
        "Ring (202) 555-0143 or +1 (202) 555-0188 today": "Ring [PHONE] or [PHONE] today",
        "Use ada@example.org or ada [at] example [dot] org": "Use [EMAIL] or [EMAIL]",
        "From 192.0.2.7, paid with 4111-1111-1111-1111": "From [IP], paid with [CARD]",
        "Log in as root@192.0.2.7 now": "Log in as [EMAIL] now",
    }
    clean_texts = [
        "The United Nations met on 4 March 1988.",
        "Order 1234567890123456 costs $12.50.",
    ]
    cases |= dict(zip(clean_texts, clean_texts, strict=True))
    masked_df = with_masked_text(
        with_pii_spans(documents(spark, enumerate(cases)), tagger)
    )
    assert {row.text: row.masked for row in masked_df.collect()} == cases


def test_skipping_background_tokens_matches_full_viterbi_decoding(tagger, monkeypatch):
    texts = [
        "",
        "Dear",
        "Ada Quill",
        *(text for text, _ in generate_synthetic_examples(150, seed=2)),
        " ",
    ]
    expected = []
    for tokens in (Tokens([text]) for text in texts):
        emissions = tagger.field.emissions(tagger.vocabulary.features(tokens))
        expected += crf.viterbi(
            emissions, tokens.bounds, tagger.field.transitions
        ).tolist()
    monkeypatch.setattr(pii, "_TOKENS_AT_ONCE", 13)
    assert tagger.labels(Tokens(texts)).tolist() == expected
    monkeypatch.setattr(pii, "_TOKENS_IN_A_BATCH", 20)
    monkeypatch.setattr(pii, "_LONG_STRETCH", 8)
    monkeypatch.setattr(crf, "_BLOCK_TOKENS", 3)
    assert tagger.labels(Tokens(texts)).tolist() == expected


def test_finds_span_at_end_of_long_line_with_bounded_memory(tagger):
    text = (prose(1, words=10_000) + " ") * 100 + "ask Mrs. Quill"
    tracemalloc.start()
    [spans] = tagger.spans([text])
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert spans == [("name", len(text) - 5, len(text))] and peak < 16 * len(text)


def test_tags_entire_contact_list_with_bounded_memory(tagger):
    text = "".join(
        f"ada@example.org, (202) 555-{n % 10_000:04d}\n" for n in range(30_000)
    )
    tracemalloc.start()
    [spans] = tagger.spans([text])
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    line_spans = [("email", 0, 15), ("phone", 17, 31)]
    offsets = range(0, len(text), 32)
    assert spans == [
        (kind, offset + start, offset + end)
        for offset in offsets
        for kind, start, end in line_spans
    ]
    assert peak < 40 * len(text)


def test_spans_do_not_cross_text_boundaries(tagger):
    spans = tagger.spans(["ada@example.org", "", "ada@example.org", " "])
    assert spans == [[("email", 0, 15)], [], [("email", 0, 15)], []]
    assert tagger.spans(["", " "]) == [[], []] and tagger.spans([]) == []


def test_handles_edge_case_rows_and_conflicting_columns(spark, tagger):
    docs = add_conflicting_columns(
        documents(spark, make_edge_case_rows()), "spans", "masked"
    )
    result = with_masked_text(with_pii_spans(docs, tagger))
    rows = result.collect()
    assert len(rows) == len(
        make_edge_case_rows()
    ) and "Exchange" not in get_physical_plan(result)
    assert all(row.spans == [] and row.masked == row.text for row in rows)
    assert (
        with_masked_text(with_pii_spans(documents(spark, []), tagger)).collect() == []
    )


def test_learns_custom_pii_kind_despite_edge_case_rows(spark):
    badge_rows = [
        (f"{prose(n, 1)[:2]} B-{n:04d} {prose(n, 5)}", [("badge", 3, 9)])
        for n in range(60)
    ]
    invalid_spans = [None, ("x", 2, 1), (None, 0, 1)]
    edge_case_rows = [
        (None, [("x", 0, 1)]),
        ("", []),
        ("a b", None),
        ("a b", invalid_spans),
    ]
    labelled_df = add_conflicting_columns(
        table(spark, badge_rows + edge_case_rows * 2, LABELLED_SCHEMA), "draw"
    )
    assert train_tagger(labelled_df).spans(["to B-7777 the", "to the"]) == [
        [("badge", 3, 9)],
        [],
    ]
    with pytest.raises(InvalidInput, match="draw fewer"):
        train_tagger(labelled_df, max_chars=100)


def test_only_rules_apply_without_training_examples(spark):
    untrained_tagger = train_tagger(table(spark, [], LABELLED_SCHEMA))
    docs = documents(spark, [(1, "Mr. Quill: a@b.example")])
    [row] = with_pii_spans(docs, untrained_tagger).collect()
    assert row.spans == [("email", 11, 22, True)]


def test_sample_report_matches_rules_with_few_extra_spans(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    rows = docs.join(
        jobs.personal_data_spans(spark, sample_dir), "doc_id", "left"
    ).collect()
    n_docs_with_extra_spans = 0
    for row in rows:
        rule_spans = find_reference_matches(row.text)
        serialized_spans = [":".join(map(str, span)) for span in rule_spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(s[0] == kind for s in rule_spans)
            for kind in REFERENCE_PATTERNS
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        n_docs_with_extra_spans += row.spans != ",".join(serialized_spans)
    assert n_docs_with_extra_spans <= 0.01 * len(rows)

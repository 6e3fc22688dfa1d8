import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pubsync.llm import infilling
from pubsync.llm.infilling import InfillingConfig, with_infilling, with_restored_text
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    get_physical_plan,
    prose,
    table,
    add_conflicting_columns,
)


def get_random_draws(doc_id):
    digest = hashlib.sha256(
        f"1:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    return [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]


def reference_infill(text, draws):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    if draws[3] % 100 < 20:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


def assert_batch_matches_reference(rows):
    texts, draws = zip(*rows, strict=True)
    draw_columns = map(pa.array, zip(*draws, strict=True))
    output_columns = [
        pa.array(c)
        for c in InfillingConfig().rearrange(
            pa.array(texts, pa.string()), *draw_columns
        )
    ]
    actual = zip(*(values.to_pylist() for values in output_columns), strict=True)
    assert list(actual) == [reference_infill(*row) for row in rows]
    [restored] = InfillingConfig().restore(output_columns[4], output_columns[1])
    assert restored.to_pylist() == [text or "" for text in texts]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.none() | st.text() | st.text("<>PSM é🙂@[`{"),
            st.lists(st.integers(0, 2**32 - 1), min_size=4, max_size=4),
        ),
        min_size=1,
        max_size=6,
    )
)
def test_any_batch_matches_reference_and_round_trips(rows):
    assert_batch_matches_reference(rows)


def test_chunked_byte_copy_matches_reference(monkeypatch):
    monkeypatch.setattr(infilling, "_STRETCH_BYTES", 7)
    assert_batch_matches_reference(
        [(prose(n, words=n % 9), get_random_draws(n)) for n in range(200)]
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [*make_edge_case_rows(), (200, "holds <M> already"), (201, "<P<S<M")]
    docs = add_conflicting_columns(documents(spark, rows), "form", "output", "restored")
    result_df = with_restored_text(with_infilling(docs))
    result_rows = result_df.collect()
    assert len(result_rows) == len(rows) and "Exchange" not in get_physical_plan(
        result_df
    )
    for row in result_rows:
        actual = (row.n_units, row.form, row.prefix_chars, row.middle_chars, row.output)
        assert actual == reference_infill(row.text, get_random_draws(row.doc_id))
        assert row.restored == (row.text or "") and row["row"] == {1: "row"}


def test_supports_custom_markers_and_rates(spark):
    config = InfillingConfig(100, 100, 7, "<|pre|>", "<|middle|>", "«suf»")
    docs = documents(spark, [(n, prose(n) + "<P>") for n in range(20)])
    for row in with_restored_text(with_infilling(docs, config), config).collect():
        assert row.output.startswith("«suf»") and row.restored == row.text


def test_restore_returns_null_when_output_does_not_match_form(spark):
    # All cases except the last are intentionally malformed.
    cases = {
        ("<P>a<S>c", "psm"): None,
        ("<P>a<S>c<M>b", "spm"): None,
        ("x<P>a<S>c<M>b", "psm"): None,
        ("<P>a<S>c<M>b", None): None,
        (None, "plain"): None,
        ("<S>c<P>a<M>b", "spm"): "abc",
    }
    restored_df = with_restored_text(
        table(spark, cases, "output string, form string").coalesce(1)
    )
    assert {
        (row.output, row.form): row.restored for row in restored_df.collect()
    } == cases


@pytest.mark.parametrize("marker", ["", "<S>", "S", "##", ">x"])
def test_rejects_ambiguous_markers(marker):
    with pytest.raises(ValueError, match="overlap"):
        InfillingConfig(prefix_marker=marker)


def test_handles_empty_input(spark):
    assert with_restored_text(with_infilling(documents(spark, []))).collect() == []

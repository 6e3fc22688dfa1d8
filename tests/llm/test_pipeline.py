from collections import Counter

import pytest

import corpus_pipeline
from pubsync.llm import frames
from pubsync.llm.frames import DOCUMENT_COLUMNS, read_table, with_stored_position
from pubsync.llm.jobs import PIECE_MODEL, resolve_tokenizer_path
from pubsync.llm.mixing import build_balanced_mixture, build_schedule
from pubsync.llm.pieces import with_decoded_text
from pubsync.llm.simhash import find_near_duplicates
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    get_physical_plan,
    collect_sorted_rows,
    table,
    add_conflicting_columns,
)


def test_pipeline_applies_every_stage_to_sample(spark, sample_dir, tmp_path):
    result = corpus_pipeline.run(spark, str(sample_dir), tmp_path)
    filtered_df, deduplicated_df, mixed_df, _ = (
        spark.read.parquet(str(tmp_path / name)) for name, _ in corpus_pipeline.STAGES
    )
    assert (
        filtered_df.columns
        == deduplicated_df.columns
        == mixed_df.columns
        == list(DOCUMENT_COLUMNS)
    )

    labels = read_table(spark, sample_dir, "labels")
    input_counts = Counter(row.quality for row in labels.collect())
    retained_counts = Counter(
        row.quality for row in labels.join(filtered_df, "doc_id").collect()
    )
    assert (
        retained_counts[1] >= 0.99 * input_counts[1]
        and retained_counts[0] <= 0.05 * input_counts[0]
    )

    component_ids_df = (
        find_near_duplicates(filtered_df).select("component_id").distinct()
    )
    assert collect_sorted_rows(deduplicated_df.select("doc_id")) == collect_sorted_rows(
        component_ids_df
    )
    before, after = (
        Counter(row.source for row in docs.collect())
        for docs in (deduplicated_df, mixed_df)
    )
    assert before.keys() == after.keys() and max(after.values()) < max(before.values())

    schedule_df = build_schedule(
        deduplicated_df, build_balanced_mixture(deduplicated_df)
    ).where("in_mix")
    positions = [
        collect_sorted_rows(df.select("doc_id", "position"))
        for df in (result, schedule_df)
    ]
    assert positions[0] == positions[1]

    decoded_df = with_decoded_text(result, resolve_tokenizer_path(PIECE_MODEL)).select(
        *DOCUMENT_COLUMNS
    )
    assert collect_sorted_rows(decoded_df) == collect_sorted_rows(mixed_df)
    assert (
        corpus_pipeline.run(spark, str(sample_dir), tmp_path).inputFiles()
        == result.inputFiles()
    )


def test_directly_chained_stages_preserve_mix_order(spark, tmp_path):
    documents(spark, [(n, "text") for n in range(40)]).write.parquet(
        str(tmp_path / "docs")
    )
    mixed_df = corpus_pipeline.mix_sources(
        spark, spark.read.parquet(str(tmp_path / "docs")), ""
    )
    encoded_df = corpus_pipeline.encode_pieces(spark, mixed_df, "").select(
        "position", "doc_id"
    )
    assert sorted(encoded_df.collect()) == list(
        enumerate(row.doc_id for row in mixed_df.collect())
    )


@pytest.mark.parametrize(("most_files", "broadcasts"), [(9, True), (8, False)])
def test_stored_positions_follow_sort_order_across_files(
    spark, tmp_path, settings, monkeypatch, most_files, broadcasts
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(frames, "_MOST_FILES_TO_BROADCAST", most_files)
    spark.range(0, 50, 1, 3).write.option("maxRecordsPerFile", 7).parquet(
        str(tmp_path / "sorted")
    )
    indexed_df = with_stored_position(spark.read.parquet(str(tmp_path / "sorted")))
    assert sorted(indexed_df.collect()) == [(n, n) for n in range(50)]
    assert ("BroadcastExchange" in get_physical_plan(indexed_df)) == broadcasts


@pytest.fixture(scope="module")
def unlabelled(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    table(spark, [], "doc_id bigint, quality int").write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return str(corpus_dir)


# The edge-case rows include five blank texts and three copies of one row. Their sources have
# 5, 8 and 9 rows.
@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("filter_quality", 5),
        ("drop_near_duplicates", 6),
        ("mix_sources", 1),
        ("encode_pieces", 0),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, unlabelled, name, dropped):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = add_conflicting_columns(
        documents(spark, make_edge_case_rows()), "keep", "slot", "piece_ids"
    )
    assert (
        len(stage(spark, docs, unlabelled).collect())
        == len(make_edge_case_rows()) - dropped
    )
    assert stage(spark, documents(spark, []), unlabelled).collect() == []

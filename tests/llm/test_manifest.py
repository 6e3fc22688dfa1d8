import hashlib

import pytest
from pyspark.sql import functions as F

from pubsync.llm.__main__ import main
from pubsync.llm.manifest import (
    Manifest,
    MerkleTreeShape,
    build_audit_report,
    build_manifest,
    folded_root,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    make_edge_case_rows,
    collect_sorted_rows,
    table,
    add_conflicting_columns,
)
from tests.metrics import Measured


def sha256_hex(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def compute_leaf_hash(doc_id, text, lang, source, n_chars):
    values = (doc_id, source, lang, n_chars, text)
    return sha256_hex(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def build_merkle_tree(nodes, fanout):
    """Build a Merkle tree in memory and return its root and each leaf's proof (sibling hashes)."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        for proof, position in zip(proofs, positions, strict=True):
            start = position - position % fanout
            proof += nodes[start:position] + nodes[position + 1 : start + fanout]
        nodes = [
            sha256_hex(*nodes[offset : offset + fanout])
            for offset in range(0, len(nodes), fanout)
        ]
        positions = [position // fanout for position in positions]
    return nodes[0], proofs


def build_reference_manifest(rows, fanout=8):
    """Return the expected (doc_id, leaf, subroot, root, proof digest) for each row."""
    languages = sorted(
        {row[2] for row in rows}, key=lambda v: (v is not None, (v or "").encode())
    )
    groups = [
        sorted(
            (row[0] is not None, row[0], compute_leaf_hash(*row))
            for row in rows
            if row[2] == lang
        )
        for lang in languages
    ]
    trees = [
        build_merkle_tree([leaf for *_, leaf in group], fanout) for group in groups
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees], fanout)
    return collect_sorted_rows(
        (doc_id, leaf, subroot, root, sha256_hex(*leaf_proof, *subroot_proof))
        for group, (subroot, leaf_proofs), subroot_proof in zip(
            groups, trees, subroot_proofs, strict=True
        )
        for (_, doc_id, leaf), leaf_proof in zip(group, leaf_proofs, strict=True)
    )


def make_rows_by_language(sizes):
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    return [
        ((n * 7_919) % 10_007 - 50, f"Text {n}", lang, "s", n)
        for n, lang in enumerate(langs)
    ]


def assert_matches_reference(docs, rows, shape=MerkleTreeShape()):
    report_rows = build_audit_report(build_manifest(docs, shape=shape), docs).collect()
    assert collect_sorted_rows(
        row[:5] for row in report_rows
    ) == build_reference_manifest(rows, shape.fanout)
    assert all(row.verified and row.folded_root == row.root for row in report_rows)


@pytest.mark.parametrize("shape", [MerkleTreeShape(), MerkleTreeShape(3, 2)])
def test_trees_match_reference_at_boundary_sizes(spark, shape):
    sizes = {None: 2, "": 1, "-": 8, "Z": 9, "a": 64, "é": 65, "￿": 512, "🙂": 513}
    rows = make_rows_by_language(sizes | {f"language {n}": n for n in range(1, 12)})
    assert_matches_reference(
        table(spark, rows, DOCUMENTS_SCHEMA).repartition(3), rows, shape
    )


def test_single_leaf_is_the_root(spark):
    rows = make_rows_by_language({"en": 1})
    [row] = build_manifest(table(spark, rows, DOCUMENTS_SCHEMA)).proofs().collect()
    assert (
        row.leaf == row.subroot == row.root == compute_leaf_hash(*rows[0])
        and row.proof == []
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = documents(
        spark, [*make_edge_case_rows(), (2**62 + 1, "b"), (2**62, "a"), (-(2**63), "c")]
    )
    conflicting_df = add_conflicting_columns(
        docs, "digest", "tree", "index", "place", "copy"
    )
    assert_matches_reference(conflicting_df, docs.collect())


def test_persisted_manifest_stores_subset_of_levels_and_detects_changes(
    spark, tmp_path
):
    rows = [(n, f"Text {n}", "en", "s", None) for n in range(100)]
    build_manifest(
        table(spark, rows, DOCUMENTS_SCHEMA), tmp_path, MerkleTreeShape(4, 2)
    )
    stored_levels = sorted(path.name for path in (tmp_path / "documents").iterdir())
    assert stored_levels == ["level-0", "level-2", "level-4"]

    manifest = Manifest.open(spark, tmp_path)
    assert (
        manifest.proofs().where(folded_root("leaf", "proof") == F.col("root")).count()
        == 100
    )
    # Audit an intentionally corrupted copy of the corpus.
    corrupted_rows = [
        (0, "text 0", "en", "s", None),
        (1, "Text 1", "de", "s", None),
        *rows[3:],
        rows[4],
    ]
    audit_df = manifest.audit(
        table(spark, [*corrupted_rows, (None, "", None, None, 0)], DOCUMENTS_SCHEMA)
    )
    assert collect_sorted_rows(
        audit_df.where("NOT verified").select("doc_id", "finding")
    ) == [
        (0, "altered"),
        (1, "altered"),
        (2, "missing"),
        (4, "unlisted"),
        (None, "unlisted"),
    ]


def test_selection_proofs_rebuild_only_required_subtrees(spark, tmp_path):
    rows = make_rows_by_language({"en": 6_000, "de": 70, None: 1})
    manifest = build_manifest(
        table(spark, rows, DOCUMENTS_SCHEMA), tmp_path / "all", MerkleTreeShape(4, 2)
    )
    selected_rows = [rows[0], rows[0], rows[4_000], rows[6_069], rows[-1]]
    unlisted_rows = [(None, "", None, None, 0), (10**9, "", None, None, 0)]
    selection_df = table(spark, selected_rows + unlisted_rows, DOCUMENTS_SCHEMA)
    selected_ids = {row[0] for row in selected_rows}

    with Measured(spark) as metrics:
        proof_rows = manifest.proofs(
            add_conflicting_columns(selection_df, "tree", "index", "top")
        ).collect()
    actual = (
        (*row[:4], sha256_hex(*(left + right for left, right in row.proof)))
        for row in proof_rows
    )
    assert collect_sorted_rows(actual) == [
        row for row in build_reference_manifest(rows, 4) if row[0] in selected_ids
    ]
    max_nodes_per_proof = len(manifest.document_levels) * manifest.shape.subtree_size
    assert (
        metrics.rows_shuffled
        <= len(selected_ids) * max_nodes_per_proof
        < len(rows) / 10
    )
    assert manifest.proofs(documents(spark, [])).collect() == []

    selection_df.write.parquet(str(tmp_path / "documents.parquet"))
    path_args = ["--corpus", str(tmp_path), "--output", str(tmp_path / "proofs")]
    main(["selection_proofs", *path_args, "--manifest", str(tmp_path / "all")], spark)
    assert sorted(
        spark.read.parquet(str(tmp_path / "proofs/result")).collect()
    ) == sorted(proof_rows)


def test_handles_empty_input(spark):
    manifest = build_manifest(documents(spark, []))
    assert (
        manifest.root is None and manifest.audit(documents(spark, [])).collect() == []
    )

"""Merkle manifest: a root digest for a corpus and a short inclusion proof for each document.

Each language has a tree whose leaves are its documents. The roots of those trees, the *subroots*,
are the leaves of a top-level tree. A node is the hex-encoded SHA-256 of a *run* of up to ``fanout``
child nodes. The root of a single-leaf tree is the leaf itself.

Only every ``stride``-th level is persisted. The nodes between two persisted levels form aligned
subtrees of bounded size. Proofs are built top-down: each subtree is collected into one row, its
internal nodes are recomputed, sibling digests are attached to its members, and the internal nodes
are dropped. Proofs are therefore shuffled once per subtree rather than once per document, and text
is never shuffled. Proofs for a subset of documents recompute only the subtrees above them.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pubsync.functions import ColumnOrName, first_matching_label, is_true
from pubsync.operators.joins import semi_join, skew_join
from pubsync.operators.sequences import with_preceding_aggregates, row_count
from pubsync.sources.storage import (
    Folder,
    OutputPath,
    resolve_job_folder,
    materialize,
    scratch_scope,
)

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

# Each proof step holds the concatenated digests of the left siblings and of the right siblings.
_EMPTY_PROOF_SQL = "CAST(array() AS array<struct<left: string, right: string>>)"
_NODE_COLUMNS = ("tree", "width", "index", "digest")


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _length_prefixed(name: str) -> Column:
    """Prefix a value with its byte length so that rows serialize unambiguously; null becomes "-"."""
    text = F.col(name).cast("string")
    return F.coalesce(
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
    )


def leaf_digest() -> Column:
    """Return the digest of a document's `LEAF_COLUMNS`."""
    return _sha256(F.concat(*map(_length_prefixed, LEAF_COLUMNS)))


def folded_root(leaf: ColumnOrName, proof: ColumnOrName) -> Column:
    """Recompute the root from a leaf and its proof, which is enough to verify a document."""
    return F.aggregate(
        proof,
        leaf,
        lambda acc, step: _sha256(F.concat(step["left"], acc, step["right"])),
    )


def proof_digest(proof: ColumnOrName) -> Column:
    """Return the digest of all siblings in a proof, ordered leaf to root and left to right."""
    return _sha256(
        F.array_join(
            F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""
        )
    )


def _div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _hex_to_fraction(hex_string: Column) -> Column:
    """Map a hex string monotonically to a number from 0 to 1, for range partitioning."""
    return F.conv(F.rpad(hex_string, 12, "0"), 16, 10).cast("double") / 16**12


@dataclass(frozen=True)
class MerkleTreeShape:
    """A tree's ``fanout`` and the ``stride`` between persisted levels, which affects no digest.

    A level is a DataFrame of `_NODE_COLUMNS`, where ``width`` is the tree's node count at that
    level. A tree reduced to one node propagates it unchanged, so all trees have the same height.
    """

    fanout: int = 8
    stride: int = 3

    def __post_init__(self) -> None:
        if self.fanout < 2 or self.stride < 1 or self.subtree_size > 4_096:
            raise ValueError(
                "fanout ** stride must be from 2 to 4,096, as a subtree is one row"
            )

    @property
    def subtree_size(self) -> int:
        return self.fanout**self.stride

    def _runs(self, nodes_col: str) -> Column:
        starts = F.sequence(F.lit(1), F.size(nodes_col), F.lit(self.fanout))
        return F.transform(starts, lambda start: F.slice(nodes_col, start, self.fanout))

    def _is_hashed(self, height: int) -> Column:
        return F.col("width") > self.fanout**height

    def _gathered(self, level: DataFrame) -> DataFrame:
        """Collect each subtree's ``members`` into one row, keyed by the ``index`` of its root."""
        members = F.sort_array(F.collect_list("member")).alias("members")
        member = F.struct("index", *level.drop("tree", "width", "index").columns).alias(
            "member"
        )
        root_index = _div(F.col("index"), self.subtree_size).alias("index")
        grouped = level.select("tree", "width", root_index, member).groupBy(
            "tree", "index"
        )
        return grouped.agg(F.max("width").alias("width"), members)

    def _regrown(self, subtrees: DataFrame) -> DataFrame:
        """Recompute each subtree's runs at every height, leaving its root in ``nodes``."""
        subtrees = subtrees.withColumn("nodes", F.col("members.digest"))
        for height in range(self.stride):
            parents = F.transform(
                f"runs_{height}", lambda run: _sha256(F.array_join(run, ""))
            )
            subtrees = subtrees.withColumn(
                f"runs_{height}", self._runs("nodes")
            ).withColumn(
                "nodes",
                F.when(self._is_hashed(height), parents).otherwise(F.col("nodes")),
            )
        return subtrees

    def _next_stored_level(self, level: DataFrame) -> DataFrame:
        width = _div(F.col("width") - 1, self.subtree_size) + 1
        roots = self._regrown(self._gathered(level.select(*_NODE_COLUMNS)))
        return roots.select("tree", width, "index", F.col("nodes")[0]).toDF(
            *_NODE_COLUMNS
        )

    def grow(self, base_level: DataFrame, folder: Folder) -> list[DataFrame]:
        """Write levels above a persisted base until each tree has one node; return all levels."""
        levels = [base_level]
        max_width = base_level.agg(F.max("width")).first()[0] or 0
        while max_width > self.subtree_size ** (len(levels) - 1):
            target = folder / f"level-{len(levels) * self.stride}"
            levels.append(
                target.write_once(partial(self._next_stored_level, levels[-1]))
            )
        return levels

    def above(self, leaves: DataFrame, levels: Sequence[DataFrame]) -> list[DataFrame]:
        """Filter each of the ``levels`` to the subtrees on the paths from ``leaves`` to the root."""

        def prune_level(level_index: int, level: DataFrame) -> DataFrame:
            root_index = _div(F.col("index"), self.subtree_size ** (level_index + 1))
            keyed = level.withColumn("top", _div(F.col("index"), self.subtree_size))
            on_path = semi_join(
                keyed, leaves.withColumn("top", root_index), "tree", "top"
            )
            return on_path.select(*level.columns)

        return [
            prune_level(level_index, level) for level_index, level in enumerate(levels)
        ]

    def _steps(self, member: Column) -> Column:
        """Return the proof steps from a member to the root of its subtree."""

        def build_step(height: int) -> Column:
            node_index = _div(member["index"] % self.subtree_size, self.fanout**height)
            run = F.get(f"runs_{height}", _div(node_index, self.fanout).cast("int"))
            offset = (node_index % self.fanout).cast("int")
            sides = {
                "left": F.slice(run, 1, offset),
                "right": F.slice(run, offset + 2, self.fanout),
            }
            siblings = (
                F.array_join(nodes, "").alias(side) for side, nodes in sides.items()
            )
            return F.when(self._is_hashed(height), F.struct(*siblings))

        return F.array_compact(F.array(*map(build_step, range(self.stride))))

    def descend(
        self, levels: Sequence[DataFrame], nodes: DataFrame, *inherited_cols: str
    ) -> DataFrame:
        """Extend the ``proof`` of the top ``nodes`` down through ``levels`` to the lowest one."""
        for level in reversed(levels):
            # Both sides grow with the corpus, so force a sort-merge join instead of a broadcast.
            parents = nodes.select("tree", "index", "proof", *inherited_cols).hint(
                "merge"
            )
            subtrees = self._regrown(
                self._gathered(level).join(parents, ["tree", "index"])
            )
            members = F.transform(
                "members", lambda member: member.withField("own", self._steps(member))
            )
            nodes = subtrees.select(
                "tree", "proof", *inherited_cols, F.inline_outer(members)
            )
            nodes = nodes.withColumn("proof", F.concat("own", "proof")).drop("own")
        return nodes


def _build_numbered_leaves(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``digest`` and ``copy``, the row number per ID in digest order."""
    leaves = docs.select(
        F.col("doc_id").cast("bigint"), "lang", leaf_digest().alias("digest")
    )
    keyed = materialize(leaves).withColumn("place", _hex_to_fraction(F.col("digest")))
    return with_preceding_aggregates(
        keyed, ["doc_id"], "place", "digest", copy=row_count()
    ).drop("place")


def _build_document_level(docs: DataFrame) -> DataFrame:
    """Build the leaves of each language's tree, spreading large languages across many tasks."""
    null_id_key = -(2.0**64) * (2 - _hex_to_fraction(F.col("digest")))
    leaves = materialize(_build_numbered_leaves(docs)).withColumns(
        {
            "tree": _length_prefixed("lang"),
            "place": F.coalesce(F.col("doc_id").cast("double"), null_id_key),
        }
    )
    widths = materialize(leaves.groupBy("tree").agg(F.count("*").alias("width")))
    ranked = with_preceding_aggregates(
        leaves, ["tree"], "place", "doc_id", "copy", index=row_count()
    )
    return skew_join(ranked, widths, "tree").select(
        *_NODE_COLUMNS, "doc_id", "copy", "lang"
    )


def _build_language_level(leaves: DataFrame, subroots: DataFrame) -> DataFrame:
    """Build the leaves of the top-level tree; ``below`` identifies each subroot's language tree."""
    tree_langs = leaves.where("index = 0").select("tree", "lang")
    languages = materialize(subroots.select("tree", "digest").join(tree_langs, "tree"))
    keyed = languages.withColumn(
        "place", F.coalesce(_hex_to_fraction(F.hex("lang")), F.lit(-1.0))
    )
    ranked = with_preceding_aggregates(keyed, [], "place", "lang", rank=row_count())
    node_exprs = (
        "'' AS tree",
        f"{languages.count()}L AS width",
        "rank AS index",
        "digest",
    )
    return ranked.selectExpr(*node_exprs, "tree AS below")


@dataclass(frozen=True)
class Manifest:
    """The Merkle ``root`` of a corpus (None if empty) and the persisted levels of its trees."""

    root: str | None
    shape: MerkleTreeShape
    document_levels: Sequence[DataFrame]
    language_levels: Sequence[DataFrame]

    @classmethod
    def open(cls, spark: SparkSession, path: str | os.PathLike) -> Manifest:
        """Load the manifest that `build_manifest` wrote to ``path``."""
        folder = Folder(spark, path)
        metadata = json.loads((folder / "manifest.json").read_note())
        shape = MerkleTreeShape(**metadata["shape"])
        levels = (
            [
                (folder / kind / f"level-{n * shape.stride}").read()
                for n in range(metadata[kind])
            ]
            for kind in ("documents", "languages")
        )
        return cls(metadata["root"], shape, *levels)

    def _with_proofs(self, *document_levels: DataFrame) -> DataFrame:
        *lower_levels, top_level = self.language_levels
        subroots = self.shape.descend(
            lower_levels, top_level.withColumn("proof", F.expr(_EMPTY_PROOF_SQL))
        )
        subroots = subroots.selectExpr("below AS tree", "digest AS subroot", "proof")
        *lower_levels, top_level = document_levels
        proofs_df = self.shape.descend(
            lower_levels, top_level.join(subroots, "tree"), "subroot"
        )
        root = F.lit(self.root).cast("string")
        return proofs_df.withColumnRenamed("digest", "leaf").withColumn("root", root)

    def proofs(self, wanted: DataFrame | None = None) -> DataFrame:
        """Return each document's ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof``.

        If ``wanted`` is given, only leaves matching its ``doc_id`` values are returned, once each.
        Requested IDs that are null or absent from the manifest produce no row.
        """
        leaves, *upper_levels = self.document_levels
        leaves = leaves.select(*_NODE_COLUMNS, "doc_id")
        if wanted is None:
            proofs_df = self._with_proofs(leaves, *upper_levels)
        else:
            ids = wanted.select(F.col("doc_id").cast("bigint"))
            selected = materialize(
                semi_join(leaves, ids, "doc_id").select("tree", "index")
            )
            subtree_proofs = self._with_proofs(
                *self.shape.above(selected, [leaves, *upper_levels])
            )
            proofs_df = subtree_proofs.join(selected, ["tree", "index"], "left_semi")
        return proofs_df.select("doc_id", "leaf", "subroot", "root", "proof")

    def audit(self, docs: DataFrame) -> DataFrame:
        """Verify a corpus copy; return `proofs` plus ``folded_root``, ``verified`` and ``finding``.

        Each row of ``docs`` is hashed and combined with the manifest's proof for its ID. The row is
        ``intact`` and verified if this reproduces the root, and ``altered`` otherwise. A leaf with
        no row is ``missing`` and a row with no leaf is ``unlisted``; both have a null folded root.

        Rows with a duplicate or null ID are matched to leaves in digest order. Altering one of
        them may therefore cause others to fail too, but an altered row never passes.
        """
        join_key = F.struct("doc_id", "copy").alias("identity")
        expected = self.document_levels[0].select(join_key, *_NODE_COLUMNS)
        actual = _build_numbered_leaves(docs).select(
            join_key, F.col("digest").alias("shown")
        )
        joined = expected.join(actual, "identity", "full")
        joined = materialize(joined.select(*_NODE_COLUMNS, "identity.doc_id", "shown"))

        proofs_df = self._with_proofs(
            joined.where("tree IS NOT NULL"), *self.document_levels[1:]
        )
        recomputed = proofs_df.withColumn("folded_root", folded_root("shown", "proof"))
        unlisted = joined.where("tree IS NULL").select("doc_id", "shown")
        verified = is_true(F.col("folded_root") == F.col("root"))
        findings = {
            "intact": verified,
            "missing": F.isnull("shown"),
            "unlisted": F.isnull("leaf"),
        }
        return recomputed.unionByName(unlisted, allowMissingColumns=True).select(
            "doc_id",
            "leaf",
            "subroot",
            "root",
            "proof",
            "folded_root",
            verified.alias("verified"),
            first_matching_label(findings, "altered").alias("finding"),
        )


def build_manifest(
    docs: DataFrame,
    output: OutputPath = None,
    shape: MerkleTreeShape = MerkleTreeShape(),
) -> Manifest:
    """Write the manifest for ``docs``, resuming any partial build in ``output``.

    Every row becomes a leaf, including duplicates, and its full text is hashed. Null and empty
    values hash differently in every column. Leaves are sorted by ``doc_id`` (nulls first), then by
    digest. Languages are sorted in byte order (nulls first). Empty input has no root and no proofs.
    """
    folder = resolve_job_folder(docs.sparkSession, "manifest", output)
    folder.claim("shape", repr(shape))
    if not (metadata_file := folder / "manifest.json").exists():
        with scratch_scope():
            leaves = (folder / "documents/level-0").write_once(
                partial(_build_document_level, docs)
            )
            document_levels = shape.grow(leaves, folder / "documents")
            build_subroots = partial(_build_language_level, leaves, document_levels[-1])
            subroots = (folder / "languages/level-0").write_once(build_subroots)
            language_levels = shape.grow(subroots, folder / "languages")
        [root] = language_levels[-1].agg(F.max("digest")).first()
        level_counts = {
            "documents": len(document_levels),
            "languages": len(language_levels),
        }
        metadata_file.write_note(
            json.dumps({"root": root, "shape": asdict(shape), **level_counts})
        )
    return Manifest.open(docs.sparkSession, folder)


def build_audit_report(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Run `Manifest.audit` and replace ``proof``, by far the largest column, with its digest."""
    audited = manifest.audit(docs).withColumn("proof", proof_digest("proof"))
    return audited.withColumnRenamed("proof", "proof_sha256")

"""Jobs that apply each corpus operator, with default settings, to a full table in a corpus folder.

The folder contains ``documents``, ``labels``, ``pages`` and ``embeddings`` as ``NAME.parquet``; each
job reads only the tables it needs. See the operators' docstrings for how edge cases are handled.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubsync.errors import InvalidInput
from pubsync.functions import is_true, coalesce_zero
from pubsync.llm import (
    bit_slices,
    context_tree,
    mixing,
    pieces,
    pii,
    quality,
    sharding,
    simhash,
)
from pubsync.llm.frames import DOCUMENT_COLUMNS, create_literal_table, read_table
from pubsync.llm.infilling import InfillingConfig, with_infilling, with_restored_text
from pubsync.llm.manifest import Manifest, build_audit_report, build_manifest
from pubsync.llm.pii_examples import create_synthetic_examples_df
from pubsync.llm.pii_rules import RULE_KINDS
from pubsync.llm.syncmers import with_anchors
from pubsync.llm.token_counts import with_token_counts
from pubsync.llm.url_filter import ALLOW, BLOCK, compile_rules, classify_urls
from pubsync.sources.storage import OutputPath, resolve_job_folder, materialize

CorpusPath = str | os.PathLike

# URL filter rules for the crawl, as (host, path, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def resolve_tokenizer_path(name: str | os.PathLike) -> Path:
    """Resolve a vocabulary file from an absolute path or a name relative to TOKENIZER_DIR."""
    path = Path(os.environ.get("TOKENIZER_DIR", ""), name)
    if not path.is_file():
        raise InvalidInput(
            f"there is no file {path}; give its full path or set TOKENIZER_DIR"
        )
    return path


def _read_documents(spark: SparkSession, corpus: CorpusPath) -> DataFrame:
    return read_table(spark, corpus, "documents").select(*DOCUMENT_COLUMNS)


def url_verdicts(
    spark: SparkSession,
    corpus: CorpusPath,
    rules: Sequence[tuple[str, str, str]] = URL_RULES,
) -> DataFrame:
    """Allow or block each page by the longest rule matching its URL; allow it if none matches."""
    rule_index = compile_rules(
        create_literal_table(spark, rules, "host string, path string, verdict string")
    )
    classified_df = classify_urls(read_table(spark, corpus, "pages"), rule_index)
    return classified_df.select("page_id", "host", "path", "rule", "verdict")


def mixing_schedule(
    spark: SparkSession, corpus: CorpusPath, keep: float = 0.8
) -> DataFrame:
    """Schedule documents in the most balanced source mixture that retains the fraction ``keep``."""
    docs = _read_documents(spark, corpus)
    return mixing.build_schedule(docs, mixing.build_balanced_mixture(docs, keep))


def language_model_scores(
    spark: SparkSession, corpus: CorpusPath, folds: int = 10
) -> DataFrame:
    """Score each document with a language model trained on the corpus, holding out one fold.

    The fold is the CRC-32 of ``doc_id`` as a string, modulo ``folds``. Null ids are also held out.
    """
    is_training = is_true(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds != 0
    )
    scores_df = context_tree.score_documents(
        _read_documents(spark, corpus), is_training
    )
    return scores_df.select(
        "doc_id", (~is_training).alias("held_out"), *scores_df.columns[1:]
    )


def near_duplicate_groups(spark: SparkSession, corpus: CorpusPath) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id among its near-duplicates."""
    groups_df = simhash.find_near_duplicates(_read_documents(spark, corpus))
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def corpus_shards(
    spark: SparkSession,
    corpus: CorpusPath,
    max_bytes: int = sharding.SHARD_BYTES,
    output: OutputPath = None,
) -> DataFrame:
    """Write shards of at most ``max_bytes`` of text, and return each document's shard assignment."""
    output_dir = resolve_job_folder(spark, "corpus_shards", output)
    sharded_df, shard_index_df = sharding.write_shards(
        _read_documents(spark, corpus), output_dir, max_bytes
    )
    assignments_df = sharded_df.select("doc_id", "n_bytes", "shard_id").join(
        shard_index_df, "shard_id"
    )
    return assignments_df.select("doc_id", "n_bytes", *shard_index_df.columns)


def quality_scores(spark: SparkSession, corpus: CorpusPath) -> DataFrame:
    """Train a quality classifier on ``labels``, then score each document and flag those to keep."""
    scored_df = quality.train_and_score(
        _read_documents(spark, corpus), read_table(spark, corpus, "labels")
    )
    return scored_df.select(
        "doc_id", "keep", "quality_score", "content_score", "metadata_score"
    )


def document_token_counts(
    spark: SparkSession,
    corpus: CorpusPath,
    tokenizer: str = WORD_TOKENIZER,
    limit: int = 2_048,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed ``limit`` tokens."""
    return with_token_counts(
        _read_documents(spark, corpus), resolve_tokenizer_path(tokenizer)
    ).select(
        "doc_id",
        coalesce_zero(F.octet_length("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
        "n_whole_tokens",
    )


def document_anchors(spark: SparkSession, corpus: CorpusPath) -> DataFrame:
    """Fingerprint each document by the hashes and positions of its closed syncmers."""
    return with_anchors(_read_documents(spark, corpus)).select(
        "doc_id", "fingerprint", "anchors"
    )


def nearest_embeddings(
    spark: SparkSession, corpus: CorpusPath, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each vector whose id is divisible by ``query_every``."""
    vectors_df = materialize(
        bit_slices.quantize(read_table(spark, corpus, "embeddings"))
    )
    queries_df = vectors_df.where(F.col("vec_id") % query_every == 0)
    return bit_slices.search(bit_slices.build_index(vectors_df), queries_df, k)


def sampled_pieces(
    spark: SparkSession, corpus: CorpusPath, model: str = PIECE_MODEL, seed: int = 0
) -> DataFrame:
    """Encode each document with a sampled subword segmentation, and check that it round-trips."""
    encoded_df = pieces.with_pieces(
        _read_documents(spark, corpus), resolve_tokenizer_path(model), seed=seed
    )
    return encoded_df.select("doc_id", "piece_ids", "n_pieces", "round_trips")


def infilled_documents(
    spark: SparkSession, corpus: CorpusPath, seed: int = 1
) -> DataFrame:
    """Move a random middle span to the end of 90% of texts, for fill-in-the-middle training."""
    transformed_df = with_infilling(
        _read_documents(spark, corpus), InfillingConfig(seed=seed)
    )
    return transformed_df.select("doc_id", "form", "output", "lang", "source")


def infilling_digests(
    spark: SparkSession, corpus: CorpusPath, seed: int = 1
) -> DataFrame:
    """Report each text's infilling split, with SHA-256 digests of its output and restored text."""
    config = InfillingConfig(seed=seed)
    restored_df = with_restored_text(
        with_infilling(_read_documents(spark, corpus), config), config
    )
    digest_cols = (
        F.sha2(name, 256).alias(f"{name}_sha256") for name in ("output", "restored")
    )
    return restored_df.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        *digest_cols,
    )


def corpus_manifest(
    spark: SparkSession, corpus: CorpusPath, output: OutputPath = None
) -> DataFrame:
    """Write the corpus's Merkle manifest, and return each document's inclusion proof."""
    return build_manifest(_read_documents(spark, corpus), output).proofs()


def selection_proofs(
    spark: SparkSession, corpus: CorpusPath, manifest: str = "manifest"
) -> DataFrame:
    """Fetch inclusion proofs for a subset of the documents covered by an existing manifest."""
    return Manifest.open(spark, manifest).proofs(_read_documents(spark, corpus))


def corpus_audit(
    spark: SparkSession, corpus: CorpusPath, manifest: str = "manifest"
) -> DataFrame:
    """Find the documents that were modified, removed or added since a manifest was written."""
    return build_audit_report(
        Manifest.open(spark, manifest), _read_documents(spark, corpus)
    )


def _read_documents_with_pii(
    spark: SparkSession, corpus: CorpusPath, examples: str
) -> DataFrame:
    training_df = (
        spark.read.parquet(examples)
        if examples
        else create_synthetic_examples_df(spark)
    )
    return pii.with_pii_spans(
        _read_documents(spark, corpus), pii.train_tagger(training_df)
    )


def personal_data_spans(
    spark: SparkSession, corpus: CorpusPath, examples: str = ""
) -> DataFrame:
    """List the PII spans in each document, with counts and a digest of the rule-based matches.

    The tagger is trained on the Parquet table ``examples``, or on synthetic examples by default.
    """
    rule_spans = F.filter("spans", lambda span: span["by_rule"])
    count_cols = (
        F.expr(
            f"bigint(size(filter(spans, s -> s.by_rule AND s.kind = '{kind}'))) AS n_{kind}"
        )
        for kind in RULE_KINDS
    )
    return _read_documents_with_pii(spark, corpus, examples).select(
        "doc_id",
        *count_cols,
        F.sha2(pii.format_spans(rule_spans), 256).alias("base_sha256"),
        pii.format_spans("spans").alias("spans"),
    )


def masked_documents(
    spark: SparkSession, corpus: CorpusPath, examples: str = ""
) -> DataFrame:
    """Mask the PII in each document by replacing each span with the name of its kind."""
    masked_df = pii.with_masked_text(_read_documents_with_pii(spark, corpus, examples))
    updated_cols = {
        "text": F.col("masked"),
        "n_chars": F.length("masked").cast("bigint"),
    }
    return masked_df.withColumns(updated_cols).select(*DOCUMENT_COLUMNS)

"""Prepare raw documents for training: filter, deduplicate, mix and tokenize.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All stages
but the last return the columns of ``documents``; other input columns are dropped. Every stage
returns an empty DataFrame for empty input, and none truncates long texts.

    spark-submit corpus_pipeline.py CORPUS OUTPUT
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pubsync.llm import mixing, pieces, quality, simhash
from pubsync.llm.frames import DOCUMENT_COLUMNS, read_table, with_stored_position
from pubsync.llm.jobs import PIECE_MODEL, resolve_tokenizer_path
from pubsync.session import build_session
from pubsync.sources.storage import OutputPath, resolve_job_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier co-trained on ``docs`` and the corpus labels.

    Null and blank texts are always dropped. If the labels lack either class, nothing else is.
    Duplicate rows are kept or dropped together. A null id, source or language does not cause a
    row to be dropped.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return quality.drop_low_quality(
        docs, quality.co_train(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Clusters are connected components of SimHash fingerprints (three-word shingles) within a
    Hamming distance of three. Identical rows count as duplicates, as do all null and blank texts.
    Null ids sort last.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Balance the sources as evenly as possible while keeping 80% of the documents.

    The largest sources are downsampled and the result is interleaved. A null source is treated as
    a separate source. Every row counts as one document, regardless of its id or text.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return mixing.mix_documents(docs, mixing.build_balanced_mixture(docs, keep=0.8))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with a sampled SentencePiece segmentation, validated by decoding it.

    ``position`` is the document's index in the mix and defines the training order; the mix is
    materialized first if necessary. A null text yields null pieces and an empty text yields no
    pieces. Duplicate rows get the same pieces but distinct positions.
    """
    docs = with_stored_position(docs.select(*DOCUMENT_COLUMNS))
    return pieces.with_pieces(docs, resolve_tokenizer_path(PIECE_MODEL)).drop("text")


STAGES = [
    ("filter_quality", filter_quality),
    ("drop_near_duplicates", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("encode_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output: OutputPath = None) -> DataFrame:
    """Run all stages on the corpus's ``documents`` table, checkpointing each result as Parquet.

    Rerunning with the same ``output`` resumes after the last completed stage.
    """
    folder = resolve_job_folder(spark, "corpus_pipeline", output)
    folder.claim("corpus", str(sf_dir))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = (folder / name).write_once(partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="folder of documents.parquet and labels.parquet")
    parser.add_argument("output", help="a new folder, or that of a stopped run")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus, arguments.output).show(truncate=60)

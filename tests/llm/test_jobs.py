import zlib

import duckdb
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pubsync.errors import InvalidInput
from pubsync.llm import jobs
from pubsync.llm.__main__ import main
from pubsync.llm.frames import read_table
from pubsync.statements import load_statement
from tests.compare import assert_same_table, query


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (jobs.url_verdicts, "pages"),
        (jobs.nearest_embeddings, "embeddings"),
        (jobs.infilling_digests, "documents"),
    ],
)
def test_job_matches_reference_sql(spark, sample_dir, job, name):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW {name} AS FROM read_parquet('{sample_dir}/{name}.parquet')"
    )
    assert_same_table(
        job(spark, sample_dir), query(connection, load_statement(job.__name__))
    )


def test_held_out_bits_per_byte_is_close_to_training(spark, sample_dir):
    prose_labels_df = read_table(spark, sample_dir, "labels").where("quality = 1")
    scores = (
        jobs.language_model_scores(spark, sample_dir)
        .join(prose_labels_df, "doc_id")
        .toPandas()
    )
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % n) % 10 == 0 for n in scores.doc_id
    ]
    training_median, held_out_median = scores.groupby("held_out").bits_per_byte.median()
    assert training_median < held_out_median < min(1.1 * training_median, 2.6)


def test_fingerprints_are_sixteen_hexadecimal_digits(spark, sample_dir):
    groups_df = jobs.near_duplicate_groups(spark, sample_dir)
    assert groups_df.where(~F.col("fingerprint").rlike("^[0-9a-f]{16}$")).isEmpty()


def test_cli_token_counts_match_tokenizer(spark, sample_dir, tmp_path):
    path_args = ["--corpus", str(sample_dir), "--output", str(tmp_path)]
    main(["document_token_counts", *path_args, "--limit", "500"], spark)
    counts_df = spark.read.parquet(str(tmp_path / "result"))
    tokenizer = Tokenizer.from_file(
        str(jobs.resolve_tokenizer_path(jobs.WORD_TOKENIZER))
    )
    for row in (
        read_table(spark, sample_dir, "documents")
        .join(counts_df, "doc_id", "left")
        .collect()
    ):
        n_tokens = len(tokenizer.encode(row.text, add_special_tokens=False))
        assert (row.n_bytes, row.n_tokens) == (len(row.text.encode()), n_tokens)
        assert row.over_limit == (n_tokens > 500)
    with pytest.raises(SystemExit):
        main(["document_token_counts", *path_args], spark)


def test_cli_writes_shards(spark, sample_dir, tmp_path):
    path_args = ["--corpus", str(sample_dir), "--output", str(tmp_path)]
    main(["corpus_shards", *path_args, "--max-bytes", "400000"], spark)
    shards_df = spark.read.parquet(str(tmp_path / "files/shards"))
    sizes = shards_df.groupBy("shard_id").agg(F.sum(F.octet_length("text"))).collect()
    assert len(sizes) > 4 and all(size <= 400_000 for _, size in sizes)
    assert shards_df.count() == read_table(spark, sample_dir, "documents").count()


def test_missing_tokenizer_file_raises_descriptive_error():
    with pytest.raises(InvalidInput, match="TOKENIZER_DIR"):
        jobs.resolve_tokenizer_path("missing.json")

"""CLI entry point: ``python -m pubsync.llm JOB --corpus FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from pubsync.errors import InvalidInput
from pubsync.llm import jobs
from pubsync.session import build_session
from pubsync.sources.storage import Folder

JOBS = (
    jobs.url_verdicts,
    jobs.quality_scores,
    jobs.language_model_scores,
    jobs.near_duplicate_groups,
    jobs.document_anchors,
    jobs.nearest_embeddings,
    jobs.mixing_schedule,
    jobs.document_token_counts,
    jobs.sampled_pieces,
    jobs.corpus_shards,
    jobs.personal_data_spans,
    jobs.masked_documents,
    jobs.infilled_documents,
    jobs.infilling_digests,
    jobs.corpus_manifest,
    jobs.selection_proofs,
    jobs.corpus_audit,
)


def _build_parser() -> argparse.ArgumentParser:
    """Build a subcommand per job, with an option for each parameter that has a scalar default."""
    parser = argparse.ArgumentParser(
        prog="python -m pubsync.llm", description="Prepare a corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).splitlines()[0]
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--corpus", required=True, help="folder of the tables NAME.parquet"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder, or a stopped job's"
        )
        for name, parameter in inspect.signature(job).parameters.items():
            if isinstance(default := parameter.default, int | float | str):
                option = f"--{name.replace('_', '-')}"
                help_text = f"default: {default}"
                subparser.add_argument(
                    option, type=type(default), default=default, help=help_text
                )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a job, write its result to ``OUTPUT/result`` and show the first rows."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    spark = spark or build_session()
    job = options.pop("job")
    output_dir = Folder(spark, options.pop("output"))
    try:
        output_dir.claim("settings", f"{job.__name__} {options}")
        if "output" in inspect.signature(job).parameters:
            options["output"] = output_dir / "files"
        (output_dir / "result").write_once(lambda: job(spark, **options)).show(
            truncate=60
        )
    except InvalidInput as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


if __name__ == "__main__":
    main()

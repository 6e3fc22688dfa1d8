from datetime import date

import pytest

from pubsync.cli import main
from pubsync.config import load_config
from pubsync.errors import InvalidInput
from tests.builders import reply, work

SETTINGS_TOML = """
[policy]
funder_marker = "Sample"
fixed_cutoff = 2020-01-01

[policy.template]
organizations = [{ type = "RESEARCHING", name = "The Lab" }]

[registry]
base_url = "https://registry.example.org/api"
token = "${REGISTRY_TOKEN}"
probe_login = ["auditor", "${REGISTRY_TOKEN}"]
"""


def test_config_reads_secrets_from_environment(tmp_path, monkeypatch):
    (path := tmp_path / "site.toml").write_text(SETTINGS_TOML)
    monkeypatch.delenv("REGISTRY_TOKEN", raising=False)
    with pytest.raises(InvalidInput, match="REGISTRY_TOKEN"):
        load_config(path, date(2026, 1, 1))

    # Dummy token for the test.
    monkeypatch.setenv("REGISTRY_TOKEN", "made-up")
    config = load_config(path, date(2026, 1, 1))
    assert config.registry.probe_login == ("auditor", "made-up")
    assert (config.policy.as_of, config.policy.cutoff) == (
        date(2026, 1, 1),
        date(2020, 1, 1),
    )
    assert config.policy.template.organizations[0]["name"] == "The Lab"


def test_config_rejects_ledger_database_with_recorded_replies(tmp_path):
    (path := tmp_path / "site.toml").write_text(
        '[ledger_database]\nurl = "jdbc:made-up"'
    )
    with pytest.raises(InvalidInput, match="rehearsals"):
        load_config(path, date(2026, 1, 1))


def test_run_output_ledger_can_be_used_as_job_input(spark, tables_of, tmp_path, capsys):
    accepted_reply = reply(1, "metadata_create", 1, 201, {"registry_id": 3_000_001})
    source = tables_of(work(1), work(2), registry_reply=[accepted_reply])
    common_args = ["--source", str(source), "--as-of", "2025-09-15", "--output"]

    main(["run", *common_args, str(tmp_path / "run")], spark)
    assert "new_metadata|2|1|1|0|0.5|" in capsys.readouterr().out.replace(" ", "")

    ledger_override = f"submission_ledger={tmp_path / 'run' / 'ledger'}"
    main(
        [
            "job",
            "new_publications",
            "--table",
            ledger_override,
            *common_args,
            str(tmp_path / "left"),
        ],
        spark,
    )
    remaining_df = spark.read.parquet(str(tmp_path / "left" / "result"))
    assert [row.pub_id for row in remaining_df.collect()] == [2]


def test_batch_cap_is_opt_in_and_reports_remaining_count(
    spark, tables_of, tmp_path, capsys
):
    run_args = [
        "run",
        "--source",
        str(tables_of(*map(work, range(201)))),
        "--as-of",
        "2025-09-15",
    ]
    main([*run_args, "--output", str(tmp_path / "whole")], spark)
    assert "|new_metadata|201|0|201|0|0.0|0|" in capsys.readouterr().out.replace(
        " ", ""
    )
    main(
        [
            *run_args,
            "--output",
            str(tmp_path / "capped"),
            "--batch-cap",
            "200",
            "--dry-run",
        ],
        spark,
    )
    assert "|new|200|1|" in capsys.readouterr().out.replace(" ", "")


def test_job_accepts_known_options_and_rejects_unknown_ones(
    spark, tables_of, tmp_path, capsys
):
    source = tables_of(work(1), work(2), work(3))
    job_args = [
        "job",
        "backlog_batches",
        "--source",
        str(source),
        "--as-of",
        "2025-09-15",
    ]
    main([*job_args, "--output", str(tmp_path), "--set", "size=2"], spark)
    batches_df = spark.read.parquet(str(tmp_path / "result")).select(
        "pub_id", "batch_no"
    )
    assert dict(batches_df.collect()) == {1: 1, 2: 1, 3: 2}
    with pytest.raises(SystemExit):
        main([*job_args, "--output", str(tmp_path), "--set", "colour=red"], spark)
    assert "no option colour" in capsys.readouterr().err


def test_missing_source_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["job", "new_publications", "--output", str(tmp_path)], spark)
    assert "--source" in capsys.readouterr().err


def test_jobs_command_lists_job_descriptions(capsys):
    main(["jobs"])
    assert "doi_backfill: Copy DOIs" in capsys.readouterr().out

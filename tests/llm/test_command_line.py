"""Tests for the corpus job CLI."""

import pytest

from tapeloom.llm import __main__ as command_line
from tests.llm.corpus import documents


def test_job_writes_output_files_and_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    documents(spark, ["one", "two"]).write.parquet(f"{tmp_path}/documents.parquet")
    path_args = [
        "--input",
        str(tmp_path),
        "--output",
        f"{tmp_path}/tokens",
        "--result",
        f"{tmp_path}/result",
    ]
    command_line.main(["stored_tokens", *path_args])
    assert sorted(
        row[:3] for row in spark.read.parquet(f"{tmp_path}/result").collect()
    ) == [(0, 0, 2), (1, 2, 2)]
    assert list(tmp_path.glob("tokens/shards/*.tlrc"))


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in command_line.JOBS)

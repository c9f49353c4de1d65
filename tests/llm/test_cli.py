"""Tests for the corpus job CLI."""

from __future__ import annotations

import pytest

import corpus_pipeline
from plantlake.llm.cli import CORPUS_JOBS, main
from tests.comparing import assert_same_rows
from tests.llm.corpora import write_corpus, generate_text


def test_job_writes_output_and_refuses_to_overwrite(spark, tmp_path, capsys):
    data_dir = write_corpus(
        tmp_path, documents=enumerate(generate_text(seed, 60) for seed in (1, 2, 1))
    )
    output_path = str(tmp_path / "groups")
    main(argv=["near_duplicates", data_dir, "--to", output_path])
    with pytest.raises(SystemExit):
        main([corpus_pipeline.run], ["run", data_dir, "--to", output_path])
    assert "exists already" in capsys.readouterr().err
    components_df = spark.read.parquet(output_path).select("doc_id", "component_id")
    assert_same_rows(components_df, [(0, 0), (1, 1), (2, 0)])


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(argv=["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in CORPUS_JOBS)

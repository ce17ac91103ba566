"""Test the CLI that runs corpus queries by name."""

import pytest

from crowdgauge.llm.__main__ import main
from tests.llm.corpus import make_edge_case_rows


def test_writes_result_to_output_path(spark, odd_dir, tmp_path):
    main(["secret_spans", "--data", odd_dir, "--output", str(tmp_path / "spans")])
    assert spark.read.parquet(str(tmp_path / "spans")).count() == len(
        make_edge_case_rows()
    )


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "near_duplicate_groups   Group the documents" in capsys.readouterr().out

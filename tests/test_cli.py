from pathlib import Path

import pandas as pd
import pytest

from rankloom.cli import main
from rankloom.queries import discover_jobs
from rankloom.queries.tables import table_path
from tests.test_queries_match_sql import JOB_TO_SQL

EXAMPLE_CONFIG_DIR = Path(__file__).parents[1] / "examples" / "config"


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command and reads its Parquet output."""

    def run_command(command, *args):
        main([command, *map(str, args), "--output", str(tmp_path / command)])
        return pd.read_parquet(tmp_path / command)

    return run_command


def test_example_config_runs_end_to_end(run, small_tables, tmp_path):
    pytest.importorskip("yaml")
    config_dir = tmp_path / "config"
    config_dir.mkdir()
    for example in EXAMPLE_CONFIG_DIR.iterdir():
        text = example.read_text().replace(" data/", f" {small_tables}/")
        (config_dir / example.name).write_text(
            text.replace(" output/", f" {tmp_path}/")
        )
    samples_path = table_path(small_tables, "seq_samples")
    n_samples = len(pd.read_parquet(samples_path))

    assert run("build", config_dir, "clicks")["count"].sum() == n_samples
    assert run("export", config_dir, "clicks", tmp_path / "tokens")["count"].min() >= 2
    assert run("train", config_dir, "history").exp_id.tolist() == ["history"]
    assert (
        run("predict", config_dir, "history", samples_path)
        .label_pred.between(0, 1)
        .sum()
        == n_samples
    )
    assert sorted(run("tune", config_dir / "search.yaml").is_best) == [False, True]


def test_evaluate_command_computes_metrics_per_split(run, small_tables):
    predictions_path = table_path(small_tables, "predictions")
    options = ["--metrics", "AUC", "MRR", "--by", "split", "--group", "group_id"]
    metrics = run("evaluate", predictions_path, "click", "click_pred", *options)
    assert list(metrics) == ["split", "n_rows", "AUC", "MRR"] and len(metrics) == 2


def test_job_command_resolves_jobs_by_name(run, small_tables):
    assert set(JOB_TO_SQL) < set(discover_jobs().values())
    assert set(run("job", "label_distribution", small_tables).label) == {0.0, 1.0}
    with pytest.raises(SystemExit, match="unknown job"):
        run("job", "standard_configuration", small_tables)

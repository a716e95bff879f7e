"""Tests for the CLI and the README."""

import datetime
import re
from pathlib import Path

from shelfcast import cli
from shelfcast.session import build_session
from shelfcast.sources.tables import PRODUCT_FEED
from tests.support import settings

README = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
DIR_ARGS = ["--data-dir", "in", "--output-dir", "out"]


def test_cli_writes_job_result(spark, small_dir, tmp_path):
    cli.main(
        [
            "target_histogram",
            "--data-dir",
            small_dir,
            "--output-dir",
            str(tmp_path),
            "--bins",
            "5",
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "results" / "target_histogram")).count() == 5
    )


def test_user_config_overrides_session_defaults(spark):
    config_key = "spark.sql.codegen.maxFields"
    assert spark.conf.get(config_key) == "40"
    with settings(spark, {config_key: "100"}):
        assert build_session("tests").conf.get(config_key) == "100"


def test_readme_lists_every_job():
    assert set(cli.discover_jobs()) <= set(re.findall(r"`(\w+)`", README))


def test_readme_operator_example_runs(spark, small_dir):
    examples = re.findall(r"```python\n(.*?)```", README, re.DOTALL)
    (example,) = (code for code in examples if "PanelSpec" in code)
    namespace = {"sales": PRODUCT_FEED.read(spark, small_dir)}
    exec(example, namespace)
    assert (
        namespace["pairs"].dropna().select("model_name", "fold").distinct().count()
        == 5 * 4
    )

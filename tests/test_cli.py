"""Test CLI commands in the order an operator would run them."""

import os
from pathlib import Path

import pytest

from farebox.catalog import get_queries_by_name
from farebox.data_folder import read_table
from tests.builders import collect_sorted_rows


@pytest.fixture
def home(tmp_path) -> Path:
    """Create a directory with a space in its name to exercise URI escaping."""
    (tmp_path / "my trips").mkdir()
    return tmp_path / "my trips"


def read_payment_metrics(spark, layers_dir) -> list[tuple]:
    return collect_sorted_rows(
        spark.read.parquet(f"{layers_dir}/gold/payment_type_metrics"),
        "trips",
        "revenue",
    )


def test_guide_lists_every_named_query():
    guide = (Path(__file__).parents[1] / "docs/queries.md").read_text()
    assert [name for name in get_queries_by_name() if f"`{name}`" not in guide] == []

"""Tests that every query handles empty input tables."""

import importlib
import inspect
import pkgutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hourcast import inspection, plans, streaming

# These queries return rows even on empty input because they describe splits, features, metrics or models.
FIXED_ROW_COUNTS = {
    "backtest": 2,
    "collect_vocabulary": 1,
    "dataset_manifest": 2,
    "infer_request_schema": 8,
    "mse": 1,
    "mse_norm": 1,
    "nan_audit": 11,
    "pack_stats": 1,
    "promote_better_version": 2,
    "publish_model_versions": 6,
}


def discover_queries():
    for package in (plans, streaming, inspection):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for _, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                signature = inspect.signature(function)
                required = [
                    name
                    for name, param in signature.parameters.items()
                    if param.default is param.empty
                ]
                is_query = (
                    required == ["spark", "data_dir"]
                    and signature.return_annotation == "DataFrame"
                )
                if is_query and function.__module__ == module_info.name:
                    yield function


@pytest.fixture(scope="module")
def empty_tables(awkward, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for path in Path(awkward.folder).glob("*.parquet"):
        table = pq.read_table(path)
        pq.write_table(
            table if path.stem == "model_versions" else table.slice(0, 0),
            folder / path.name,
        )
    return str(folder)


@pytest.mark.parametrize(
    "query", list(discover_queries()), ids=lambda query: query.__name__
)
def test_query_on_empty_tables(spark, empty_tables, query):
    assert len(query(spark, empty_tables).collect()) == FIXED_ROW_COUNTS.get(
        query.__name__, 0
    )

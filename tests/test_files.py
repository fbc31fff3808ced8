"""Tests for metadata file I/O on the local file system and through the Hadoop FileSystem API."""

import pytest

from hourcast.sources import files
from hourcast.sources.keyed_table import KeyedTable


@pytest.fixture(params=["local", "mounted"])
def root(request, spark, tmp_path):
    if request.param == "local":
        return str(tmp_path)
    mount_table = tmp_path.name.replace("_", "")
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/data"


def test_write_json_overwrites_existing_file(spark, root, tmp_path):
    path = f"{root}/new folder/document.json"
    assert files.read_json(spark, path, default={}) == {}
    with pytest.raises(FileNotFoundError):
        files.read_json(spark, path)
    for document in ({"name": "é" * 10_000}, [1.5]):
        files.write_json(spark, path, document)
        assert files.read_json(spark, path) == document
    assert not list(tmp_path.rglob("*draft*"))


def test_load_or_compute_json_reuses_first_result(spark, root):
    assert [
        files.load_or_compute_json(spark, f"{root}/choice.json", compute)
        for compute in (lambda: 1, lambda: 2)
    ] == [1, 1]


def test_upserts(spark, root):
    table = KeyedTable(spark, f"{root}/table", "id bigint", ["id"])
    for start in (0, 2):
        table.upsert(spark.range(start, start + 3))
    assert table.read().count() == 5

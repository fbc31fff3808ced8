import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, make_document, prose

# Column names that operators add or use internally, plus one that requires quoting.
COLLIDING_COLUMN_NAMES = """
    size shard slot score copies sketch secrets statistics n_tokens component_id row name count node root id
    _draw _key _code _digest _plan a.b""".split()


@pytest.fixture(scope="session")
def stored(spark, tmp_path_factory):
    def round_trip_parquet(df):
        path = str(tmp_path_factory.mktemp("table") / "rows")
        df.coalesce(2).write.parquet(path)
        return spark.read.parquet(path)

    return round_trip_parquet


@pytest.fixture(scope="session")
def odd_docs(spark, stored):
    """Return documents with edge-case texts, nulls in every column, duplicate rows and ids, and colliding column names."""
    rows = [
        make_document(doc_id, text, ["web", "books", None][doc_id % 3])
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [make_document(100, prose(1))] * 3 + [
        make_document(100, prose(2)),
        make_document(-(2**62), prose(1)),
    ]
    rows += [
        make_document(None, prose(3)),
        make_document(None, prose(3)),
        (None,) * 5,
        make_document(2**62 + 1, prose(4)),
    ]
    extra_columns = {name: F.lit("extra") for name in COLLIDING_COLUMN_NAMES} | {
        "tags": F.create_map(F.lit("k"), F.col("doc_id"))
    }
    return stored(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA).withColumns(extra_columns)
    )


@pytest.fixture(scope="session")
def no_docs(spark, stored):
    return stored(spark.createDataFrame([], DOCUMENT_SCHEMA))

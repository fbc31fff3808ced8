"""Test the corpus queries and pipeline on a synthetic corpus containing low-quality text, duplicates and secrets."""

import hashlib
import struct
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from hourcast.llm import queries
from hourcast.llm.pre_tokens import tokenizer_path
from tests.llm.corpus import DOCUMENT_SCHEMA, make_document, junk, prose, tokenize_words

CLEAN = range(240)
JUNK = range(240, 320)
COPIES = range(320, 330)
LEAKY = range(330, 335)
FAKE_SECRET_KEY = "q7Zk2LwX9pR4vB8nT1cY6mHs"


def write_tables(spark, output_dir, texts):
    rows = [
        make_document(doc_id, text, f"source {doc_id % 4}")
        for doc_id, text in enumerate(texts)
    ]
    labels = [
        (doc_id, None if doc_id % 50 == 0 else int(doc_id not in JUNK))
        for doc_id in range(len(texts))
    ]
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(2).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, quality int").coalesce(1).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def texts():
    return [
        *(prose(doc_id, 60 + doc_id) for doc_id in CLEAN),
        *map(junk, JUNK),
        *(
            prose(200 + doc_id % 2, 260 + doc_id % 2).replace(" ", "  ", 1)
            for doc_id in COPIES
        ),
        *(
            f'{prose(doc_id, 300)} token = "{doc_id:032x}" or {FAKE_SECRET_KEY}'
            for doc_id in LEAKY
        ),
    ]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory, texts):
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), texts)


def run_pipeline_stages(spark, materialize, docs_df, corpus_dir):
    results, input_dtypes = {}, docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        results[name] = docs_df.collect()
    return results


def test_each_stage_produces_expected_output(spark, stored, corpus, texts):
    results = run_pipeline_stages(
        spark, stored, queries.read_documents(spark, corpus), corpus
    )
    ids_by_stage = {
        name: sorted(row.doc_id for row in rows) for name, rows in results.items()
    }
    assert ids_by_stage["quality"] == [*CLEAN, *COPIES, *LEAKY]
    assert (
        ids_by_stage["near_duplicates"] == ids_by_stage["secrets"] == [*CLEAN, *LEAKY]
    )

    redacted_texts = {row.doc_id: row.text for row in results["secrets"]}
    assert all(redacted_texts[doc_id] == texts[doc_id] for doc_id in CLEAN)
    assert all(
        redacted_texts[doc_id] == f'{prose(doc_id, 300)} [REDACTED]" or [REDACTED]'
        for doc_id in LEAKY
    )
    assert all(row.n_chars == len(row.text) for row in results["secrets"])

    words_before, words_after = (
        sum(len(tokenize_words(row.text)) for row in results[name])
        for name in ("secrets", "mixing")
    )
    assert (
        words_after == pytest.approx(1.5 * words_before, rel=0.01)
        and max(Counter(ids_by_stage["mixing"]).values()) == 2
    )

    assert ids_by_stage["encoding"] == ids_by_stage["mixing"]
    reference_tokenizer = Tokenizer.from_file(
        str(tokenizer_path(queries.ENCODING_TOKENIZER))
    )
    for row in results["encoding"]:
        token_ids = reference_tokenizer.encode(
            redacted_texts[row.doc_id], add_special_tokens=False
        ).ids
        assert (row.token_ids, row.n_tokens) == (token_ids, len(token_ids))
        assert (
            row.ids_sha256
            == hashlib.sha256(
                struct.pack(f"<{len(token_ids)}I", *token_ids)
            ).hexdigest()
        )
        assert (
            row.decoded_sha256
            == hashlib.sha256(
                reference_tokenizer.decode(token_ids, False).encode()
            ).hexdigest()
        )
    assert sorted(corpus_pipeline.run(spark, corpus).collect()) == sorted(
        results["encoding"]
    )


def test_each_stage_handles_edge_case_rows(spark, corpus, odd_docs):
    input_rows = odd_docs.collect()
    stage_dfs = {
        name: stage(spark, odd_docs, corpus) for name, stage in corpus_pipeline.STAGES
    }
    assert len(stage_dfs.pop("encoding").collect()) == len(input_rows)
    assert all(df.dtypes == odd_docs.dtypes for df in stage_dfs.values())
    rows_by_stage = {name: df.collect() for name, df in stage_dfs.items()}
    assert all(
        rows and all(row in input_rows for row in rows)
        for rows in rows_by_stage.values()
    )
    assert Counter(map(repr, rows_by_stage["secrets"])) == Counter(
        map(repr, input_rows)
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, []))
        .select("token_ids")
        .collect()
        == []
    )


def test_held_out_labels_do_not_leak_into_quality_model(spark, corpus, tmp_path):
    queries.read_documents(spark, corpus).write.parquet(f"{tmp_path}/documents.parquet")
    flipped_label = F.when(queries.is_held_out(3), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df = spark.read.parquet(f"{corpus}/labels.parquet")
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    baseline_rows, flipped_rows = (
        sorted(queries.quality_scores(spark, data_dir).collect())
        for data_dir in (corpus, str(tmp_path))
    )
    assert [row.score for row in flipped_rows] == pytest.approx(
        [row.score for row in baseline_rows], abs=1e-5
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1)
        for row in baseline_rows
    )


def test_language_models_fit_only_on_training_folds(spark, corpus, texts):
    rows = sorted(queries.language_model_scores(spark, corpus).collect())
    assert [row.held_out for row in rows] == [
        zlib.crc32(b"%d" % doc_id) % 5 == 1 for doc_id in range(len(texts))
    ]
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert all(row.n_known == row.n_tokens for row in rows if not row.held_out)
    assert any(row.n_known < row.n_tokens for row in rows)

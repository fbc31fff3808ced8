"""Turn raw documents into a tokenized training mix: filter, deduplicate, redact, mix and encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the
last preserve the columns of ``docs``, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm import queries, simhash
from hourcast.llm.mixing import mix_sources, explode_copies
from hourcast.llm.quality import classify, with_statistics
from hourcast.llm.randomness import RandomnessModel, build_labelled_samples
from hourcast.llm.secret_scan import find_secrets, redact
from hourcast.runtime import get_shared_folder
from hourcast.sources.files import ManagedFolder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on the quality labels.

    Null texts are treated as empty. If there are no labels, all documents are kept.
    """
    features_df = with_statistics(_select_with_row_struct(docs, "doc_id", "text"))
    classified_df = classify(
        features_df, queries.fit_quality_model(features_df, sf_dir)
    )
    return classified_df.filter(F.col("predicted") == 1).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group. Exact duplicates form a group, as do all texts with no words."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and update ``n_chars``. Other rows, including null texts, are unchanged."""
    scanned_df = find_secrets(
        _select_with_row_struct(docs, "text"),
        RandomnessModel.fit(build_labelled_samples(docs)),
    )
    redacted_df = scanned_df.withColumn("clean", redact("text", F.col("secrets")))
    row = F.col("row").withField("text", F.col("clean"))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("clean") != F.col("text"), F.length("clean")).otherwise(
            F.col("row.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    return redacted_df.select(row.alias("row")).select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting each row 0, 1 or 2 times. Null sources are treated as a single source."""
    documents_df = _select_with_row_struct(docs, "doc_id", "text", "source")
    mixed_df = mix_sources(
        documents_df, queries.SOURCE_WEIGHTS, queries.MIX_BUDGET, queries.MAX_PASSES
    )
    return explode_copies(mixed_df).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids (none for a null text), with digests of the ids and of the decoded text."""
    return queries.encode_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_to_weights),
    ("encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to the shared folder and then deleting the previous one."""
    docs = queries.read_documents(spark, sf_dir)
    previous_folder = None
    for name, stage in STAGES:
        output_folder = ManagedFolder(spark, get_shared_folder(spark), f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(output_folder.path)
        if previous_folder:
            previous_folder.remove()
        docs = spark.read.parquet(output_folder.path)
        previous_folder = output_folder
    return docs


def _select_with_row_struct(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select an operator's input columns plus the full ``row`` as a struct, so added columns cannot overwrite it."""
    return docs.select(*input_cols, F.struct("*").alias("row"))

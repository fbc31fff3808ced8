"""Queries that run each corpus operator on a directory's standard tables with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm import secret_scan
from hourcast.llm.bpe import BpeTokenizer
from hourcast.llm.columns import or_empty, word_count
from hourcast.llm.context_mixing import ContextMixingModel
from hourcast.llm.embedding_dedup import group_similar_vectors
from hourcast.llm.mixing import mix_sources
from hourcast.llm.pre_tokens import tokenizer_path
from hourcast.llm.quality import QualityModel, classify, with_statistics
from hourcast.llm.randomness import RandomnessModel, build_labelled_samples
from hourcast.llm.sharding import assign_shards
from hourcast.llm.simhash import near_duplicate_groups
from hourcast.llm.unigrams import UnigramModel
from hourcast.runtime import materialize
from hourcast.sources.tables import table_path

NUM_SHARDS = 8
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_PASSES = 2
ENCODING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
QUALITY_FOLDS = 3
LANGUAGE_MODEL_FOLDS = 5


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, "documents"))


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the fold excluded from training. False if ``doc_id`` is null."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == 1,
        F.lit(False),
    )


def fit_quality_model(stats_df: DataFrame, sf_dir: str) -> QualityModel:
    """Fit the quality model on documents that have a quality label and are not held out."""
    labels_df = stats_df.sparkSession.read.parquet(table_path(sf_dir, "labels")).filter(
        ~is_held_out(QUALITY_FOLDS)
    )
    distinct_labels_df = labels_df.select(
        "doc_id", F.col("quality").alias("label")
    ).distinct()
    return QualityModel.fit(
        stats_df.select("doc_id", "statistics").join(distinct_labels_df, "doc_id")
    )


def encode_documents(docs: DataFrame) -> DataFrame:
    """Return each document's ``token_ids``, token count, and SHA-256 digests of the IDs and the decoded text."""
    tokenizer = BpeTokenizer(docs.sparkSession, tokenizer_path(ENCODING_TOKENIZER))
    return docs.select("doc_id", tokenizer.round_trip("text").alias("coded")).select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.col("coded.checksum").alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
        F.col("coded.ids").alias("token_ids"),
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot in a uniform shuffle into eight shards balanced by row count."""
    text_bytes = or_empty("text").cast("binary")
    metadata_df = read_documents(spark, sf_dir).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return assign_shards(metadata_df, NUM_SHARDS).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's number of neighbours with cosine similarity >= 0.95, and its connected component."""
    groups_df = group_similar_vectors(
        spark.read.parquet(table_path(sf_dir, "embeddings"))
    )
    return groups_df.select("vec_id", "n_links", "component_id", "kept")


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return digests of each document's token IDs and decoded text."""
    return encode_documents(read_documents(spark, sf_dir)).drop("token_ids")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on two thirds of the labels."""
    stats_df = materialize(
        with_statistics(read_documents(spark, sf_dir)).select("doc_id", "statistics")
    )
    scored_df = classify(stats_df, fit_quality_model(stats_df, sf_dir))
    return scored_df.select(
        "doc_id", is_held_out(QUALITY_FOLDS).alias("held_out"), "score", "predicted"
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_documents(spark, sf_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words that each document contributes to a weighted mix of all sources."""
    sizes_df = materialize(
        read_documents(spark, sf_dir).select(
            "doc_id", "source", word_count("text").alias("size")
        )
    )
    mixed_df = mix_sources(
        sizes_df, SOURCE_WEIGHTS, MIX_BUDGET, MAX_PASSES, size=F.col("size")
    )
    sampled_size = (F.col("copies") * F.col("size")).alias("taken")
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", sampled_size, "source", "copies"
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the rule-based matches."""
    docs = read_documents(spark, sf_dir)
    scanned_df = secret_scan.find_secrets(
        docs, RandomnessModel.fit(build_labelled_samples(docs))
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    return scanned_df.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.RULE_KINDS
        ),
        F.sha2(
            secret_scan.describe(filter_by_kind(*secret_scan.RULE_KINDS)), 256
        ).alias("base_sha256"),
        secret_scan.describe("secrets").alias("spans"),
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with context-mixing and unigram models, both trained on four fifths of the corpus."""
    docs = read_documents(spark, sf_dir).withColumn(
        "held_out", is_held_out(LANGUAGE_MODEL_FOLDS)
    )
    train_df = docs.filter(~F.col("held_out"))
    unigram_model = UnigramModel.fit(train_df)
    mixing_model = ContextMixingModel.fit(train_df)
    train_tokens = F.lit(unigram_model.total).cast("long").alias("train_tokens")
    return unigram_model.score(mixing_model.score(docs)).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "bits_per_byte",
    )

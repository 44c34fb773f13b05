"""Queries that run each corpus operator on a directory containing one ``<name>.parquet`` per table:
``documents``, ``benchmark``, ``labels`` and ``embeddings``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from martline.llm import bpe
from martline.llm.decontamination import contamination_report
from martline.llm.embeddings import CosineThreshold, find_near_duplicate_vectors
from martline.llm.language import identify_language, train_language_model
from martline.llm.minhash import SimilarityThreshold, find_near_duplicates
from martline.llm.quality import score_quality, train_quality_model
from martline.llm.secret_scan import BASE_RULES, find_secrets
from martline.llm.token_counts import count_tokens
from martline.llm.token_store import write_token_store
from martline.llm.toxicity import score_toxicity, train_toxicity_model
from martline.operators.sizing import repartition_for_parallelism
from martline.workspace import new_temp_path

BPE_FILE = "word_bpe_49k.json"
PIECES_FILE = "piece_bpe_32k.model"
END_ID = 2


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the documents, repartitioning so that even a single small file uses all cores."""
    return repartition_for_parallelism(read_table(spark, sf_dir, "documents"), "doc_id")


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(directory, name)


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both outputs."""
    docs = read_documents(spark, sf_dir)
    return bpe.encode(docs, tokenizer_path(BPE_FILE), and_decode=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2("id_bytes", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage."""
    return contamination_report(
        read_documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )


def unigram_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the tokens in each document's optimal unigram segmentation."""
    token_counts = count_tokens(
        read_documents(spark, sf_dir), tokenizer_path(PIECES_FILE)
    )
    return token_counts.select("doc_id", "n_tokens")


def token_store_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to a token store, and read each back through its index."""
    docs = read_table(spark, sf_dir, "documents")
    store_dir = new_temp_path(spark, "tokens")
    store = write_token_store(docs, store_dir, tokenizer_path(BPE_FILE), END_ID)
    return store.fetch(store.catalog()).select(
        "doc_id",
        "start",
        size("ids").cast("long").alias("n_tokens"),
        crc32("id_bytes").alias("ids_crc32"),
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``; count and hash the base-rule findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_span(secret: Column) -> Column:
        return concat_ws(":", secret["kind"], secret["start"], secret["end"])

    def format_spans(secrets: Column) -> Column:
        return array_join(transform(secrets, format_span), ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_documents(spark, sf_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on two thirds of the documents and predict the language of every document."""
    held_out = _fold(3) == 1
    model = train_language_model(
        read_table(spark, sf_dir, "documents").filter(~held_out)
    )
    predictions = identify_language(read_documents(spark, sf_dir), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on four fifths of the labels and score every document for toxicity."""
    held_out = _fold(5) == 0
    labels = read_table(spark, sf_dir, "labels").filter(~held_out)
    model = train_toxicity_model(read_table(spark, sf_dir, "documents"), labels)
    scored = score_toxicity(read_documents(spark, sf_dir), model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", _predicted_label()
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on weak labels only and score every document for quality."""
    docs = read_documents(spark, sf_dir)
    return score_quality(docs, train_quality_model(docs)).select(
        "doc_id", "score", _predicted_label()
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 85%."""
    return find_near_duplicates(
        read_documents(spark, sf_dir), SimilarityThreshold(shingle_words=3, percent=85)
    )


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster embeddings with the same label and a cosine similarity of at least 0.98."""
    return find_near_duplicate_vectors(
        read_table(spark, sf_dir, "embeddings"), CosineThreshold(cosine=0.98)
    )


def _fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _predicted_label() -> Column:
    return (col("score") >= 0.5).cast("int").alias("predicted")

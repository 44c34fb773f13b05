"""Corpus preprocessing pipeline: filter raw documents, redact secrets and tokenize.

``sf_dir`` is a directory with the Parquet tables ``documents``, ``labels`` and ``benchmark``. Each
stage consumes the previous stage's output, and all but the last preserve the input columns.
Documents with null or empty text pass through every stage and produce no tokens. Duplicate rows
are removed during near-deduplication. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from martline.llm import bpe
from martline.llm.decontamination import decontaminate
from martline.llm.minhash import drop_near_duplicates
from martline.llm.queries import BPE_FILE, read_documents, read_table, tokenizer_path
from martline.llm.relations import stored
from martline.llm.secret_scan import mask_secrets
from martline.llm.toxicity import drop_toxic, train_toxicity_model


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags."""
    training_docs, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, train_toxicity_model(training_docs, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the text and update ``n_chars`` for modified documents."""
    return mask_secrets(docs, length_column="n_chars")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode documents, returning ``doc_id``, ``n_tokens``, ``ids`` and ``decoded`` text."""
    encoded_df = bpe.encode(docs, tokenizer_path(BPE_FILE), and_decode=True)
    return encoded_df.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids", "decoded"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs

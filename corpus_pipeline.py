"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it wrote and returns a
table; all but the last return the columns of `documents`. Rows without a
doc_id pass the filters. Rows that repeat a doc_id count as one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewell.llm import secrets
from tidewell.llm.importance import resampled
from tidewell.llm.jobs import tokenizer
from tidewell.llm.near_text import near_text_groups
from tidewell.llm.packing import pack_documents
from tidewell.llm.row_filter import without
from tidewell.llm.storage import stored


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that don't resemble those labelled good."""
    chosen = resampled(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return without(docs, stored(chosen.where("not kept").select("doc_id"), "rejected"), "doc_id")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return without(docs, stored(near_text_groups(docs).where("not kept").select("doc_id"), "copies"), "doc_id")


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask the secrets in every text; all documents stay."""
    return secrets.redacted(secrets.scanned(docs, secrets.character_model(secrets.samples_from(docs))))


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 1024."""
    return pack_documents(docs, tokenizer("byte_bpe_50k.json"), end_id=2, capacity=1024)


STAGES = [("quality classifier", quality_classifier), ("MinHash near-dedup", near_duplicates),
          ("secret scans", secret_scans), ("best-fit packing", best_fit_packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`; returns what the last one wrote."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

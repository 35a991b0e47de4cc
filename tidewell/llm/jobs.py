"""The text jobs: each takes a session and the folder of input tables.

The tables are Parquet, `<folder>/<name>.parquet`: `documents` (doc_id,
text), `labels` (doc_id, quality, toxic), `pages` (page_id, url) and `embeddings`
(vec_id, embedding). Tokenizer files are read from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm import byte_bpe, secrets
from tidewell.llm.fingerprints import edit_report
from tidewell.llm.importance import resampled
from tidewell.llm.near_text import near_text_groups
from tidewell.llm.near_vectors import near_vector_groups
from tidewell.llm.packing import pack_documents
from tidewell.llm.shards import balanced_shards
from tidewell.llm.token_files import read_token_files, write_token_files
from tidewell.llm.toxicity import toxicity_scores
from tidewell.llm.url_rules import judge_urls, site_rule, word_rule

SITE_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]
BLOCKED_WORDS = ["adult", "ads", "bets", "casino", "pills", "spam"]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document by byte-level BPE, decode it again, and digest both."""
    ranks = byte_bpe.shared_ranks(spark, tokenizer("byte_bpe_50k.tiktoken"))
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(table(spark, folder, "documents"), ranks), ranks)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to indexed binary files and read them back."""
    return read_token_files(spark, write_token_files(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"), end_id=2))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens."""
    return pack_documents(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), end_id=2, capacity=1024)


def fingerprint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document, an edited version of it and the next document."""
    return edit_report(table(spark, folder, "documents"))


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Choose the documents that resemble those labelled good."""
    return resampled(table(spark, folder, "documents"), table(spark, folder, "labels"))


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity by what is labelled toxic."""
    return toxicity_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by the site list, then by words in its URL."""
    rules = [site_rule(*r) for r in SITE_RULES] + [word_rule(w, "block") for w in BLOCKED_WORDS]
    return judge_urls(table(spark, folder, "pages"), rules)


def shard_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into 24 shards of nearly equal bytes."""
    return balanced_shards(table(spark, folder, "documents"), 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_text_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_text_groups(table(spark, folder, "documents"), shingle_words=4, threshold=0.8)


def near_vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.95 or more."""
    return near_vector_groups(table(spark, folder, "embeddings"), threshold=0.95)


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count and place the secrets in every document."""
    docs = table(spark, folder, "documents")
    found = secrets.scanned(docs, secrets.character_model(secrets.samples_from(docs)))
    names = F.array(*map(F.lit, secrets.KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return found.select(F.col("row.doc_id").alias("doc_id"), count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] < 3)), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))

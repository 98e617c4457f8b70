"""The corpus pipeline: from raw documents to a clean, mixed and tokenized training set.

Each stage takes (spark, docs, folder of the corpus tables) and returns a
DataFrame; :func:`run` writes it as Parquet and reads it back for the next
stage. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm.bpe import encode_texts
from fundlake.llm.near_duplicates import keep_one_of_each
from fundlake.llm.personal_data import mask_personal_data
from fundlake.llm.quality import keep_good_documents
from fundlake.llm.source_mix import take_mix
from fundlake.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def mask_private(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return take_mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the texts; the result has the token ids and the text decoded from them."""
    return encode_texts(docs).select("doc_id", "lang", "source", "tokens.*")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_private),
    ("source mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over ``documents``; each stage's output lies in a new folder under the shared scratch folder."""
    folder = scratch_path(spark, f"corpus-{uuid.uuid4().hex}")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for at, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{at}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

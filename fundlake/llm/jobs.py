"""Runnable corpus jobs: each takes a SparkSession and a folder of corpus tables and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm import bpe, html_text, language_id, lm_scoring, near_duplicates, personal_data, phrases, quality, source_mix, vector_search


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the quarter that the model never saw, for measuring accuracy.
    """
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = language_id.learn_languages(docs.where(~F.col("held_out")))
    return language_id.identify_languages(docs.drop("lang"), model).select("doc_id", "held_out", "language.*")


def document_lm_scores(spark: SparkSession, root: str) -> DataFrame:
    """How much more every document reads like the documents labelled good than like the whole corpus."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    good = _table(spark, root, "labels").where("quality = 1")
    return lm_scoring.score_by_difference(docs, good, key="doc_id").select("doc_id", "lm.*")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, by integer inner product."""
    vectors = _table(spark, root, "embeddings").select("vec_id", vector_search.quantize(F.col("embedding")).alias("vector"))
    return vector_search.top_k_inner_product(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    pages = html_text.extract_main_text(_table(spark, root, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "source")
    mix = source_mix.mix_sources(docs).select("doc_id", "source", "mix.*")
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "source")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document, with digests of its token ids and of the text decoded from them."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return bpe.encode_texts(docs, digests=True).select("doc_id", "tokens.*")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The class of near duplicates that every document belongs to."""
    return near_duplicates.near_duplicate_classes(_table(spark, root, "documents").select("doc_id", "text"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds personal data."""
    return personal_data.span_digests(personal_data.find_personal_data(_table(spark, root, "documents").select("doc_id", "text")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality counts and verdict of every document."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang")
    return quality.judge_quality(docs).select("doc_id", "quality.*")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.find_phrases(_table(spark, root, "documents").select("text", "lang"))

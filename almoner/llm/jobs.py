"""Corpus jobs over stored tables: each takes a session and the tables' folder and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.llm import (byte_bpe, centroids, language, likelihood, main_text, mixing, near_duplicates, neighbours, personal_data, quality, toxicity,
                         warc)
from almoner.llm.vectors import whole_vectors
from almoner.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_multi_50k.tiktoken"
DOMAIN_WEIGHTS = {"good": 0.95, "low quality": 0.04, "toxic": 0.01}
UNWANTED_DOMAINS = ("low quality", "toxic")  # their weights are upper limits


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training: one part of a split by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives, equal payloads once, and list the records read back."""
    return warc.archive_pages(_table(spark, folder, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "digest_ok")


def domains(labels: DataFrame) -> DataFrame:
    """The domain of every labelled document: toxic, low quality or good."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "low quality")
                         .when(F.col("quality") == 1, "good").alias("domain"))


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to show each document, so that all good text counts and low-quality and toxic text keep to their limits."""
    documents = _table(spark, folder, "documents")
    model, names = mixing.train_domain_model(documents, domains(_table(spark, folder, "labels")))
    return mixing.mix_to_targets(documents, model, names, DOMAIN_WEIGHTS, at_most=UNWANTED_DOMAINS)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of those whose language is known."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang", _held_out(3, 1).alias("held_out"))
    model = language.train_language_model(documents.filter(~F.col("held_out")))
    return language.identify_languages(documents, model).select("doc_id", "held_out", "lang_pred", "score")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, and its offending sentences; learned from four fifths of the labels."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.train_toxicity_model(documents, _table(spark, folder, "labels").filter(~_held_out(5, 0)))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", _held_out(5, 0).alias("held_out"), "score", "predicted", "toxic_sentences")


def vocabulary(ranks: str | None = None) -> list[bytes]:
    """The multilingual byte-level vocabulary; by default from the folder that TOKENIZER_DIR names."""
    return byte_bpe.read_ranks(ranks or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def tokenizer(spark: SparkSession, ranks: str | None = None) -> byte_bpe.Tokenizer:
    return byte_bpe.Tokenizer(spark, vocabulary(ranks))


def token_digests(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and give the number of tokens and digests of both results."""
    codec = tokenizer(spark, ranks)
    encoded = _table(spark, folder, "documents").select("doc_id", codec.encode("text").alias("ids"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data, and how much of each basic kind."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    spans = F.col("personal_data")
    base = F.filter(spans, lambda s: s["kind"].isin(*personal_data.BASE))
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in personal_data.BASE],
        F.sha2(personal_data.span_list(base), 256).alias("base_sha256"), personal_data.span_list(spans).alias("spans"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, named by its smallest id."""
    return near_duplicates.group_near_duplicates(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    return neighbours.nearest(_table(spark, folder, "embeddings"), "id % 100 = 0")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, without menus, adverts, comments and the like."""
    pages = main_text.extract_main_text(_table(spark, folder, "pages"), main_text.train_page_model())
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document's form, and whether it is fit for training."""
    judged = quality.judge_quality(_table(spark, folder, "documents"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector of 64 components, among 16, and how closely the clusters fit."""
    rows = whole_vectors(_table(spark, folder, "embeddings"), "embedding", 64, F.col("vec_id"), size=64)
    found = centroids.cluster_vectors(rows, "vec_id", clusters=16, rounds=3)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))


def document_likelihoods(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """How probable every document is, by word counts and by subword pieces learned from six sevenths of them."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    model = likelihood.train_likelihood_model(documents, ~_held_out(7, 2), vocabulary(ranks))
    return likelihood.score_likelihood(documents, model).select(
        "doc_id", _held_out(7, 2).alias("held_out"), "n_tokens", "n_known", F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score", "score")

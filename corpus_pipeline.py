"""From raw documents to token ids: the stages that prepare a corpus for training, in order.

Each stage takes the session, the documents that the stage before it kept, and the folder of the
tables. Its result is written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.llm import jobs, language, mixing, near_duplicates, personal_data
from almoner.sources.sinks import staged
from almoner.sources.tables import table_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told; the model learns from those that name theirs."""
    return language.keep_identified(docs, language.train_language_model(docs))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return near_duplicates.keep_one_per_group(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put placeholders in place of personal data, and count the characters again."""
    return personal_data.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Thin out low-quality and toxic text to its largest allowed share; all other documents stay."""
    model, names = mixing.train_domain_model(docs, jobs.domains(spark.read.parquet(table_path(sf_dir, "labels"))))
    rated = mixing.mix_to_targets(docs, model, names, jobs.DOMAIN_WEIGHTS, at_most=jobs.UNWANTED_DOMAINS)
    return docs.join(staged(mixing.left_out(rated, jobs.UNWANTED_DOMAINS), "left-out"), "doc_id", "left_anti").select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, packed as little-endian 32-bit integers, and their number."""
    encoded = docs.select("doc_id", "lang", "source", jobs.tokenizer(spark).encode("text").alias("token_ids"))
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("language identification", identify_language),
    ("near duplicates", remove_near_duplicates),
    ("personal data", mask_personal_data),
    ("mixing to target weights", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

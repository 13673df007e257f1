"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.llm.columns import free_name
from almoner.llm.sampling import bounded_sample, small_batches

UNDETERMINED = "und"
BUCKET_BITS = 16
CHUNK_CHARS = 1_000_000
_MULTIPLIERS = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77), np.uint32(0xC2B2AE3D))
_IS_LETTER = np.array([chr(c).isalpha() for c in range(0x10000)])


@dataclass
class LanguageModel:
    """Learned languages and, for each, the log-probability of every n-gram bucket and its prior."""

    languages: list[str]
    log_probability: np.ndarray
    log_prior: np.ndarray


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed 1- to 3-grams of all texts in one array (3 rows), and where each text starts.

    Case is folded and every run of other characters than letters becomes one space. Three
    spaces part two texts, so no n-gram holds letters of both and a text's score does not
    depend on its neighbours.
    """
    code = np.frombuffer("   ".join(["", *(t.lower() for t in texts), ""]).encode("utf-32-le"), dtype=np.uint32)
    lengths = np.array([len(t.lower()) + 3 for t in texts])
    starts = np.cumsum(np.concatenate([[0], lengths[:-1]]))
    letter = np.where(code < 0x10000, _IS_LETTER[np.minimum(code, 0xFFFF)], True)
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    for lead in range(3):
        keep[np.concatenate([starts, [len(code) - 3]]) + lead] = True
    kept = np.where(letter, code, 32).astype(np.uint32)[keep]
    starts = (np.cumsum(keep) - 1)[starts]
    grams, h = np.empty((3, len(kept) - 2), dtype=np.uint16), np.zeros(len(kept) - 2, dtype=np.uint32)
    for n, multiplier in enumerate(_MULTIPLIERS):
        h = (h ^ (h >> np.uint32(15))) + (kept[n:len(kept) - 2 + n] + np.uint32(n + 1)) * multiplier
        grams[n] = (h * np.uint32(0x27D4EB2F)) >> np.uint32(32 - BUCKET_BITS)
    return grams, starts


def _chunks(texts: list[str]) -> Iterator[slice]:
    """Runs of texts of about CHUNK_CHARS characters, so that the arrays above stay small."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > CHUNK_CHARS:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language: how often each bucket occurs in this task's texts; bucket -1 counts the texts."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        by_language: dict[str, list[str]] = {}
        for text, language in zip(batch["text"].to_pylist(), batch["language"].to_pylist(), strict=True):
            if has_letter(text):
                by_language.setdefault(language, []).append(text)
        for language, texts in by_language.items():
            total = counts.setdefault(language, np.zeros((1 << BUCKET_BITS) + 1, dtype=np.int64))
            total[-1] += len(texts)
            for part in _chunks(texts):
                total[:-1] += np.bincount(_buckets(texts[part])[0].ravel(), minlength=1 << BUCKET_BITS)
    for language, total in counts.items():
        used = np.flatnonzero(total)
        yield pa.record_batch({"language": [language] * len(used), "n": total[used],
                               "bucket": np.where(used == 1 << BUCKET_BITS, -1, used).astype(np.int32)})


def train_language_model(documents: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
                         max_rows: int = 20_000, smoothing: float = 0.1) -> LanguageModel:
    """Learn from labelled documents, at most about ``max_rows`` of them.

    Rows without a language or without a letter teach nothing. The driver receives one row per
    language and bucket, however large the corpus is. Without any usable row the model knows no
    language, and every text stays undetermined.
    """
    small_batches(documents.sparkSession)
    labelled = documents.filter(F.col(language).isNotNull())
    sample = (bounded_sample(labelled, key, max_rows)
              .select(F.col(text).alias("text"), F.col(language).alias("language")).repartition(8))
    rows = (sample.mapInArrow(_count, "language string, n long, bucket int")
            .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["language"].unique())
    counts = np.zeros((len(languages), 1 << BUCKET_BITS))
    texts = np.zeros(len(languages))
    for i, name in enumerate(languages):
        own = rows[rows["language"] == name]
        grams = own[own["bucket"] >= 0]
        counts[i, grams["bucket"].to_numpy()] = grams["n"].to_numpy()
        texts[i] = own.loc[own["bucket"] < 0, "n"].sum()
    smooth = counts + smoothing
    return LanguageModel(languages, np.log(smooth / smooth.sum(axis=1, keepdims=True)).astype(np.float32),
                         np.log(texts / texts.sum()) if languages else texts)


def score_texts(texts: list[str | None], model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its posterior probability."""
    found, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
    usable = [i for i, t in enumerate(texts) if has_letter(t)] if model.languages else []
    own = [texts[i] for i in usable]
    for part in _chunks(own):
        grams, starts = _buckets(own[part])
        total = np.stack([np.add.reduceat(np.take(row, grams).sum(axis=0, dtype=np.float64), starts)
                          for row in model.log_probability]) + model.log_prior[:, None]
        best = total.argmax(axis=0)
        posterior = 1 / np.exp(total - total.max(axis=0)).sum(axis=0)
        for i, b, p in zip(usable[part], best, posterior, strict=True):
            found[i], scores[i] = model.languages[b], p
    return found, scores


def identify_languages(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the posterior, 0 to 1) to every row.

    Every text is read whole. NULL texts and texts without a letter get ``und`` and score 0;
    equally likely languages give the alphabetically first. Columns of these two names are replaced.
    """
    spark = documents.sparkSession
    small_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def score(texts: pa.Array) -> pa.Array:
        languages, scores = score_texts(texts.to_pylist(), shared.value)
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores)],
                                          ["lang_pred", "score"])

    found = free_name(documents, "_found")
    return documents.withColumn(found, score(text)).withColumns({c: F.col(found)[c] for c in ("lang_pred", "score")}).drop(found)


def keep_identified(documents: DataFrame, model: LanguageModel, text: str = "text",
                    least_score: float = 0.5) -> DataFrame:
    """Only documents whose language is recognised with at least ``least_score``; columns stay as they are."""
    rows = documents.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    kept = identify_languages(rows, model).filter((F.col("lang_pred") != UNDETERMINED)
                                                  & (F.col("score") >= least_score))
    return kept.select("row.*")

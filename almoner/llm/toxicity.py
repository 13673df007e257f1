"""Toxic documents and the sentences that make them so, learned from document labels alone."""

from __future__ import annotations

import re
from array import array
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.llm.columns import free_name
from almoner.llm.sampling import labelled_sample, small_batches

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")


@dataclass
class ToxicityModel:
    """A sentence's log-odds of being toxic: ``bias`` plus the weights of its distinct words."""

    weights: dict[str, float]
    bias: float


def _sentences(text: str | None) -> list[list[str]]:
    """The words of each sentence that has any; a text without words is one sentence without words."""
    return [words for s in SENTENCE.findall((text or "").lower()) if (words := WORD.findall(s))] or [[]]


def _noisy_or(sentence: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sentence probabilities, and per document the log-probability that no sentence is toxic."""
    p = 1 / (1 + np.exp(-sentence))
    return p, np.add.reduceat(-np.logaddexp(0, sentence), starts)


def fit_noisy_or(texts: list[str | None], labels: list[int], least_documents: int = 3, rounds: int = 400,
                 rate: float = 0.3, penalty: float = 2e-5, start: float = -6.0) -> ToxicityModel:
    """Multiple-instance learning: a document is toxic if at least one of its sentences is.

    The document's probability is the noisy-or of its sentences, so the gradient flows mostly
    into the sentences that already look toxic. Adam steps minimise the log-loss; an L1 penalty
    sets the weights of words that carry no signal to exactly zero.
    """
    seen = Counter()
    for text in texts:
        seen.update(set(WORD.findall((text or "").lower())))
    words = {w: i for i, w in enumerate(sorted(w for w, n in seen.items() if n >= least_documents))}
    del seen
    flat, lengths, counts = array("i"), array("i"), array("i")
    for text in texts:
        sentences = _sentences(text)
        counts.append(len(sentences))
        for sentence in sentences:
            known = sorted({words[w] for w in sentence if w in words})
            flat.extend(known)
            lengths.append(len(known))
    counts, sizes, word = (np.array(a, dtype=np.int32) for a in (counts, lengths, flat))
    starts = np.cumsum(counts) - counts
    document = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    y = np.asarray(labels, dtype=float)
    x, first, second = np.zeros(len(words) + 1), 0.0, 0.0
    x[-1] = start
    for step in range(1, rounds + 1):
        score = np.bincount(owner, x[word], len(sizes)) + x[-1]
        p, clean = _noisy_or(score, starts)
        toxic = np.maximum(-np.expm1(clean), 1e-12)
        slope = (p * (1 - y / toxic)[document]) / len(y)
        gradient = np.append(np.bincount(word, slope[owner], len(words)), slope.sum())
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient ** 2
        size = rate / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-6)
        x = x - size * first / (1 - 0.9 ** step)
        x[:-1] = np.sign(x[:-1]) * np.maximum(np.abs(x[:-1]) - size[:-1] * penalty, 0)
    return ToxicityModel({w: float(x[i]) for w, i in words.items() if x[i]}, float(x[-1]))


def train_toxicity_model(documents: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic",
                         key: str = "doc_id", max_rows: int = 6_000) -> ToxicityModel:
    """Fit on the documents of at most about ``max_rows`` labels, which are brought to the driver whole.

    Labels without a value or key are left out; of several for one key the largest counts. Without
    labels of both kinds every text scores as clean.
    """
    known = labels.filter(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(key).agg(F.max(label).alias("_label"))
    rows = labelled_sample(documents.select(key, text), known, key, max_rows).toPandas().sort_values(key)
    toxic = (rows["_label"] > 0).astype(int).tolist()
    if len(set(toxic)) < 2:
        return ToxicityModel({}, -20.0)
    return fit_noisy_or(rows[text].tolist(), toxic)


def score_text(text: str | None, model: ToxicityModel, least: float = 0.5) -> tuple[float, list[tuple[int, int]]]:
    """A document's probability of being toxic, and start and end of each sentence of at least ``least``.

    A text without words counts as one sentence without words.
    """
    weights, bias, clean, spans = model.weights, model.bias, 0.0, []
    text = text or ""
    lower = text.lower()
    lower = lower if len(lower) == len(text) else "".join(c if len(c.lower()) > 1 else c.lower() for c in text)
    quiet = np.logaddexp(0, bias)
    threshold = np.log(least / (1 - least))
    plain = 0
    for match in SENTENCE.finditer(lower):
        found = WORD.findall(match[0])
        if not found:
            continue
        hits = weights.keys() & found
        if not hits:
            plain += 1
            continue
        odds = bias + sum(weights[w] for w in sorted(hits))
        clean -= np.logaddexp(0, odds)
        if odds >= threshold:
            spans.append(match.span())
    clean -= quiet * (plain or not clean)
    return float(-np.expm1(clean)), spans


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score``, ``predicted`` and ``toxic_sentences`` (their texts, in order) to every row.

    Whole texts are scored; NULL counts as empty. Columns of these names are replaced.
    """
    spark = documents.sparkSession
    small_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("score double, predicted int, toxic_sentences array<string>")
    def score(texts: pa.Array) -> pa.Array:
        plain = texts.to_pylist()
        scored = [score_text(t, shared.value) for t in plain]
        return pa.StructArray.from_arrays(
            [pa.array([s for s, _ in scored], pa.float64()),
             pa.array([int(s >= 0.5) for s, _ in scored], pa.int32()),
             pa.array([[t[a:b].strip() for a, b in spans] for t, (_, spans) in zip(plain, scored, strict=True)],
                      pa.list_(pa.string()))],
            ["score", "predicted", "toxic_sentences"])

    found = free_name(documents, "_found")
    return documents.withColumn(found, score(text)).withColumns({c: F.col(found)[c] for c in ("score", "predicted", "toxic_sentences")}).drop(found)

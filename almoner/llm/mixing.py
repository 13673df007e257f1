"""Mixing a corpus to target weights, where a document may belong to several domains in part.

A classifier learned from a labelled table gives each document a probability for every domain.
Each document then gets a rate, the number of times it should be seen, so that the expected
tokens of each domain come as close as possible to their targets. Everything runs on
DataFrames, SQL functions and Spark ML.
"""

from __future__ import annotations

from collections.abc import Collection

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.llm.columns import let, words
from almoner.llm.sampling import labelled_sample
from almoner.sources.sinks import staged


def _features(documents: DataFrame, text: str) -> DataFrame:
    """Add the lower-cased words without other characters than letters, and three measures of form."""
    content = F.coalesce(F.col(text), F.lit(""))
    letters = F.length(F.regexp_replace(content, r"\P{L}+", ""))
    share = lambda part, whole: (part / F.greatest(whole, F.lit(1))).cast("double")
    return documents.withColumns({
        "_terms": F.array_distinct(F.split(F.lower(content), r"\P{L}+")),
        "_letters": share(letters, F.length(content)),
        "_capitals": share(F.length(F.regexp_replace(content, r"\P{Lu}+", "")), letters),
        "_variety": let(words(F.col(text)), lambda w: share(F.size(F.array_distinct(w)), F.size(w)))})


def _telling_terms(rows: DataFrame, domain: str, names: list[str], most: int) -> list[str]:
    """The words whose share of documents differs most between one domain and the rest."""
    sizes = {r[0]: r[1] for r in rows.groupBy(domain).count().collect()}
    total = sum(sizes.values())
    seen = rows.select(domain, F.explode("_terms").alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(F.col(domain) == d).alias(f"n{i}") for i, d in enumerate(names)])
    share = F.col("n") / total
    gaps = [F.abs(F.col(f"n{i}") - sizes[d] * share) / F.sqrt(sizes[d] * share * (1 - share) + 1) for i, d in enumerate(names)]
    strongest = F.greatest(*gaps) if len(gaps) > 1 else gaps[0]
    ranked = seen.filter("n >= 5 and term <> ''").orderBy(strongest.desc(), "term").select("term").limit(most)
    return [r.term for r in ranked.collect()] or ["-"]


def train_domain_model(documents: DataFrame, labels: DataFrame, domain: str = "domain", text: str = "text",
                       key: str = "doc_id", max_rows: int = 10_000, terms: int = 400) -> tuple[PipelineModel | None, list[str]]:
    """Multinomial logistic regression, on telling words and measures of form, over the documents of at most about ``max_rows`` labels, and the domain names.

    Labels without a domain or key are left out; of several for one key the alphabetically last
    counts. If no document has a label there is no model and there are no names.
    """
    known = labels.filter(F.col(domain).isNotNull() & F.col(key).isNotNull()).groupBy(key).agg(F.max(domain).alias(domain))
    sample = staged(labelled_sample(documents.select(key, text), known, key, max_rows), "domain-sample")
    names = [r[0] for r in sample.select(domain).distinct().orderBy(domain).collect()]
    if not names:
        return None, []
    labelled = staged(_features(sample, text), "domain-features").withColumn(
        "_label", F.array_position(F.array(*map(F.lit, names)), F.col(domain)).cast("double") - 1)
    stages = [CountVectorizerModel.from_vocabulary(_telling_terms(labelled, domain, names, terms), "_terms", "_counted"),
              VectorAssembler(inputCols=["_counted", "_letters", "_capitals", "_variety"], outputCol="_features"),
              LogisticRegression(featuresCol="_features", labelCol="_label", probabilityCol="_probability",
                                 rawPredictionCol="_raw", predictionCol="_domain", family="multinomial", maxIter=40,
                                 regParam=1e-3)]
    return Pipeline(stages=stages).fit(labelled), names


def _rate(posterior: Column, steps: list[list[float]]) -> Column:
    """A document's rate after the given projected gradient steps, from its posterior alone."""
    step = lambda rate, slope: F.greatest(F.lit(0.0), rate - F.aggregate(
        F.zip_with(posterior, slope, lambda p, s: p * s), F.lit(0.0), lambda a, b: a + b))
    if not steps:
        return F.lit(1.0)
    return F.aggregate(F.array(*[F.array(*map(F.lit, s)) for s in steps]), F.lit(1.0), step)


def token_targets(present: list[float], shares: list[float], limited: list[bool]) -> list[float]:
    """How many tokens each domain should have; for a limited domain, how many it may have at most.

    The domains without a limit get the most tokens for which none of them needs more than it has.
    Limited domains never lower that: where one has less than its share, the total is smaller by
    what is missing, and the limits of the others with it.
    """
    fullest = min(p / s for p, s, most in zip(present, shares, limited, strict=True) if s > 0 and not most)
    wanted = fullest * sum(s for s, most in zip(shares, limited, strict=True) if not most)
    limits = sorted(((p, s) for p, s, most in zip(present, shares, limited, strict=True) if s > 0 and most),
                    key=lambda x: x[0] / x[1])
    # The total if the k scarcest limited domains come in whole and the others fill their shares; the smallest is true.
    total = min((wanted + sum(p for p, _ in limits[:k])) / (1 - sum(s for _, s in limits[k:])) for k in range(len(limits) + 1))
    return [s * (total if most else fullest) for s, most in zip(shares, limited, strict=True)]


def fit_rates(documents: DataFrame, targets: list[float], limited: list[bool], tolerance: float = 1e-3) -> list[list[float]]:
    """Projected-gradient least squares over all documents; returns the steps that give each its rate.

    ``documents`` holds ``n_tokens`` and ``posterior``. The error is the sum over domains of the
    squared gap to the target, divided by the tokens now in the domain. A step follows its gradient, scaled
    by how the domains overlap in the documents still in use; if no rate fell to zero it would close all gaps at
    once. A step that does not lower the error is tried again at half its length. It ends when no domain misses its
    target by more than ``tolerance`` of all tokens (a limited domain misses it only from above), or when the
    error hardly falls any more, as the targets can't all be met. A round is one sum over the corpus. Rates are not
    stored: a document's rate follows from its posterior and the few numbers of each step, so a
    lost executor costs nothing but its own part of one sum.
    """
    n = len(targets)
    limited = np.array(limited)

    def measure(steps):
        """The tokens of each domain at the rates of these steps, and how the domains overlap."""
        rated = documents.select("n_tokens", "posterior", _rate(F.col("posterior"), steps).alias("rate"))
        p = [F.col("posterior")[k] for k in range(n)]
        used = F.when(F.col("rate") > 0, F.col("n_tokens")).otherwise(0)
        row = rated.agg(*[F.sum(F.col("n_tokens") * F.col("rate") * x) for x in p], *[F.sum(used * x * y) for x in p for y in p]).first()
        values = np.array([x or 0.0 for x in row])
        return values[:n], values[n:].reshape(n, n)

    def gaps(now):
        return np.where(limited, np.maximum(now - targets, 0), now - targets)

    now, overlap = measure([])
    scale = np.maximum(now, 1)
    error = lambda now: float((gaps(now) ** 2 / scale).sum())
    steps, length = [], 1.0
    while np.abs(gaps(now)).max() > tolerance * sum(targets) and length > 0.01:
        open_gaps = (gaps(now) != 0) | ~limited
        step = np.zeros(n)
        step[open_gaps] = np.linalg.lstsq(overlap[np.ix_(open_gaps, open_gaps)], gaps(now)[open_gaps], rcond=1e-9)[0]
        longer = [*steps, (length * step).tolist()]
        after, overlap_after = measure(longer)
        if error(after) >= error(now):
            length /= 2
            continue
        settled = error(after) > 0.9 * error(now)
        steps, now, overlap, length = longer, after, overlap_after, min(1.0, 2 * length)
        if settled:
            break
    return steps


def mix_to_targets(documents: DataFrame, model: PipelineModel | None, domains: list[str], weights: dict[str, float],
                   text: str = "text", key: str = "doc_id", at_most: Collection[str] = ()) -> DataFrame:
    """``key``, ``n_tokens``, ``domains`` (probability by domain name) and ``rate`` for every document.

    ``weights`` are the wanted shares of tokens by domain; domains without one get none. For the
    domains in ``at_most`` they are upper limits, so a lack of such text costs no other text. The
    total is the largest for which no other domain needs more tokens than it has, so rates average
    1 at most in each. If no domain is known that has a share to reach, there is nothing to mix: every
    rate is 1 and no domains are named. Tokens are counted as words; texts without words count nothing and keep the rate that
    their posterior gives.
    """
    limited = [d in at_most for d in domains]
    n_tokens = F.size(words(F.col(text))).cast("long").alias("n_tokens")
    if not any(weights.get(d, 0.0) > 0 and not most for d, most in zip(domains, limited, strict=True)):
        return documents.select(key, n_tokens, F.create_map().cast("map<string,double>").alias("domains"), F.lit(1.0).alias("rate"))
    shares = [weights.get(d, 0.0) / sum(weights.values()) for d in domains]
    scored = model.transform(_features(documents.select(key, text), text))
    held = staged(scored.select(key, n_tokens,
                                vector_to_array("_probability").alias("posterior")), "domain-posteriors")
    present = held.agg(*[F.sum(F.col("n_tokens") * F.col("posterior")[k]) for k in range(len(domains))]).first()
    steps = fit_rates(held, token_targets([x or 0.0 for x in present], shares, limited), limited)
    named = F.map_from_arrays(F.array(*map(F.lit, domains)), F.col("posterior"))
    return held.select(key, "n_tokens", named.alias("domains"), _rate(F.col("posterior"), steps).alias("rate"))


def left_out(rated: DataFrame, unwanted: Collection[str], key: str = "doc_id") -> DataFrame:
    """Keys of the documents that a mix without repeats drops.

    Only documents that more likely than not belong to the ``unwanted`` domains are dropped: each
    stays with a probability of its rate. All others stay, as no repeats could make up for them.
    A hash of the key decides, so the same documents stay in every run.
    """
    doubt = sum((F.coalesce(F.try_element_at("domains", F.lit(d)), F.lit(0.0)) for d in unwanted), F.lit(0.0))
    chance = F.pmod(F.xxhash64(F.lit("mix"), key), F.lit(1 << 30)) / float(1 << 30)
    return rated.filter((doubt > 0.5) & (chance >= F.col("rate"))).select(key)

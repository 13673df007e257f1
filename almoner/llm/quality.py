"""Text quality by weak supervision: rules vote or abstain, and their votes are weighed, not added up.

Expectation-maximisation estimates from the whole corpus how often each rule votes which way on
good and on bad texts. A text's posterior probability then decides, instead of a demand that it
passes every rule. Only built-in SQL functions touch the texts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.llm.columns import let, words
from almoner.sources.sinks import staged

WINDOW = 5
GOOD, ABSTAIN, BAD = 1, 0, -1


def _covered(windows: Column) -> Column:
    """How many words the windows that occur more than once cover, from the window hashes in text order."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = lambda w, x, i: (i >= 0) & (i < F.size(w)) & (F.get(w, i)["h"] == x["h"])
    repeated = let(placed, lambda w: F.sort_array(F.transform(
        F.filter(w, lambda x, i: same(w, x, i - 1) | same(w, x, i + 1)), lambda x: x["i"])))
    return let(repeated, lambda at: F.aggregate(F.transform(at, lambda p, i: F.least(
        F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW)))), F.lit(0), lambda a, b: a + b))


def repeated_words(own: Column) -> Column:
    """Words inside of five-word windows that occur twice or more in the text, the first included."""
    hashes = F.transform(own, lambda w: F.xxhash64(w))
    windows = let(hashes, lambda h: F.transform(
        F.sequence(F.lit(0), F.size(h) - WINDOW), lambda i: F.xxhash64(*[h[i + k] for k in range(WINDOW)])))
    return F.when(F.size(own) <= WINDOW, F.lit(0)).otherwise(let(windows, lambda w: F.when(
        F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(_covered(w))))


def text_measures(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules look at. NULL and empty texts count as texts without words."""
    content = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(content, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    length_of = lambda unwanted: F.length(F.regexp_replace(content, unwanted, ""))
    measured = documents.withColumn("_words", words(content)).withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": length_of(r"[^#*$%&|<>]+").cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(F.col("_words")).cast("long"),
        "n_capitals": length_of(r"\P{Lu}+").cast("long"),
        "n_letters": length_of(r"\P{L}+").cast("long"),
    })
    return measured.drop("_words")


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


def rule_votes() -> dict[str, Column]:
    """Each rule's vote from the measures: 1 for good, -1 for bad, 0 where it has nothing to say."""
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    mean_length = share("word_chars", "n_words")
    return {
        "length": _vote(F.col("n_words") >= 50, F.col("n_words") < 5),
        "word_length": _vote(mean_length.between(3, 10), (mean_length < 2) | (mean_length > 20)),
        "symbols": _vote(share("n_symbols", "n_words") < 0.02, share("n_symbols", "n_words") > 0.2),
        "same_lines": _vote((F.col("n_lines") > 3) & (F.col("n_dup_lines") == 0), (F.col("n_dup_lines") > 1) & (share("n_dup_lines", "n_lines") > 0.3)),
        "same_words": _vote(F.col("n_repeat_words") == 0, share("n_repeat_words", "n_words") > 0.15),
        "capitals": _vote(share("n_capitals", "n_letters") < 0.2, share("n_capitals", "n_letters") > 0.5),
        "letters": _vote(share("n_letters", "word_chars") > 0.93, share("n_letters", "word_chars") < 0.87),
    }


@dataclass
class RuleWeights:
    """Log-odds of a good text before any vote, and what each vote of each rule adds."""

    prior: float
    votes: dict[str, dict[int, float]]


def fit_rule_weights(patterns: list[tuple[dict[str, int], int]], rounds: int = 100) -> RuleWeights:
    """Expectation-maximisation over vote patterns and how many texts have each.

    It starts from the guess that a text with a bad vote is bad. A vote for good can never count
    against a text, nor one for bad in its favour, so the two classes keep their meaning whatever
    the corpus holds. Without texts nothing counts and every text is as likely good as bad.
    """
    names = sorted(patterns[0][0]) if patterns else []
    belief = [0.05 if BAD in votes.values() else 0.95 for votes, _ in patterns]
    prior, weights = 0.0, {k: {GOOD: 0.0, ABSTAIN: 0.0, BAD: 0.0} for k in names}
    for _ in range(rounds if patterns else 0):
        good = 1 + sum(b * n for b, (_, n) in zip(belief, patterns, strict=True))
        bad = 1 + sum((1 - b) * n for b, (_, n) in zip(belief, patterns, strict=True))
        prior = math.log(good / bad)
        for name in names:
            for vote in (GOOD, BAD):
                own = [(b, n) for b, (votes, n) in zip(belief, patterns, strict=True) if votes[name] == vote]
                ratio = math.log((0.1 + sum(b * n for b, n in own)) / good) - math.log(
                    (0.1 + sum((1 - b) * n for b, n in own)) / bad)
                weights[name][vote] = max(0.0, ratio) if vote == GOOD else min(0.0, ratio)
        before, belief = belief, [1 / (1 + math.exp(-max(-500.0, min(500.0, prior + sum(
            weights[k][v] for k, v in votes.items()))))) for votes, _ in patterns]
        if max(abs(a - b) for a, b in zip(before, belief, strict=True)) < 1e-6:
            break
    return RuleWeights(prior, weights)


def judge_quality(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, the measures, ``votes`` and ``quality``, the posterior probability of a good text.

    Texts are read once; the weights come from the votes on all of them. The driver receives at
    most one row per pattern of votes, 3^7 in all.
    """
    rules = rule_votes()
    measured = text_measures(documents.select(key, F.col(text).alias("text")), "text").drop("text")
    voted = staged(measured.withColumn("votes", F.struct(*[v.alias(k) for k, v in rules.items()])), "quality-votes")
    patterns = voted.groupBy("votes").agg(F.count(F.lit(1)).alias("n")).collect()
    fitted = fit_rule_weights(sorted(((r.votes.asDict(), r.n) for r in patterns), key=lambda p: sorted(p[0].items())))
    odds = F.lit(fitted.prior)
    for name, weight in fitted.votes.items():
        vote = F.col("votes")[name]
        odds = odds + F.when(vote == GOOD, weight[GOOD]).when(vote == BAD, weight[BAD]).otherwise(0.0)
    return voted.withColumn("quality", 1 / (1 + F.exp(-odds)))

"""Subword lattice likelihood: how probable a text is over all ways to cut it into known pieces.

A text is the pieces that a unigram model draws until it draws the end. Its probability is the sum
over all segmentations, found with a forward recursion in log space. Texts are lower-cased (A-Z), and
every word gets one space before it. As no piece of the vocabulary goes on past a word, the
probability of a text is the product over its words, and each distinct word is worked out once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.llm.sampling import small_batches
from almoner.sources.sinks import staged

_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz     ")
# A common word is one in COMMON_WORDS tokens or more, so there are at most so many.
COMMON_WORDS = 250_000
COUNTED_WORDS = 200_000
BLOCK_BYTES = 200_000


def folded_words(text: str | None) -> list[bytes]:
    """The words of a text between ASCII white space, with A-Z lower-cased."""
    return [w for w in (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split(b" ") if w]


class PieceTrie:
    """The vocabulary's pieces as a trie, kept in sorted arrays so that many texts are looked up at once."""

    def __init__(self, pieces: list[bytes]):
        nodes: dict[tuple[int, int], int] = {}
        ends = [-1]
        for number, piece in enumerate(pieces):
            node = 0
            for byte in piece:
                if (node, byte) not in nodes:
                    nodes[node, byte] = len(ends)
                    ends.append(-1)
                node = nodes[node, byte]
            ends[node] = number
        steps = np.array([n * 256 + b for n, b in nodes])
        order = np.argsort(steps)
        self.steps, self.next, self.ends = steps[order], np.array(list(nodes.values()))[order], np.array(ends)

    def occurrences(self, data: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, piece) of every piece in ``data``; ``stops[i]`` is where the text of byte i ends."""
        starts, nodes, length = np.arange(len(data)), np.zeros(len(data), np.int64), 0
        found = []
        while len(starts):
            steps = nodes * 256 + data[starts + length]
            at = np.minimum(np.searchsorted(self.steps, steps), len(self.steps) - 1)
            known = self.steps[at] == steps
            starts, nodes, length = starts[known], self.next[at[known]], length + 1
            whole = self.ends[nodes] >= 0
            found.append((starts[whole], starts[whole] + length, self.ends[nodes[whole]]))
            longer = starts + length < stops[starts]
            starts, nodes = starts[longer], nodes[longer]
        return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.empty(0, np.int64),) * 3


def _recursion(begin: np.ndarray, end: np.ndarray, weight: np.ndarray, step: np.ndarray, known: np.ndarray) -> None:
    """Log-space sums along the edges ``begin -> end``, for all texts at once, one ``step`` after another."""
    order = np.lexsort((end, step))
    begin, end, weight, step = begin[order], end[order], weight[order], step[order]
    limits = np.flatnonzero(np.diff(step, prepend=-1, append=-1))
    for a, b in zip(limits[:-1], limits[1:], strict=True):
        first = np.flatnonzero(np.diff(end[a:b], prepend=-1))
        known[end[a:b][first]] = np.logaddexp.reduceat(known[begin[a:b]] + weight[a:b], first)


class Lattice:
    """All segmentations of some texts at once; text i has its own row of positions."""

    def __init__(self, trie: PieceTrie, texts: list[bytes]):
        sizes = np.array([len(t) for t in texts])
        self.last = np.cumsum(sizes + 1) - 1  # one position more than bytes; a text's bytes end at its last one
        self.first = self.last - sizes
        data = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
        self.start, self.end, self.piece = trie.occurrences(data, np.repeat(self.last, sizes + 1))
        inside = self.start < np.repeat(self.last, sizes + 1)[self.start]
        self.start, self.end, self.piece = self.start[inside], self.end[inside], self.piece[inside]
        self.offset = np.repeat(self.first, sizes + 1)
        self.stop = np.repeat(self.last, sizes + 1)

    def forward(self, log_p: np.ndarray) -> np.ndarray:
        """For each position the log-probability of all ways to get there."""
        known = np.full(len(self.offset), -np.inf)
        known[self.first] = 0
        _recursion(self.start, self.end, log_p[self.piece], self.end - self.offset[self.end], known)
        return known

    def piece_counts(self, log_p: np.ndarray, times: np.ndarray) -> np.ndarray:
        """How often each piece is expected, text i occurring ``times[i]`` times."""
        ahead, behind = self.forward(log_p), np.full(len(self.offset), -np.inf)
        behind[self.last] = 0
        _recursion(self.end, self.start, log_p[self.piece], self.stop[self.start] - self.start, behind)
        text = np.searchsorted(self.last, self.start)
        share = np.exp(ahead[self.start] + log_p[self.piece] + behind[self.end] - ahead[self.last][text])
        return np.bincount(self.piece, share * times[text], len(log_p))


def lattices(trie: PieceTrie, texts: list[bytes]) -> Iterator[tuple[slice, Lattice]]:
    """Texts in blocks of bounded size; a longer text is a block of its own."""
    begin = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > BLOCK_BYTES:
            yield slice(begin, i), Lattice(trie, texts[begin:i])
            begin, size = i, 0
        size += len(text) + 1
    if size:
        yield slice(begin, len(texts)), Lattice(trie, texts[begin:])


@dataclass
class LikelihoodModel:
    """``words`` has every distinct word of the documents: its training count and its log10 probabilities."""

    words: DataFrame
    common: dict[bytes, tuple[int, float, float]]
    log_p: np.ndarray  # natural logarithm for each piece, then for the end
    train_tokens: int
    train_words: int
    train_ends: int

    def base(self, count: int) -> float:
        """Log10 probability of a token with this training count, under add-one smoothing."""
        return float(np.log10((count + 1) / (self.train_tokens + self.train_words + 1)))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each task's documents with their counts, all and in training, added up before they are sent."""
    counts = {True: Counter(), False: Counter()}

    def drain() -> pa.RecordBatch:
        words = list(counts[True].keys() | counts[False].keys())
        trained = np.array([counts[True][w] for w in words], np.int64)
        rest = np.array([counts[False][w] for w in words], np.int64)
        counts[True].clear(), counts[False].clear()
        return pa.record_batch({"word": pa.array(words, pa.binary()), "trained": trained, "n": trained + rest})

    for batch in batches:
        for text, trains in zip(batch["text"], batch["trains"].to_pylist(), strict=True):
            counts[trains].update(folded_words(text.as_py()))
            if len(counts[True]) + len(counts[False]) > COUNTED_WORDS:
                yield drain()
    yield drain()


def _piece_counter(held):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, log_p = held.value
        total = np.zeros(len(log_p))
        for batch in batches:
            texts, times = [b" " + w for w in batch["word"].to_pylist()], batch["trained"].to_numpy()
            for part, lattice in lattices(trie, texts):
                total += lattice.piece_counts(log_p, times[part])
        seen = np.flatnonzero(total)
        yield pa.record_batch({"piece": seen, "expected": total[seen]})
    return count


def _word_scorer(held):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, log_p = held.value
        for batch in batches:
            texts, scores = [b" " + w for w in batch["word"].to_pylist()], np.empty(len(batch))
            for part, lattice in lattices(trie, texts):
                scores[part] = lattice.forward(log_p)[lattice.last]
            yield pa.record_batch({"word": batch["word"], "trained": batch["trained"], "n": batch["n"],
                                   "log10_p": scores / np.log(10)})
    return score


def train_likelihood_model(documents: DataFrame, trains: Column, pieces: list[bytes], rounds: int = 2) -> LikelihoodModel:
    """Weigh the pieces of a vocabulary by how they explain the documents for which ``trains`` holds.

    ``pieces`` are in the vocabulary's own order, commonest first, and have every single byte among
    them. That order gives the first scores (a piece's probability falls with its rank). Then ``rounds``
    times each piece gets the share of its expected count over all segmentations of all training text.
    Words are counted over all documents, so the work grows with distinct words, not with text.
    Without training documents the first scores remain.
    """
    spark = documents.sparkSession
    small_batches(spark)
    texts = documents.select("text", F.coalesce(trains, F.lit(False)).alias("trains"))
    words = staged(texts.mapInArrow(_word_counts, "word binary, trained long, n long")
                   .groupBy("word").agg(F.sum("trained").alias("trained"), F.sum("n").alias("n")), "words")
    totals = words.agg(F.sum("trained"), F.count_if(F.col("trained") > 0), F.sum("n")).first()
    tokens, distinct, everything = (x or 0 for x in totals)
    ends = texts.filter("trains").count()
    trie = PieceTrie(pieces)
    first = 1 / (np.arange(len(pieces)) + 3.0)
    expected = first / first.sum()
    log_p = np.log(expected)
    for _ in range(rounds if tokens else 0):
        counted = (words.filter("trained > 0").select("word", "trained")
                   .mapInArrow(_piece_counter(spark.sparkContext.broadcast((trie, log_p))), "piece long, expected double")
                   .groupBy("piece").agg(F.sum("expected").alias("expected")).toArrow())
        found = first / first.sum()  # as if one more piece had been seen, drawn by the first scores
        found[counted["piece"].to_numpy()] += counted["expected"].to_numpy()
        log_p = np.log(found / (found.sum() + ends))
    end = np.log(max(ends, 1) / (found.sum() + ends)) if tokens else np.log(0.5)
    scored = staged(words.mapInArrow(_word_scorer(spark.sparkContext.broadcast((trie, log_p))),
                                     "word binary, trained long, n long, log10_p double"), "scored-words")
    model = LikelihoodModel(scored, {}, np.append(log_p, end), tokens + ends, distinct + (ends > 0), ends)
    common = scored.filter(F.col("n") * COMMON_WORDS >= everything).toArrow().to_pydict()
    model.common = {w: (int(t > 0), model.base(t), p) for w, t, p in
                    zip(common["word"], common["trained"], common["log10_p"], strict=True)}
    return model


def _document_scorer(held, end: tuple[int, float, float]):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = held.value
        for batch in batches:
            columns = rows, words, times, known, base, log10_p = [], [], [], [], [], []
            for row, text in enumerate(batch["text"]):
                counts = Counter(folded_words(text.as_py()))
                sums = [1 + counts.total(), *end]
                for word, n in counts.items():
                    if values := common.get(word):
                        sums[1] += n * values[0]
                        sums[2] += n * values[1]
                        sums[3] += n * values[2]
                    else:
                        rows.append(row), words.append(word), times.append(n)
                        known.append(None), base.append(None), log10_p.append(None)
                for column, value in zip(columns, (row, None, *sums), strict=True):
                    column.append(value)
            yield pa.record_batch({
                "id": batch["id"].take(pa.array(rows, pa.int64())), "word": pa.array(words, pa.binary()),
                "n": pa.array(times, pa.int64()), "known": pa.array(known, pa.int64()),
                "base": pa.array(base, pa.float64()), "log10_p": pa.array(log10_p, pa.float64())})
    return score


def score_likelihood(documents: DataFrame, model: LikelihoodModel, key: str = "doc_id") -> DataFrame:
    """``key, n_tokens, n_known, base_score, score`` of every whole text.

    ``score`` is the log10 probability of the text under the model. ``base_score`` is the same for single
    words with add-one smoothing; a text's tokens are its words and one end, and known tokens occur in
    training. The documents are those that the model has counted. Common words are looked up where
    the text is read, so only rare words are joined and no join key is hot. A NULL, empty or blank text has
    only its end. Texts that share a key count as one text with several ends.
    """
    small_batches(documents.sparkSession)
    end = int(model.train_ends > 0), model.base(model.train_ends), float(model.log_p[-1] / np.log(10))
    held = documents.sparkSession.sparkContext.broadcast(model.common)
    id_type = documents.schema[key].dataType.simpleString()
    parts = documents.select(F.col(key).alias("id"), "text").mapInArrow(
        _document_scorer(held, end), f"id {id_type}, word binary, n long, known long, base double, log10_p double")
    parts = staged(parts, "text-parts")
    rare = (parts.filter("word is not null").select("id", "word", "n")
            .join(model.words.select("word", "trained", F.col("log10_p").alias("p")), "word"))
    smoothed = F.log10((F.col("trained") + 1) / F.lit(float(model.train_tokens + model.train_words + 1)))
    rare = rare.select("id", F.lit(0).cast("long").alias("n"), (F.col("n") * (F.col("trained") > 0).cast("int")).alias("known"),
                       (F.col("n") * smoothed).alias("base"), (F.col("n") * F.col("p")).alias("log10_p"))
    return (parts.filter("word is null").drop("word").unionByName(rare).groupBy("id")
            .agg(F.sum("n").alias("n_tokens"), F.sum("known").alias("n_known"), F.sum("base").alias("base_score"),
                 F.sum("log10_p").alias("score")).withColumnRenamed("id", key))

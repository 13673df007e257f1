"""Subword lattice likelihood against all segmentations written out, and against plain word counts."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from almoner.llm import jobs, likelihood

BYTES = [bytes([b]) for b in range(256)]


def segmentations(text: bytes, pieces: dict[bytes, float]):
    if not text:
        yield []
    for end in range(1, len(text) + 1):
        if text[:end] in pieces:
            yield from ([text[:end], *rest] for rest in segmentations(text[end:], pieces))


def test_lattice_sums_all_segmentations():
    pieces = [b"a", b"b", b" ", b"ab", b" a", b"ba", b"aba", b" ab"]
    p = dict(zip(pieces, [.1, .2, .05, .15, .2, .1, .15, .05], strict=True))
    texts, times = [b" ababa", b" b", b" abab", b" a"], np.array([1, 2, 3, 4])
    lattice = likelihood.Lattice(likelihood.PieceTrie(pieces), texts)
    log_p = np.log(list(p.values()))
    expected = Counter()
    for text, n, got in zip(texts, times, lattice.forward(log_p)[lattice.last], strict=True):
        ways = [(math.prod(p[x] for x in way), way) for way in segmentations(text, p)]
        assert math.isclose(math.exp(got), sum(w for w, _ in ways))
        for weight, way in ways:
            for piece in way:
                expected[piece] += n * weight / math.exp(got)
    assert np.allclose(lattice.piece_counts(log_p, times), [expected[x] for x in pieces])


def words(text):
    return re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_documents_by_plain_counts(spark, scale, small):
    folder = small.replace("sf0.001", scale)
    documents = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    counts = Counter()
    held_out = lambda i: zlib.crc32(str(i).encode()) % 7 == 2
    for i, text in documents:
        if not held_out(i):
            counts.update([*words(text), None])
    total, distinct = counts.total(), len(counts)
    got = {r.doc_id: r for r in jobs.document_likelihoods(spark, folder).collect()}
    assert len(got) == len(documents)
    for i, text in documents:
        tokens = [*words(text), None]
        row = got[i]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (
            held_out(i), len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert math.isclose(row.base_score, sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens), rel_tol=1e-9)
        assert -math.inf < row.score < 0


def test_texts_like_the_training_text_are_likelier(spark):
    # Made-up texts; None, empty and blank ones, a very long word, and a clashing column name.
    rows = [(i, "the cat sat on the mat", "x") for i in range(50)] + [
        (100, "the mat sat on the cat", "x"), (101, "zqx jvk wpq on xqz zzj", "x"), (102, None, "x"), (103, "", "x"), (104, " \n", "x"),
        (105, "y" * 100_000, "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score string")
    pieces = [*BYTES, b" the", b" cat", b" mat", b"at", b" on", b"zq"]
    model = likelihood.train_likelihood_model(documents, documents.doc_id < 50, pieces)
    got = {r.doc_id: r for r in likelihood.score_likelihood(documents, model).collect()}
    assert got[100].score > got[101].score + 5
    assert got[102].score == got[103].score == got[104].score and got[102].n_tokens == 1
    assert got[105].score < -10_000 and got[105].n_known == 1
    untrained = likelihood.train_likelihood_model(documents, documents.doc_id < 0, pieces)
    assert likelihood.score_likelihood(documents, untrained).count() == len(rows)
    nothing = documents.limit(0)
    assert likelihood.score_likelihood(nothing, likelihood.train_likelihood_model(nothing, nothing.doc_id < 0, pieces)).count() == 0

"""Corpus operators on empty tables, clashing column names, and texts and pages that are hard to read quickly."""

from __future__ import annotations

import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from almoner.llm import jobs, language, main_text, mixing, personal_data, toxicity, warc
from almoner.llm.columns import gather, in_pieces
from almoner.llm.training_pages import PageComposer
from almoner.sources import sinks

# Names that operators give to their own columns, or did.
CLASHING = ("_checked", "_found", "_latest", "_sure", "_terms", "pieces", "row", "size", "digest", "refers")


def with_clashes(table):
    return table.withColumns({c: F.lit(f"own {c}") for c in CLASHING})


def assert_own_columns_stay(table, rows):
    found = table.select(*CLASHING).distinct().collect()
    assert table.count() == rows and [tuple(r) for r in found] == [tuple(f"own {c}" for c in CLASHING)]


def test_clashing_columns_come_through(spark, small):
    documents = with_clashes(spark.read.parquet(f"{small}/documents.parquet"))
    rows, labels = documents.count(), spark.read.parquet(f"{small}/labels.parquet")
    assert_own_columns_stay(language.identify_languages(documents, language.train_language_model(documents)), rows)
    assert_own_columns_stay(toxicity.score_toxicity(documents, toxicity.train_toxicity_model(documents, labels)), rows)
    assert_own_columns_stay(personal_data.find_personal_data(documents), rows)
    masked = personal_data.mask_personal_data(documents.withColumn("personal_data", F.lit("mine")))
    assert_own_columns_stay(masked, rows)
    assert masked.filter("personal_data = 'mine'").count() == rows
    pages = with_clashes(spark.read.parquet(f"{small}/pages.parquet"))
    assert_own_columns_stay(warc.mark_revisits(pages), pages.count())
    assert warc.archive_pages(pages).count() == pages.count()


def test_empty_tables_give_empty_results(spark, small, tmp_path):
    for name in ("documents", "labels", "pages", "embeddings"):
        spark.read.parquet(f"{small}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (jobs.archived_pages, jobs.mixing_rates, jobs.document_languages, jobs.toxic_documents, jobs.personal_data_spans,
                jobs.near_duplicate_groups, jobs.nearest_vectors, jobs.page_texts, jobs.document_quality, jobs.vector_clusters,
                corpus_pipeline.run):
        assert job(spark, str(tmp_path)).count() == 0


def test_stores_of_hadoop_are_found_under_their_other_name(monkeypatch):
    opened = []
    monkeypatch.setattr(sinks.fs, "FileSystem", type("Stores", (), {"from_uri": staticmethod(opened.append)}))
    for path in ("s3a://bucket/a", "s3n://bucket/a", "s3://bucket/s3a://", "file:///a", "/a"):
        sinks.open_store(path)
    assert opened == ["s3://bucket/a", "s3://bucket/a", "s3://bucket/s3a://", "/a", "/a"]


def test_line_breaks_part_words():
    model, composer = main_text.train_page_model(), PageComposer(31)
    for page in (composer.page() for _ in range(20)):
        text = main_text.extract([page], model)[0]
        for word in set(re.findall(r"(?<= )[a-z]{6,}(?= )", text)):
            broken = page.replace(f" {word} ", f"<br>{word}<br/>")
            if broken != page:
                assert main_text.extract([broken], model)[0] == text
                break


def test_deep_pages_are_read_in_linear_time():
    model = main_text.train_page_model()
    began = time.monotonic()
    for page in ("<div>" * 100_000 + "text" + "</div>" * 100_000, "<ul><li>" + "<div></section></p>" * 100_000 + "text"):
        main_text.extract([page], model)
    assert time.monotonic() - began < 60


def test_many_addresses_in_one_text(spark):
    # A made-up text with 30,000 addresses, some of them longer than the pieces that texts are cut into.
    text = " ".join(f"é mail user{i}{'x' * (2500 if i % 9999 == 7 else 0)}@example.org or 10.0.{i % 300}.1;" for i in range(15_000))
    table = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    got = {r.doc_id: r.personal_data for r in personal_data.find_personal_data(table).collect()}
    plain = [(m.start(), m.end(), m[0]) for m in re.finditer(r"[A-Za-z0-9]+@example\.org|10\.0\.[0-9]+\.1", text)
             if not re.fullmatch(r"10\.0\.(2[5-9][6-9]|2[6-9][0-9])\.1", m[0])]
    assert [(s["start"], s["end"], s["value"]) for s in got[1]] == plain and got[2] == got[3] == []
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(table).collect()}
    expected, at = [], 0
    for start, end, value in plain:
        expected += [text[at:start], "<EMAIL>" if "@" in value else "<IP>"]
        at = end
    assert masked == {1: "".join(expected) + text[at:], 2: None, 3: ""}


def test_gathering_in_blocks(spark):
    numbers = spark.range(1).select(F.sequence(F.lit(1), F.lit(1777)).alias("n"))
    got = numbers.select(gather(F.col("n"), "int", lambda at, n: (at + n, F.array((at + n).cast("int"))))).first()[0]
    assert got == np.cumsum(np.arange(1, 1778)).tolist()
    text = "aé😀\n" * 1500
    assert "".join(spark.createDataFrame([(text,)], "t string").select(in_pieces(F.col("t"))).first()[0]) == text


@pytest.mark.parametrize("limited", [[False, True, True], [False, False, False]])
def test_rates_meet_their_targets(spark, limited):
    random = np.random.default_rng(2)
    posterior, tokens = random.dirichlet([2.0, 0.5, 0.3], 500), random.integers(1, 400, 500)
    documents = spark.createDataFrame([(int(n), p.tolist()) for n, p in zip(tokens, posterior, strict=True)], "n_tokens long, posterior array<double>")
    targets = [(tokens @ posterior)[0] * share for share in (0.9, 0.05, 0.01)]
    steps = mixing.fit_rates(documents, targets, limited)
    # A plain replay: every step moves each rate against its document's part in the gaps, and never below zero.
    rates = np.ones(500)
    for step in steps:
        rates = np.maximum(0, rates - posterior @ step)
    got = np.array([r[0] for r in documents.select(mixing._rate(F.col("posterior"), steps)).collect()])
    gaps = (tokens * rates) @ posterior - targets
    assert np.allclose(got, rates) and len(steps) < 15
    assert (np.where(limited, np.maximum(gaps, 0), np.abs(gaps)) <= 1e-3 * sum(targets)).all()


def test_targets_out_of_reach_end_the_search(spark):
    documents = spark.createDataFrame([(10, [0.5, 0.5]), (20, [0.5, 0.5])], "n_tokens long, posterior array<double>")
    assert len(mixing.fit_rates(documents, [14.0, 1.0], [False, False])) < 5

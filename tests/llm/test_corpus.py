"""Corpus operators against brute force, exact round trips and held-out accuracy, odd rows included."""

from __future__ import annotations

import hashlib
import io
import os
import random
import re
import tracemalloc
import uuid
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from almoner.llm import (byte_bpe, jobs, language, main_text, mixing, near_duplicates, neighbours, personal_data, quality,
                         toxicity, warc)
from almoner.llm.training_pages import PageComposer

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made-up texts: missing, empty, blank, without letters, very long, repeated, and with white space of every kind.
ODD_TEXTS = [None, "", " \t\n", "12 34 !?", "x" * 300_000, "one two", "one two", "Ä\x0bé\r\nŽ 😀  z", "a. b! c?" * 3000]


def odd_documents(spark):
    rows = [(i, t, "en" if i % 2 else None, f"row {i}") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")


def documents(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


# Archives

def test_pages_survive_the_archive(spark, tmp_path):
    # Made-up pages: NULL and empty ones, long copies, short copies, a NULL id and address.
    long = "<p>é</p>" * 400
    rows = [(1, "http://a", long), (2, "http://b c", long), (3, None, "x"), (4, "u", "x"), (5, "u", None), (6, "u", ""),
            (7, "u", long), (None, "u", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in warc.archive_pages(pages).collect()}
    assert len(got) == len(rows) and all(r.digest_ok for r in got.values())
    for page_id, _, html in rows:
        data = (html or "").encode()
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {1: 7, 2: 7}
    assert bytes(got[7].payload) == long.encode() and got[1].payload is None
    assert warc.archive_pages(pages.limit(0)).count() == 0


def test_reader_finds_cut_and_wrong_records():
    out = io.BytesIO()
    for block in (b"", b"abc" * 100_000, b"\r\n\r\n"):
        warc.write_record(out, {"WARC-Type": "resource"}, block)
    data = out.getvalue()
    assert [r.block for r in warc.RecordReader(io.BytesIO(data))] == [b"", b"abc" * 100_000, b"\r\n\r\n"]
    with pytest.raises(ValueError):
        list(warc.RecordReader(io.BytesIO(data[:-5])))


# Languages and toxicity

def test_languages_of_held_out_documents(spark, medium):
    rows = jobs.document_languages(spark, medium).join(documents(spark, medium).select("doc_id", "lang"), "doc_id")
    held = [r for r in rows.collect() if r.held_out]
    assert np.mean([r.lang == r.lang_pred for r in held]) > 0.98
    assert all(0 <= r.score <= 1 for r in held)


def test_languages_of_odd_texts(spark, medium):
    model = language.train_language_model(documents(spark, medium))
    got = {r.doc_id: r for r in language.identify_languages(odd_documents(spark), model).collect()}
    assert {i for i, r in got.items() if r.lang_pred == "und"} == {0, 1, 2, 3}
    assert got[5].lang_pred == got[6].lang_pred and got[5].score == got[6].score
    assert language.score_texts(["the one", "le la des"], model)[0] == [language.score_texts([t], model)[0][0]
                                                                        for t in ("the one", "le la des")]
    kept = language.keep_identified(odd_documents(spark), model)
    assert kept.columns == odd_documents(spark).columns and kept.count() <= 5
    nothing = language.train_language_model(odd_documents(spark).limit(0))
    assert {r.lang_pred for r in language.identify_languages(odd_documents(spark), nothing).collect()} == {"und"}


def test_toxic_sentences_are_learned_from_document_labels(spark):
    # Made-up prose in which one invented insult makes a document toxic.
    r = random.Random(3)
    plain = ["".join(r.choice("bdfgklmn") + r.choice("aeiou") for _ in range(3)) for _ in range(200)]
    texts, labels = [], []
    for i in range(600):
        sentences = [" ".join(r.choices(plain, k=8)) for _ in range(6)]
        if i % 4 == 0:
            sentences[r.randrange(6)] += " zorgblat"
        texts.append(". ".join(sentences))
        labels.append(int(i % 4 == 0))
    model = toxicity.fit_noisy_or(texts[:400], labels[:400])
    scored = [toxicity.score_text(t, model) for t in texts[400:]]
    assert [int(s >= 0.5) for s, _ in scored] == labels[400:]
    assert all("zorgblat" in texts[400 + i][a:b] for i, (_, spans) in enumerate(scored) for a, b in spans)
    odd = toxicity.score_toxicity(odd_documents(spark), model).collect()
    assert all(0 <= row.score < 0.5 and row.predicted == 0 for row in odd if row.doc_id < 4)
    assert toxicity.train_toxicity_model(odd_documents(spark), spark.createDataFrame([], "doc_id long, toxic int")).weights == {}


# Tokens

@pytest.fixture(scope="module")
def tokens():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE))


def test_tokens_equal_those_of_tiktoken(tokens):
    codec = byte_bpe.TextCodec(tokens)
    plain = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)},
                              special_tokens={})
    r = random.Random(1)
    texts = ["".join(r.choice(r.choice(["abcdefgh", "aaab", " \n\t", "éüß漢字😀‍", "0123", "#*.,!'st"]))
                     for _ in range(r.randint(0, 80))) for _ in range(2000)] + [t or "" for t in ODD_TEXTS if len(t or "") < 50_000]
    encoded = codec.encode(texts)
    assert encoded == [byte_bpe.pack(plain.encode_ordinary(t)) for t in texts]
    assert [codec.decode(ids) for ids in encoded] == [t.encode() for t in texts]


def test_texts_are_split_as_by_the_pattern():
    r, find = random.Random(3), regex.compile(byte_bpe.SPLIT_PATTERN).findall
    kinds = ["''", "strevmld", " ", "\n\t \r\x1c\x85", "éß漢ー", "0٣½", "#*.,!😀\u0301'"]
    texts = [["".join(r.choice(r.choice(kinds)) for _ in range(r.randint(0, 12))) for _ in range(r.randint(0, 6))] for _ in range(500)]
    texts.append(["".join(f"{chr(i)}a'{chr(i)} " for i in range(0, 0x110000, 37) if not 0xD800 <= i < 0xE000)])
    for splitter in (byte_bpe.PieceSplitter(), byte_bpe.PatternSplitter(byte_bpe.SPLIT_PATTERN)):
        for batch in texts:
            pieces, bounds = splitter.split(batch)
            found = [piece.decode() for piece in pieces.to_pylist()]
            assert [found[a:b] for a, b in zip(bounds, bounds[1:])] == [find(text) for text in batch]


def test_new_words_are_encoded_side_by_side(tokens):
    r = random.Random(4)
    words = [" " + "".join(r.choices("abcdeghilmnorstuéü", k=r.randint(3, 14))) for _ in range(5000)]
    codec = byte_bpe.TextCodec(tokens)
    encoded = codec.encode(words)
    compared = len(codec.pairs.apart)  # pairs of tokens that were looked at one at a time
    assert encoded == [byte_bpe.pack(byte_bpe.PrefixEncoder(codec.pairs, word.encode()).tokens()) for word in words]
    assert 5 * compared < len(codec.pairs.apart)


def test_appends_and_edits_encode_as_from_the_start(tokens):
    pairs, r = byte_bpe.BytePairs(tokens), random.Random(2)
    data = "the quick brown fox jumps over the lazy dog ".encode() * 6
    encoder = byte_bpe.PrefixEncoder(pairs, data[:100])
    encoder.append(data[100:])
    assert encoder.tokens() == byte_bpe.PrefixEncoder(pairs, data).tokens()
    for _ in range(50):
        start = r.randrange(len(encoder.data))
        encoder.replace(start, min(len(encoder.data), start + r.randrange(9)), r.choice((b"", b"over", b"zq", b"\xff\x00")))
        assert encoder.last == byte_bpe.PrefixEncoder(pairs, encoder.data).last


# Personal data

def _plain_spans(text):
    """The basic kinds, found with Python's own patterns and checks."""
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    found = []
    for rank, (kind, pattern) in enumerate(patterns.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                    "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}[kind]:
                found.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(x[2] for x in sorted(found))


def test_personal_data_equals_plain_search(spark, medium):
    # Made-up addresses and numbers, next to and inside of one another.
    made = ["a@b.c_d@e.f x.y@z 1.2.3.4.5.6.7.8 256.1.1.1 😀 +1 (499) 555-6503 é 4111 1111 1111 1111", "1" * 5000 + "@" + "b." * 3000 + "c",
            "q@w.de+1 (499) 555-6503", "0001.002.3.4 and 00000000000000"]
    docs = (documents(spark, medium).select("doc_id", "text").union(odd_documents(spark).select("doc_id", "text"))
            .union(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")))
    base = personal_data.span_list(F.filter("personal_data", lambda s: s["kind"].isin(*personal_data.BASE)))
    for row in personal_data.find_personal_data(docs).select("text", base.alias("found")).collect():
        assert row.found == _plain_spans(row.text or "")


def test_personal_data_counts_and_digest(spark, medium):
    texts = {r.doc_id: r.text or "" for r in documents(spark, medium).collect()}
    for r in jobs.personal_data_spans(spark, medium).collect():
        found = _plain_spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(found.encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [found.count(k) for k in ("email:", "ip:", "card:", "phone:")]


def test_context_and_check_digits_decide_about_other_kinds(spark):
    # Made-up numbers: a sample account number with right and with wrong check digits, and bare numbers.
    texts = ["pay to GB82 WEST 1234 5698 7654 32 now", "pay to GB83 WEST 1234 5698 7654 32 now", "ssn 123-45-6789", "part 123-45-6789",
             "call (212) 555-0123", "lot (212) 555-0123"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = [r.text for r in personal_data.mask_personal_data(docs).orderBy("doc_id").collect()]
    assert masked == ["pay to <IBAN> now", texts[1], "ssn <SSN>", texts[3], "call <LOCAL_PHONE>", texts[5]]


# Near duplicates

def _plain_groups(rows):
    sets, root = {}, {i: i for i, _ in rows}
    for i, text in rows:
        words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    keys = sorted(sets)
    for a in keys:
        for b in keys:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and find(a) != find(b):
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize("block", [4096, 3])
def test_near_duplicates_equal_brute_force(spark, small, block):
    # Made-up chain: each text changes one more word of the one before it, so its ends are not alike.
    r, chain = random.Random(4), [f"w{i}" for i in range(120)]
    texts = []
    for i in range(40):
        chain[r.randrange(120)] = f"new{i}"
        texts.append((10_000 + i, " ".join(chain)))
    docs = (documents(spark, small).select("doc_id", "text").union(spark.createDataFrame(texts, "doc_id long, text string"))
            .union(odd_documents(spark).select(F.col("doc_id") + 20_000, "text")))
    got = {x.doc_id: (x.n_shingles, x.component_id) for x in near_duplicates.group_near_duplicates(docs, block_sets=block).collect()}
    assert got == _plain_groups([tuple(x) for x in docs.collect()])


def test_copies_of_one_template_meet_in_small_blocks(spark, monkeypatch, tmp_path):
    # Made-up template copies that differ in one number only, so that all share the same rarest shingle.
    template = " ".join(f"w{i}" for i in range(80))
    docs = spark.createDataFrame([(i, f"{template} {i}") for i in range(1200)], "doc_id long, text string")
    compare, seen = near_duplicates._links, str(tmp_path)

    def counted(table):
        with open(f"{seen}/{uuid.uuid4()}", "w") as out:
            out.write(str(table.num_rows))
        return compare(table)

    monkeypatch.setattr(near_duplicates, "_links", counted)
    got = near_duplicates.group_near_duplicates(docs, block_sets=50).collect()
    assert len(got) == 1200 and {r.component_id for r in got} == {0}
    rows = [int(f.read_text()) for f in tmp_path.iterdir()]
    assert max(rows) <= 3 * 50 and sum(rows) <= 3 * 1200  # every set is sent once, with some representatives


def test_common_passages_do_not_meet_in_one_task(spark, monkeypatch, tmp_path):
    # Made-up texts: one passage stands in all of them, and every tenth text is a near copy of the one before.
    passage, r = " ".join(f"licence{i}" for i in range(60)), random.Random(8)
    texts = []
    for i in range(1500):
        words = texts[-1].split()[60:-1] if i % 10 == 9 else [f"w{r.randrange(10**9)}" for _ in range(30)]
        texts.append(f"{passage} {' '.join(words)} {i}")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    count, seen = near_duplicates._repeated, str(tmp_path)

    def counted(table, bits):
        with open(f"{seen}/{uuid.uuid4()}", "w") as out:
            out.write(str(sum(map(len, table["shingles"].to_pylist())) // 4))
        return count(table, bits)

    monkeypatch.setattr(near_duplicates, "_repeated", counted)
    got = {x.doc_id: x.component_id for x in near_duplicates.group_near_duplicates(docs).collect()}
    assert got == {i: i - 1 if i % 10 == 9 else i for i in range(1500)}
    rows = [int(f.read_text()) for f in tmp_path.iterdir()]
    assert max(rows) < 0.05 * sum(rows)


def test_repeated_shingles_come_back_in_few_rows(spark, monkeypatch, tmp_path):
    # Made-up texts in pairs of near copies, so that almost every shingle of every text is repeated.
    r, texts = random.Random(3), []
    for i in range(600):
        texts.append(f"{texts[-1]} end" if i % 2 else " ".join(f"w{r.randrange(10**9)}" for _ in range(150)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    count, seen = near_duplicates._repeated, str(tmp_path)

    def counted(table, bits):
        found = count(table, bits)
        with open(f"{seen}/{uuid.uuid4()}", "w") as out:
            out.write(str(found.num_rows))
        return found

    monkeypatch.setattr(near_duplicates, "_repeated", counted)
    got = {x.doc_id: x.component_id for x in near_duplicates.group_near_duplicates(docs).collect()}
    assert got == {i: i - i % 2 for i in range(600)}
    assert 0 < sum(int(f.read_text()) for f in tmp_path.iterdir()) <= 3 * 600  # not one for each set and bucket


def test_cutting_shingles_takes_little_memory():
    # Made-up texts with about two million different shingles.
    r = random.Random(6)
    texts = [" ".join(map(str, (r.randrange(10**6) for _ in range(2000)))) for _ in range(1010)]
    common = SimpleNamespace(value=np.arange(10, dtype=np.uint64))
    tracemalloc.start()
    try:
        for _ in near_duplicates._by_bucket(6, common)(iter([pa.record_batch({"text": texts})])):
            pass
        assert tracemalloc.get_traced_memory()[1] < 150_000_000
    finally:
        tracemalloc.stop()


def test_unlike_documents_stand_alone(spark):
    docs = spark.createDataFrame([(1, "one two three four five six seven eight nine"), (2, "a b c d e f g h i j k")],
                                 "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates.group_near_duplicates(docs).collect()} == {1: 1, 2: 2}


def test_no_documents_give_no_groups(spark):
    assert near_duplicates.group_near_duplicates(odd_documents(spark).limit(0)).count() == 0


# Neighbours

def test_neighbours_recall_and_odd_vectors(spark, medium):
    vectors = spark.read.parquet(f"{medium}/embeddings.parquet").select("vec_id", "embedding")
    nan, zero = float("nan"), [0.0] * 64
    # Made-up vectors: NULL, empty, zero, non-finite, of another length, and copies of one vector.
    extra = [(10_000, None), (10_100, []), (10_200, zero), (10_300, [nan] * 64), (10_400, [1.0, 2.0]), (10_401, [1.0, 2.5]),
             *((20_000 + i, [1.0] * 64) for i in range(30))]
    rows = vectors.union(spark.createDataFrame(extra, "vec_id long, embedding array<float>"))
    got = {}
    for r in neighbours.nearest(rows, "id % 100 = 0").orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    usable = {r.vec_id: np.array(r.embedding, float) for r in rows.collect()
              if r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)}
    hits = total = 0
    for q in (i for i in usable if i % 100 == 0):
        near = sorted((np.sqrt(((v - usable[q]) ** 2).sum()), i) for i, v in usable.items() if i != q and len(v) == len(usable[q]))[:10]
        hits += len({i for _, i in near} & {i for i, _ in got[q]})
        total += len(near)
    assert hits / total >= 0.9 and set(got) == {i for i in usable if i % 100 == 0}
    assert got[10_400] == [(10_401, 0.5)] and [i for i, _ in got[20_000]] == list(range(20_001, 20_011))


# Main text, quality, mixing

def test_main_text_of_pages_with_unseen_layouts():
    model, composer, scores = main_text.train_page_model(), PageComposer(99), []
    for _ in range(200):
        page = composer.page()
        reader, blocks = main_text.PageReader(page), {}
        for element, block, text in reader.pieces:
            if reader.marked[element]:
                blocks.setdefault(block, []).append(text)
        want = "\n\n".join(t for parts in blocks.values() if (t := " ".join("".join(parts).split())))
        scores.append(main_text.extract([page], model)[0] == want)
    assert np.mean(scores) > 0.9
    # A made-up page with a broken end, entities and parts that are not its article.
    page = ("<body><nav><ul><li><a href=/>Home</a></ul></nav><div class=ad>Buy now</div><article><h1>A &amp; B</h1><p>One\n two<p><b>Three<br>"
            "</article><footer>&copy; us</footer>")
    assert main_text.extract([page, None, "", "<"], model)[:3] == ["A & B\n\nOne two\n\nThree", "", ""]


@pytest.mark.parametrize("page", [
    "<body><datalist id=d><option value=a><option value=b></datalist><p>Seen</p>",
    "<body><div><option>a<option><b>b</b> c</div><p>Seen</p>",
    "<body><select><option>a<option>b</select><p>Seen</p>",
    "<!doctype html><head><meta charset=utf-8><title>Name</title><script>x</script><p>Seen</p>",
    "<head><title>Name</title>\n Seen",
    "<head><title>Name</title><img src=a><title>Other</title></head><body><p>Seen</p>",
])
def test_missing_end_tags_hide_no_text(page):
    assert "".join(text for _, _, text in main_text.PageReader(page).pieces).strip() == "Seen"


def test_quality_measures_equal_plain_counts(spark, small):
    docs = documents(spark, small).select("doc_id", "text").union(odd_documents(spark).select(F.col("doc_id") + 20_000, "text"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in quality.judge_quality(docs).collect():
        words = WORD.findall(texts[r.doc_id])
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        count = {}
        for w in windows:
            count[w] = count.get(w, 0) + 1
        covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(5)}
        lines = [x for x in texts[r.doc_id].split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert 0 <= r.quality <= 1


def test_mixing_reaches_its_targets(spark, medium):
    docs, labels = documents(spark, medium), jobs.domains(spark.read.parquet(f"{medium}/labels.parquet"))
    model, names = mixing.train_domain_model(docs, labels)
    wanted = {"good": 0.9, "low quality": 0.08, "toxic": 0.02}
    rows = mixing.mix_to_targets(docs.select("doc_id", "text").union(odd_documents(spark).select("doc_id", "text")), model, names, wanted)
    rows = rows.collect()
    total = sum(r.rate * r.n_tokens for r in rows)
    assert all(r.rate >= 0 for r in rows)
    for name, share in wanted.items():
        assert abs(sum(r.rate * r.n_tokens * r.domains[name] for r in rows) / total - share) < 0.01


def test_scarce_unwanted_text_costs_no_good_text(spark, medium):
    labels = jobs.domains(spark.read.parquet(f"{medium}/labels.parquet"))
    good = documents(spark, medium).join(labels.filter("domain = 'good'"), "doc_id", "left_semi")
    bad = documents(spark, medium).join(labels.filter("domain <> 'good'"), "doc_id", "left_semi")
    few = good.union(bad.orderBy("doc_id").limit(4)).select(good.columns)
    kept = corpus_pipeline.mix_sources(spark, few, medium)
    assert kept.join(good, "doc_id", "left_semi").count() == good.count()


def test_limits_never_lower_the_target_of_other_text():
    shares, limited = [0.9, 0.05, 0.05], [False, True, True]
    assert mixing.token_targets([900.0, 500.0, 500.0], shares, limited) == pytest.approx([900, 50, 50])
    assert mixing.token_targets([900.0, 0.0, 0.0], shares, limited)[0] == pytest.approx(900)
    # One token of the last domain: the other limit is 5 % of what is there, not of what could be.
    assert mixing.token_targets([900.0, 500.0, 1.0], shares, limited)[:2] == pytest.approx([900, 901 / 0.95 * 0.05])


def test_pipeline_stages_keep_the_columns_of_documents(spark, medium):
    docs = documents(spark, medium)
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, medium), "stage")
        assert docs.columns == documents(spark, medium).columns and 0 < docs.count() <= before
    ids = [r.doc_id for r in corpus_pipeline.encode_tokens(spark, docs, medium).collect()]
    assert len(ids) == len(set(ids)) == docs.count()

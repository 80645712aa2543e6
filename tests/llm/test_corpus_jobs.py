"""Corpus jobs against brute force, exact round trips and hand-made rows, odd ones included."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from derivscreen.llm import decontamination, mixture, near_duplicates, page_text, secrets, shards, toxicity
from derivscreen.llm.repetition import longest_repeats, repetition_counts, repetition_of
from derivscreen.llm.web_archive import read_archives, write_archives

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, sources=None):
    rows = [(i, t, None, sources[i] if sources else "s", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def numbered(first, n, prefix="w"):
    return " ".join(f"{prefix}{k}" for k in range(first, first + n))


def test_near_duplicates_equal_brute_force(spark):
    base = numbered(0, 120).split()
    texts = [" ".join(base)]
    # A family of edited copies, some of which are linked only through others.
    for k in range(40):
        copy = base.copy()
        for edit in range(k % 6):
            copy[(17 * k + 23 * edit) % 120] = f"x{k}.{edit}"
        texts.append(" ".join(copy))
    texts += [None, "", " \n", "one two", "ONE two", "one three", numbered(0, 5000, "long"), numbered(0, 5000, "LONG")]
    sets = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    parent = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 85 * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((parent[a], parent[b]))
                parent = [low if p == high else p for p in parent]
    found = near_duplicates.duplicate_components(documents(spark, texts)).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in found} == {
        i: (len(sets[i]), parent[i]) for i in range(len(texts))
    }


def test_pipeline_drops_copies_from_eighty_percent(spark):
    def edited(prefix, edits):
        words = numbered(0, 124, prefix).split()
        for edit in range(edits):
            words[10 + 20 * edit] = f"{prefix}x{edits}.{edit}"
        return " ".join(words)

    # Of 120 shingles, an edit changes five: two edits leave a similarity of 110 / 130, three leave 105 / 135.
    texts = [edited(f"p{k}.", edits) for k in range(20) for edits in (0, 2, 3)]
    kept = corpus_pipeline.drop_near_duplicates(spark, documents(spark, texts), "").collect()
    assert sorted(row.doc_id for row in kept) == sorted([*range(0, 60, 3), *range(2, 60, 3)])


def test_pipeline_stages_tell_rows_without_an_id_of_their_own_apart(spark, tmp_path):
    item = numbered(0, 40, "b")
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, "same"), (5, "same"), (5, "same"), (None, item), (5, numbered(0, 50)), (None, "alone"), (None, None)]
    docs = spark.createDataFrame([(i, text, None, "s", None) for i, text in rows], DOCS).repartition(3)
    left = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    expected = [(5, "same"), (None, item), (5, numbered(0, 50)), (None, "alone"), (None, None)]
    assert Counter((r.doc_id, r.text) for r in left.collect()) == Counter(expected)
    left = corpus_pipeline.drop_contaminated(spark, left, str(tmp_path))
    expected.remove((None, item))
    assert Counter((r.doc_id, r.text) for r in left.collect()) == Counter(expected)


def test_pipeline_mixes_rows_with_null_and_repeated_ids(spark):
    texts = [f"{numbered(0, 20)} t{i}" for i in range(300)]
    rows = [(None if i % 3 else i % 2, text, None, "abc"[i % 3 and i % 2 + 1], None) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    copies = Counter(row.text for row in mixed.collect())
    assert mixed.columns == docs.columns
    assert max(copies.values()) <= 3 and abs(sum(copies.values()) - 300) <= 3
    assert any(row[0] is None and copies[row[1]] for row in rows)


@pytest.mark.parametrize("percent", [50, 80, 85, 95])
def test_bands_miss_hardly_any_pair_at_the_threshold(percent):
    bands = near_duplicates.band_count(percent)
    assert (1 - (percent / 100) ** (2 * near_duplicates.PERMUTATIONS // bands)) ** bands < 2e-5


def test_benchmark_items_are_found_and_clean_documents_are_not(spark):
    item = numbered(0, 40, "b")
    words = item.split()
    texts = [
        f"{numbered(0, 300)} {item} {numbered(400, 20)}",
        item.upper(),
        " ".join(["extra", *words[:20], "changed", *words[21:]]),
        numbered(0, 300),
        " ".join(words[:12]),
        None,
        "",
        "b0",
        "what is too short",
        " Too\nshort ",
    ]
    items = [(7, item), (8, "too short"), (9, None), (10, " "), (11, "TOO SHORT")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.benchmark_matches(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.word_start) for r in found if r.similarity == 1} == {
        (0, 7, 300),
        (1, 7, 0),
        (9, 8, 0),
        (9, 11, 0),
    }
    assert {r.doc_id for r in found} == {0, 1, 9}


def test_edited_benchmark_passages_are_found_as_by_brute_force(spark):
    rng = random.Random(5)
    items = [[f"i{rng.randrange(400)}" for _ in range(rng.randrange(12, 70))] for _ in range(40)]
    texts = []
    for k in range(400):
        words = items[k % 40].copy()
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(words))
            words[at : at + rng.randrange(2)] = [f"x{rng.randrange(99)}"] * rng.randrange(2)
        before, after = (numbered(rng.randrange(9999), rng.randrange(30)).split() for _ in range(2))
        texts.append(before + words + after)

    def shingles(words):
        return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))

    expected = set()
    for doc, words in enumerate(texts):
        for item, wanted in enumerate(items):
            a, length = shingles(wanted), len(wanted)
            for start in range(max(len(words) - length, 0) + 1):
                shared = (a & (b := shingles(words[start : start + length]))).total()
                if shared and shared >= 0.8 * (a.total() + b.total() - shared):
                    expected.add((doc, item))
                    break
    benchmark = spark.createDataFrame(list(enumerate(map(" ".join, items))), "item_id long, text string")
    rows = decontamination.benchmark_matches(documents(spark, list(map(" ".join, texts))), benchmark).collect()
    found = {(row.doc_id, row.item_id) for row in rows}
    assert len(expected) > 100 and found <= expected
    assert len(found) >= 0.98 * len(expected)


def test_shards_hold_equal_rows_and_the_mixture(spark):
    sources = [None if i % 10 == 0 else "hot" if i % 3 else "cold" for i in range(1000)]
    rows = shards.interleaved_shards(documents(spark, ["é"] * 999 + [None], sources), n_shards=7).toPandas()
    sizes = rows.groupby("shard").size()
    assert len(rows) == 1000 and sizes.max() - sizes.min() <= 1
    assert all(sorted(part.slot) == list(range(len(part))) for _, part in rows.groupby("shard"))
    per_source = rows.fillna({"source": "none"}).groupby(["source", "shard"]).size().unstack()
    assert (per_source.max(axis=1) - per_source.min(axis=1)).max() <= 3
    assert sorted(set(rows["size"])) == [8, 10]


def test_mixture_meets_targets_without_more_than_three_copies(spark):
    texts = [numbered(0, 5 + i % 37) for i in range(600)] + [None, ""]
    sources = [["a", "b", None][i % 3] if i % 50 else "tiny" for i in range(602)]
    rows = mixture.mix_sources(documents(spark, texts, sources)).toPandas()
    assert rows.copies.between(0, 3).all() and len(rows) == 602
    for _, part in rows.groupby("source", dropna=False):
        target = part.target.iloc[0]
        assert target <= 3 * part["size"].sum() + 1e-6
        assert abs((part["size"] * part.copies).sum() - target) <= max(5, 0.02 * target)
    assert rows.groupby("source", dropna=False).target.first().sum() == pytest.approx(rows["size"].sum())


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab é\n#"), max_size=40), min_size=1, max_size=4))
def test_repetition_equals_brute_force(texts):
    found = repetition_of(pa.array(texts, pa.large_string()))
    for i, text in enumerate(texts):
        words = WORD.findall(text)
        windows = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        covered = {k + j for k in range(len(words) - 4) for j in range(5) if windows[tuple(words[k : k + 5])] > 1}
        assert (found["n_words"][i], found["n_repeat_words"][i]) == (len(words), len(covered))
        assert found["word_chars"][i] == sum(map(len, words))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=12), min_size=1, max_size=4))
def test_longest_repeats_equal_brute_force(texts):
    expected = []
    for text in texts:
        for i in range(len(text)):
            lengths = range(len(text) - i, 0, -1)
            again = (k for k in lengths if any(text[j : j + k] == text[i : i + k] for j in range(len(text) - k + 1) if j != i))
            expected.append(next(again, 0))
    text_of = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    if expected:
        assert longest_repeats(np.concatenate(texts).astype(np.uint64), text_of).tolist() == expected


def test_secrets_and_learnt_formats(spark):
    # Made-up credentials.
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(200)]
    texts = [f'é Token = "{key}" and more words' for key in keys]
    texts += [f"bare {keys[0].upper()[:38]}x", "secret: short", "mail john.smith99.example.com", "AKIA" + "A1" * 8, None, ""]
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in secrets.find_secrets(docs, secrets.learn_formats(docs)).collect()}
    assert rows[0].spans == "assign:2:51,hex:11:51"
    assert rows[0].base_sha256 == hashlib.sha256(rows[0].spans.encode()).hexdigest()
    assert [rows[i].spans for i in (201, 202, 204, 205)] == [""] * 4
    assert (rows[203].n_access, rows[203].spans) == (1, "access:0:20")


def test_learnt_formats_find_bare_keys_and_leave_text_alone(spark):
    # Made-up keys of two invented formats.
    draw = random.Random(3)
    letters = "abcdefghijklmnopqrstuvwxyz"
    symbols = letters + letters.upper() + "0123456789"
    keys = [prefix + "".join(draw.choices(symbols, k=n)) for _ in range(150) for prefix, n in (("zk_live_", 24), ("", 40))]
    plain = "The committee met on Monday, 4 May 2020, and it agreed on 17 of the 35 points of the plan. " * 20
    clean = ["incomprehensibilities", "INCOMPREHENSIBILITIES", "4929384910690763", "2020-05-04.17-35-20", "mail8.example.com"]
    clean += ["docs/archive/committee/minutes", "well-known-and-often-used", "----------------------"]
    texts = [f'{plain} token = "{key}"' for key in keys[:200]] + [f"see {key} there" for key in keys[200:]] + clean
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in secrets.find_secrets(docs, secrets.learn_formats(docs)).collect()}
    found = [rows[i].spans == f"format:4:{4 + len(keys[i])}" for i in range(200, 300)]
    assert sum(found) >= 95
    assert [rows[i].spans for i in range(300, len(texts))] == [""] * len(clean)


def test_a_credential_in_one_of_many_documents_gives_a_format(spark):
    ids = spark.range(20_001).withColumnRenamed("id", "doc_id")
    last = ids.orderBy(F.xxhash64("doc_id").desc()).first().doc_id
    # A made-up credential.
    text = F.when(F.col("doc_id") == last, "AKIA" + "A1" * 8).otherwise("zz")
    finder = secrets.learn_formats(ids.withColumn("text", text))
    assert len(finder.formats) == 1
    assert finder._ordinary["z"] == pytest.approx(0, abs=0.01)


def test_archives_round_trip(spark, tmp_path):
    pages = [(i, f"http://h/{i}", html) for i, html in enumerate(["<p>é</p>", "<p>é</p>", None, "", "x" * 100_000])]
    folder = str(tmp_path / "archives")
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = {r.page_id: r for r in read_archives(write_archives(table, folder), folder).collect()}
    for page_id, _, html in pages:
        payload, row = (html or "").encode(), rows[page_id]
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.payload_bytes == len(payload)
        assert row.payload is None if page_id in (1, 3) else bytes(row.payload) == payload
    assert [(i, rows[i].refers_to) for i in (1, 3)] == [(1, 0), (3, 2)]


def test_archives_keep_payloads_of_pages_with_null_and_repeated_ids(spark, tmp_path):
    pages = [(1, "a"), (2, "a"), (2, "b"), (None, "a"), (None, "c"), (None, "c"), (1, "a")]
    table = spark.createDataFrame(pages, "page_id long, html string").withColumn("url", F.lit(None).cast("string"))
    read = read_archives(write_archives(table.withColumn("digest", F.lit("x")), str(tmp_path)), str(tmp_path)).collect()
    found = Counter((r.page_id, r.record_type, r.refers_to, r.payload and bytes(r.payload).decode()) for r in read)
    assert found == {
        (1, "response", None, "a"): 2,
        (2, "revisit", 1, None): 1,
        (2, "response", None, "b"): 1,
        (None, "revisit", 1, None): 1,
        (None, "response", None, "c"): 2,
    }
    assert read_archives(write_archives(table.limit(0), str(tmp_path)), str(tmp_path)).count() == 0


def host_texts(spark, pages):
    rows = [(i, f"http://host/{i}", page) for i, page in enumerate(pages)]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [row.text for row in sorted(found, key=lambda row: row.page_id)]


def test_page_text_drops_constant_text_inside_articles(spark):
    pages = [f"<article><p>Story {i}</p><p>Read more on our site</p></article>" for i in range(4)]
    assert host_texts(spark, pages) == [f"Story {i}" for i in range(4)]
    # Equal pages say nothing about a template, and an article never loses all its text.
    assert host_texts(spark, pages[:1] * 5) == ["Story 0\nRead more on our site"] * 5
    assert host_texts(spark, [f"<p>{i}</p><article>Same</article>" for i in range(4)]) == ["Same"] * 4


def test_page_text_keeps_what_versions_of_an_article_share(spark):
    pages = [f"<article><h1>Title</h1><p>One long paragraph</p><p>Updated {i}</p></article>" for i in range(3)]
    assert host_texts(spark, pages) == [f"Title\nOne long paragraph\nUpdated {i}" for i in range(3)]


def test_page_text_finds_notices_below_elements_with_ids_of_their_own(spark):
    pages = [f"<div id=post-{i}><p>Story number {i}</p><p>Site news</p></div>" for i in range(4)]
    assert host_texts(spark, pages) == [f"Story number {i}" for i in range(4)]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ('<div class="content has-sidebar">Text</div>', "Text"),
        ('<article class="post comment-open">Text</article>', "Text"),
        ('<article><div class="entry-header"><h1>Title</h1></div>Text</article>', "Title\nText"),
        ('<p>Go <a href=foo">there</a> now', "Go there now"),
        ('<p title="a > b">Text</p>', "Text"),
        ("<p>1 < 2 </3 <b", "1 < 2 </3 <b"),
        ('<p>Text</p><div class="post-comments">Reader</div><article class=comment>Reader</article>', "Text"),
    ],
)
def test_page_text_judges_names_and_tags_as_a_whole(page, text):
    assert page_text.main_text(page) == text


@pytest.mark.parametrize("page", ["<a ", "<div>", "<div></p>", '<a b="', "<!", "</", "<p a='>"])
def test_page_text_takes_linear_time_on_broken_markup(page):
    start = time.process_time()
    page_text.main_text(page * 100_000)
    page_text.main_text("<div>" * 50_000 + page * 50_000 + ">")
    assert time.process_time() - start < 10


@pytest.mark.parametrize("n_paragraphs", [1, 70, 2500])
def test_page_text_finds_the_template_of_three_pages_of_any_length(spark, n_paragraphs):
    stories = ["\n".join(f"Story {i} {k}" for k in range(n_paragraphs)) for i in range(3)]
    pages = ["".join(f"<p>{line}</p>" for line in story.split("\n")) + "<div>Our site</div>" for story in stories]
    assert host_texts(spark, pages) == stories


def test_page_text_keeps_the_article_and_drops_the_template(spark):
    page = (
        "<html><body><nav><a>Menu</a></nav><div class='cookie-notice'>We use cookies</div><main><header><h1>Title &amp; "
        "more</h1></header><p>One<br>two <b>th</b>ree<p>Next<div class=comments><p>Reader</p></div></main>"
        "<footer>Foot</footer>"
    )
    assert page_text.main_text(page) == "Title & more\nOne two three\nNext"
    plain = [f"<div id=top>Our site</div><div id=body><p>Story {i}</p></div>" for i in range(5)]
    assert host_texts(spark, plain) == [f"Story {i}" for i in range(5)]
    assert page_text.main_text(None) == page_text.main_text("") == ""


def test_toxicity_learns_insults_with_inserted_characters(spark):
    # Made-up sentences; the insult is an invented word.
    texts = [f"{numbered(i, 12, 'plain')} {'you grumblow!' if i % 4 == 0 else 'you friend!'}" for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    model = toxicity.train(documents(spark, texts), labels)
    odd = ["a grumblow", "a g.r.u.m.b.l.o.w", "a g r u m b l o w", "a gruumblow", "a friend", "", None]
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(documents(spark, odd), model).collect()}
    assert [scores[i] >= 0.5 for i in range(7)] == [True] * 4 + [False] * 3


def test_empty_tables_give_empty_results(spark):
    empty = documents(spark, ["x"]).where("doc_id < 0")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.duplicate_components(empty).count() == 0
    assert decontamination.benchmark_matches(empty, items).count() == 0
    assert shards.interleaved_shards(empty).count() == mixture.mix_sources(empty).count() == 0
    assert repetition_counts(empty).count() == 0
    assert toxicity.toxicity_scores(empty, toxicity.train(empty, labels)).count() == 0
    assert secrets.find_secrets(empty, secrets.learn_formats(empty)).count() == 0

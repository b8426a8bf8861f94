"""Training-data operators against brute-force versions, on small made-up rows."""

from __future__ import annotations

import gzip
import os
import random
import textwrap
from collections import Counter
from datetime import UTC, datetime

import numpy as np
import pytest

from streamtally.llm import decontaminate, importance, licences, main_text, near_dedup, packing, quality_rules, substring_dedup, url_filter, warc
from streamtally.session import new_work_dir

DOCS = "doc_id long, text string, key string, kept string"


def _docs(spark, texts):
    """Documents with extra columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, "k", "x") for i, t in texts], DOCS)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    word = lambda: rng.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()) + str(rng.randrange(40))
    body = lambda n: [word() for _ in range(n)]
    shared, base = body(50), body(120)
    rows = [(i, " ".join(body(rng.randrange(5, 90)))) for i in range(20)]
    rows += [(30, " ".join(body(20) + shared + body(9))), (31, "\n".join(shared) + " end"), (32, " ".join(["same"] * 90))]
    rows += [(40 + i, " ".join(base[:i] + ["edit"] + base[i + 1 :])) for i in range(0, 100, 20)]
    rows += [(50, " ".join(base).upper()), (51, None), (52, ""), (53, " \t\n"), (54, "one two"), (55, "One two"), (None, "a null id"), (30, rows[0][1]), (30, rows[0][1])]
    return rows


def test_cut_repeated_passages(spark, texts):
    found = substring_dedup.cut_repeated_passages(_docs(spark, texts), "doc_id", "text").collect()
    words = [(t or "").encode().split() for _, t in texts]
    seen = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    want = Counter()
    for (doc_id, _), w in zip(texts, words, strict=True):
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        want[doc_id, len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone)] += 1
    assert Counter((r.doc_id, r.n_words, r.n_removed, b" ".join(r.kept_text.encode().split())) for r in found) == want


def test_near_duplicate_components(spark, texts):
    found = near_dedup.near_duplicate_components(_docs(spark, texts)).collect()
    sets = []
    for _, text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    ids = lambda g: [t[0] for t, own in zip(texts, group, strict=True) if own == g and t[0] is not None]
    want = Counter((t[0], len(s), min(ids(g), default=None)) for t, s, g in zip(texts, sets, group, strict=True))
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == want
    kept = near_dedup.drop_near_duplicates(_docs(spark, texts))
    assert kept.columns == ["doc_id", "text", "key", "kept"]
    assert kept.where("doc_id between 40 and 50").count() == 1


def test_long_lists_are_compared_in_blocks(spark, texts, monkeypatch):
    whole = {tuple(r) for r in near_dedup.near_duplicate_components(_docs(spark, texts)).collect()}
    monkeypatch.setattr(near_dedup, "LIST_BLOCK", 2)
    monkeypatch.setattr(near_dedup, "GROUP_BLOCK", 150)
    assert {tuple(r) for r in near_dedup.near_duplicate_components(_docs(spark, texts)).collect()} == whole


def test_benchmark_hits(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    docs = _docs(spark, [(1, f"x, {passage.upper()}! y"), (2, passage[:40]), (3, None), (4, ""), (5, "a short item, here"), (6, "É x")])
    items = spark.createDataFrame([(7, passage), (8, "Short item"), (9, None), (10, "é x"), (7, passage)], "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r.items) for r in decontaminate.benchmark_hits(docs, items).collect()}
    assert found == {1: (13, 11, ["7"]), 2: (8, 0, []), 3: (0, 0, []), 4: (0, 0, []), 5: (4, 2, ["8"]), 6: (2, 0, [])}
    assert decontaminate.benchmark_hits(docs, items.limit(0)).where("n_hit > 0").isEmpty()
    # a passage that many items share, and an item without an id
    shared = spark.createDataFrame([(i, passage) for i in range(20, 70)] + [(None, "short item")], "item_id long, text string")
    found = {r.doc_id: (r.n_hit, r.items) for r in decontaminate.benchmark_hits(docs, shared).where("n_hit > 0").collect()}
    assert found == {1: (11, [str(i) for i in range(20, 70)]), 5: (2, [])}


def test_packing_round_trip(spark, texts):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    model = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = texts + [(60, " " * 5000 + "x"), (61, "it's 10 000 <|endoftext|>\r\n\n  é漢字 " * 30)]
    pieces = packing.token_pieces(_docs(spark, rows), "doc_id", "text", folder, 64)
    placed = packing.pack_pieces(pieces, 64).collect()
    ids = Counter((i, tuple(model.encode(t or "", add_special_tokens=False).ids + [1])) for i, t in rows)
    for (doc_id, want), copies in ids.items():
        parts = {r.start: np.frombuffer(r.ids, "<u4") for r in placed if r.doc_id == doc_id and r.doc_tokens == len(want)}
        assert copies and tuple(np.concatenate([parts[s] for s in sorted(parts)])) == want
    sequences: dict = {}
    for r in placed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for slots in sequences.values():
        end = 0
        for offset, length in sorted(slots):
            assert offset == end
            end += length
        assert end <= 64


def test_licences(spark):
    mit = licences.KNOWN_TEXTS[0][1]
    docs = _docs(spark, [(1, "Copyright (c) 2020 Somebody\n" + mit.lower().replace(",", " ;")), (2, "Text.\nreleased under the MIT licence"), (3, None), (4, "")])
    known = licences.known_digests(spark.createDataFrame(licences.KNOWN_TEXTS, "licence string, text string"))
    found = {r.doc_id: (r.licence, r.notices) for r in licences.find_licences(docs, known).collect()}
    assert found == {1: ("MIT", []), 2: (None, ["MIT"]), 3: (None, []), 4: (None, [])}


def test_full_licence_texts(spark):
    names = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"]
    longest = {name: max((t for n, t in licences.KNOWN_TEXTS if n == name), key=len) for name in names}
    wrapped = {name: "\n".join(textwrap.wrap(text, 61)) for name, text in longest.items() if name.startswith("BSD")}
    rows = [(i, wrapped.get(name, longest[name])) for i, name in enumerate(names)]
    rows.append((100, "Some text.\n" + licences.KNOWN_TEXTS[0][1].replace("\n", " ") + "\nMore text."))
    known = licences.known_digests(spark.createDataFrame(licences.KNOWN_TEXTS, "licence string, text string"))
    found = {r.doc_id: (r.licence, r.notices) for r in licences.find_licences(_docs(spark, rows), known).collect()}
    assert {i: found[i][0] for i in range(len(names))} == dict(enumerate(names))
    assert found[100] == (None, ["MIT"])


def test_quality_rules(spark):
    prose = "the quick brown fox jumps over some lazy dogs near that old river bank today number {}"
    rows = [(i, prose.format(i)) for i in range(60)] + [(100 + i, " ".join(f"w{i}{j}###" for j in range(20))) for i in range(12)]
    rows += [(200 + i, prose.format(i) + " you stupid idiot") for i in range(12)] + [(300, None), (301, "")]  # made-up insults
    measures = quality_rules.measure(_docs(spark, rows), beginnings={"": ["stupid", "idiot"]})
    labels = spark.createDataFrame([(i, i < 100) for i in range(0, 300, 4)], "doc_id long, good boolean")
    found = {r.doc_id: r.quality for r in quality_rules.judge(measures, labels).collect()}
    assert len(found) == len(rows) and all((found[i] > 0.5) == (i < 100) for i in found if i < 300)
    assert quality_rules.judge(quality_rules.measure(_docs(spark, [])), labels).count() == 0


def test_uncivil_words_are_learned_by_language(spark):
    rng = random.Random(8)
    prose = lambda: [rng.choice("der die das und ein haus baum weg".split()) for _ in range(60)]
    # made-up insults with varying endings
    rows = [(i, " ".join(prose() + [f"Blödzack{rng.choice('abcdefgh')}{rng.choice('xyz')}" for _ in range(4 * (i % 5 == 0))]), "de") for i in range(300)]
    rows += [(1001, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, i % 5 == 0) for i in range(200)], "doc_id long, toxic boolean")
    learned = quality_rules.learn_beginnings(docs, labels)
    assert learned == {"de": ["blödzack"]}
    measures = quality_rules.measure(docs, lang_col="lang", beginnings=learned)
    found = {r.doc_id: r for r in quality_rules.judge(measures, labels.selectExpr("doc_id", "not toxic")).collect()}
    assert all((found[i].n_rude, found[i].quality < 0.5) == ((4, True) if i % 5 == 0 else (0, False)) for i in range(300))
    assert quality_rules.learn_beginnings(docs, labels.limit(0)) == {}


def test_importance_holds_out(spark):
    rng = random.Random(3)
    prose = lambda: " ".join(rng.choice("a b c d e f g h i j k l m n".split()) for _ in range(40))
    rows = [(i, prose() + (" junkword trashword badword" if i % 4 == 0 else "")) for i in range(800)] + [(None, None)]
    good = spark.createDataFrame([(i,) for i in range(800) if i % 4 and i % 2], "doc_id long")
    found = importance.resample(_docs(spark, rows), good)
    assert found.columns == ["doc_id", "text", "key", "kept", "log_weight", "kept_"]
    kept = {r.doc_id for r in found.where("kept_").collect()}
    assert sum(i in kept for i in range(0, 800, 4)) <= 20 and sum(i in kept for i in range(2, 800, 4)) >= 190
    assert importance.resample(_docs(spark, []), good).count() == 0


def test_importance_sees_varied_endings(spark):
    rng = random.Random(4)
    ending = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(6))
    prose = lambda: " ".join(rng.choice("a b c d e f g h i j k l m n".split()) for _ in range(40))
    # made-up insults, no two alike
    rows = [(i, " ".join([prose(), *(f"zackig{ending()}" for _ in range(4 if i % 4 == 0 else i % 2))])) for i in range(800)]
    good = spark.createDataFrame([(i,) for i in range(800) if i % 4 and i % 3], "doc_id long")
    kept = {r.doc_id for r in importance.resample(_docs(spark, rows), good).where("kept_").collect()}
    assert sum(i in kept for i in range(0, 800, 4)) <= 20 and sum(i in kept for i in range(800) if i % 4) >= 570


def test_archives_round_trip(spark):
    long = "<p>é" + "x" * 200
    rows = [(1, "http://b.a.org/x?y", long), (2, "http://a.org/", long), (3, None, "short"), (4, "http://a.org/", "short"), (5, "u\r\nv", None), (None, "n", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = new_work_dir(spark, "archive-test")
    captures = warc.land(warc.write_archives(pages, folder, datetime(2020, 1, 31, 12, tzinfo=UTC)), "captures")
    index = warc.land(warc.write_index(captures, folder), "index")
    found = warc.read_records(captures.select("key", "page_id"), index, folder).collect()
    assert {(r.page_id, r.record_type, r.refers_to) for r in found} == {
        (1, "response", None), (2, "revisit", 1), (3, "response", None), (4, "response", None), (5, "response", None), (None, "revisit", 1)
    }
    assert {r.page_id: r.payload.decode() for r in found if r.payload is not None} == {1: long, 3: "short", 4: "short", 5: ""}
    assert warc.read_records(captures.select("key", "page_id").limit(0), index, folder).count() == 0
    place = captures.where("page_id = 1").first()
    with open(f"{folder}/{place.file}", "rb") as archive:
        archive.seek(place.offset)
        assert b"\r\nWARC-Date: 2020-01-31T12:00:00Z\r\n" in gzip.decompress(archive.read(place.length))


def test_folders_without_a_scheme_lie_where_spark_looks(spark):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    assert warc.resolve(spark, "/some where/x") == "file:///some%20where/x"
    conf.set("fs.defaultFS", "viewfs://shared/")
    conf.set("fs.viewfs.mounttable.shared.link./some", "file:///tmp")
    try:
        assert warc.resolve(spark, "/some/x") == "viewfs://shared/some/x"
    finally:
        conf.set("fs.defaultFS", before)


def test_main_text(spark):
    article = "<article><h1>Head {0}</h1><p>One &amp; two<p>three<div class='comments'>no</div></article>"
    page = "<body><nav>menu</nav><div class=box>Shared slogan</div><div class=lead>Own lead {0}</div>" + article + "<footer>end"
    rows = [(i, "http://h.org/", page.format(i)) for i in range(8)] + [(90, None, None), (91, "x", ""), (92, "http://o.org", "<p>bare")]
    found = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Own lead 3\nHead 3\nOne & two\nthree"
    assert (found[90], found[91], found[92]) == ("", "", "bare")


def test_copies_of_a_page_are_no_template(spark):
    page = "<body><div class=story>Story {}</div>"
    rows = [(i, f"http://one.org/{i}", page.format(0)) for i in range(5)]
    rows += [(10 + i, f"http://two.org/{i}", page.format(max(i, 7))) for i in range(10)]  # eight copies
    found = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: "Story 0" for i in range(5)} | {10 + i: f"Story {max(i, 7)}" for i in range(10)}


def test_articles_in_wrappers_are_content():
    text = lambda html: [t for _, role, t in main_text.PageText.read(html) if role >= 0]
    assert text("<div class=has-sidebar><p>Lead</p><article>Story<div class=share>no</div></article><nav>no</nav></div><form>no</form>") == ["Lead", "Story"]
    assert text("<form id=search-page><main>Story</main><div class=ad>no</div></form>") == ["Story"]
    assert text("<div class=comments><article>no</article></div><aside><article>no</article></aside><nav><main>no</main></nav>") == []


def test_headers_of_articles_are_content():
    text = lambda html: [t for _, role, t in main_text.PageText.read(html) if role >= 0]
    story = "<header class={0}><h1>Head</h1></header><div class={0}>By</div><p>Story</p>"
    assert text(f"<header>no</header><div class=site-header>no</div><article>{story.format('entry-header')}</article>") == ["Head", "By", "Story"]
    assert text(f"<article>{story.format('header')}<div class=share>no</div></article>") == ["Head", "By", "Story"]
    assert text(f"<div class=site-header>no</div><div>{story.format('post-header')}</div>") == ["Head", "By", "Story"]


def test_main_text_without_article_tags(spark):
    rng = random.Random(6)
    # neutral names: only the entropies tell the slogan and the links from the story
    page = "<div class=a>Slogan</div><ul class=b><li>One<li>Two</ul><div class=c>{}</div>"
    stories = [[f"Line {i} {n}" for n in range(rng.randrange(1, 9))] for i in range(12)]
    rows = [(i, "http://h.org/", page.format("".join(f"<p>{line}" for line in story))) for i, story in enumerate(stories)]
    found = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: "\n".join(story) for i, story in enumerate(stories)}
    pages = spark.createDataFrame([], "page_id long, url string, html string, host string, nodes string, text string")
    assert main_text.extract_main_text(pages).isEmpty()


def test_deeply_nested_pages_take_linear_room():
    n = 80_000
    assert [t for _, _, t in main_text.PageText.read("<div>" * n + "deep" + "</p></div>" * n + "end")] == ["deep", "end"]


def test_url_rules(spark):
    rows = [(f"http://{'win' if i % 3 == 0 else 'fine'}.org/{'casino' if i % 3 == 0 else 'news'}/{i}", i % 3 == 0) for i in range(300)]
    labelled = spark.createDataFrame([*rows, (None, True)], "url string, bad boolean")
    urls = spark.createDataFrame([("http://win.org/casino/x",), ("http://fine.org/news/x",), ("HTTP://A.Example.com/en/q?x#y",), (None,), ("no scheme",)], "url string")
    found = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(urls, labelled).collect()}
    assert found["http://win.org/casino/x"][2:] == (None, "block")
    assert found["http://fine.org/news/x"][2:] == (None, "allow")
    assert found["HTTP://A.Example.com/en/q?x#y"] == ("a.example.com", "/en/q", "example.com/en/", "block")
    assert found[None] == found["no scheme"] == ("", "", None, "allow")
    assert url_filter.mine_rules(labelled.limit(0)).count() == 0


def test_url_tokens_in_common_are_mined_as_one(spark):
    words = "/".join(f"word{n}" for n in range(30))
    copies = spark.createDataFrame([(f"http://win.org/{words}", True)] * 40, "url string, bad boolean")
    assert url_filter.mine_rules(copies).isEmpty()
    rows = [(f"http://win.org/{words}/{i}", True) for i in range(25)] + [(f"http://fine.org/word3/{i}", False) for i in range(90)]
    rules = {tuple(r.rule): r.pages for r in url_filter.mine_rules(spark.createDataFrame(rows, "url string, bad boolean")).collect()}
    assert rules == {(f"path:word{n}",): 25 for n in range(30) if n != 3} | {("host:win",): 25, ("site:win.org",): 25}


def test_url_rules_of_several_tokens(spark):
    parts = [("a", "x", True), ("a", "y", False), ("b", "x", False), ("b", "y", False)]
    rows = [(f"http://{host}.org/{word}/{i}", bad) for host, word, bad in parts for i in range(60)]
    rows += [(f"http://{host}.org/{word}/more{i}", True) for host, word in (("a", "z"), ("c", "x")) for i in range(3)]
    found = {tuple(r.rule) for r in url_filter.mine_rules(spark.createDataFrame(rows, "url string, bad boolean")).collect()}
    assert found == {("host:a", "path:x")}
    unlike = spark.createDataFrame([(f"a{i}://b{i}.c{i}/{i}", True) for i in range(30)], "url string, bad boolean")
    assert url_filter.mine_rules(unlike).isEmpty()


def test_url_rules_ignore_unrelated_urls(spark):
    rows = [(f"http://win.org/{i}", True) for i in range(25)] + [(f"http://site{i % 50}.net/{i}", False) for i in range(30_000)]
    urls = spark.createDataFrame([("http://win.org/x",), ("http://site1.net/x",)], "url string")
    found = {r.url: r.verdict for r in url_filter.judge_urls(urls, spark.createDataFrame(rows, "url string, bad boolean"), rules=[]).collect()}
    assert found == {"http://win.org/x": "block", "http://site1.net/x": "allow"}

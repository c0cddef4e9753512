"""Ranked search, main text of pages and the conversation trie, on small made-up rows."""

import hashlib
import math
import os
import random
import re
import subprocess
import sys
import tempfile
import textwrap
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberline.llm.main_text import extract_main_text, fit_extractor, kept_elements, kept_text, marked_main
from emberline.llm.page_examples import Writer, example_pages
from emberline.llm.page_tree import parse_page
from emberline.llm.prefix_trie import prefix_trie
from emberline.llm.ranked_search import BallTree, Points, Results, rank_documents

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
HEAD = "crc32(cast(cast(conv_id as string) as binary)) % 6"
TURNS = "conv_id long, turn long, role string, text string"


def count_terms(text):
    return Counter(TERMS.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")))


def brute_ranks(docs, items, k):
    counts = {i: count_terms(text) for i, text in docs}
    with_terms = sum(bool(c) for c in counts.values())
    total = sum(sum(c.values()) for c in counts.values())
    held = Counter(t for c in counts.values() for t in c)
    found = set()
    for item, text in items:
        scores = Counter()
        for doc, count in counts.items():
            length = 25 + 75 * sum(count.values()) * with_terms // total
            for term, n in count_terms(text).items():
                weight = math.floor(1000 * math.log((2 * with_terms + 2) / (2 * held[term] + 1)))
                if term in count:
                    scores[doc] += n * weight * (10**9 * count[term] // (1000 * count[term] + 8 * length))
        best = sorted((-score, doc) for doc, score in scores.items() if score > 0)[:k]
        found |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(best, start=1)}
    return found


def test_ranked_documents_equal_brute_force(spark):
    draw = random.Random(4)
    words = ["über", "ÜBER", "x1", "it's", "naïve", *(f"w{i}" for i in range(60))]
    docs = [(i, " ".join(draw.choices(words, k=draw.choice([1, 5, 40, 300])))) for i in range(400)]
    docs += [(i, docs[7][1]) for i in range(400, 430)]  # copies tie
    docs += [(430, None), (431, ""), (432, " .;\n")]
    items = [(i, " ".join(draw.choices(words, k=9)) + " W3 w3") for i in range(12)] + [(12, None), (13, "unheard")]
    found = rank_documents(spark.createDataFrame(docs, "doc_id long, text string").withColumn("n", F.lit(1)),
                           spark.createDataFrame(items, "item_id long, text string"), k=5)
    assert {tuple(r) for r in found.collect()} == brute_ranks(docs, items, 5)


def test_no_documents_or_items_no_ranks(spark):
    docs, items = (spark.createDataFrame([], f"{c} long, text string") for c in ("doc_id", "item_id"))
    one = spark.createDataFrame([(1, "word")], "doc_id long, text string")
    assert rank_documents(docs, one.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert rank_documents(one, items).count() == 0


def test_search_leaves_most_balls_closed_where_documents_lie_apart():
    draw = np.random.default_rng(2)
    slots = np.concatenate([10 * (i % 8) + draw.choice(10, 4, replace=False) for i in range(5000)])
    points = Points(np.arange(5000), np.arange(0, 20_000, 4), slots, draw.integers(1, 1000, 20_000))
    tree = BallTree(points, np.ones(500))
    query = np.zeros((1, 500), np.int64)
    query[0, 30:40] = 7
    result = Results(10)
    opened = result.search(tree, tree.bounds(query)[0], query[0])
    scores = points.products(query[0])
    assert sorted(result.found, reverse=True) == sorted(zip(scores, -points.ids, strict=True), reverse=True)[:10]
    assert opened < len(tree.leaves) / 2


@pytest.fixture(scope="module")
def extractor(spark):
    return fit_extractor(spark, example_pages(600))


def test_main_text_without_what_surrounds_it(spark, extractor):
    page = """<!DOCTYPE html><html><head><title>t</title><script>var a = "</p>";</script></head><body>
      <div class="cookie-notice">We use cookies.</div><nav><ul><li><a href="/">Home</a></li></ul></nav>
      <article><h1>A &amp; B</h1><p><b>First
         part<br>second&nbsp;part<p>Fish &lt; chips</p><div class="ad">Buy now</div><p>Last.</p>
      <section id="comments"><div class="comment"><p>I read this and liked it a lot, thank you.</p></div></section>
      </article><form><label>Search</label><input></form><footer>&copy; someone</footer>"""
    rows = [(1, page), (2, None), (3, ""), (4, "only text &eacute;"), (4, "only text &eacute;"), (5, "<p>cut <")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, html string").withColumn("text", F.lit(0)),
                              extractor).collect()
    main = "A & B\n\nFirst part second part\n\nFish < chips\n\nLast."
    assert sorted((r.page_id, r.text) for r in found) == [
        (1, main), (2, ""), (3, ""), (4, "only text é"), (4, "only text é"), (5, "cut <")]
    assert all(r.n_chars == len(r.text) for r in found)


def test_held_out_example_pages(extractor):
    writer = Writer(seed=50)
    pages = [parse_page(writer.page()) for _ in range(200)]
    right = sum(text == kept_text(page, marked_main(page))
                for page, text in zip(pages, extractor.texts(pages), strict=True))
    assert right >= 180


def test_kept_elements_are_the_best_choice_that_holds_together():
    draw = random.Random(6)
    page = parse_page("<div><p>a</p><ul><li>b<li>c</ul></div><div><p>d</p></div><p>e")
    parents = [e.parent for e in page.elements]
    for _ in range(20):
        scores = [draw.uniform(-1, 1) for _ in parents]
        sums = []
        for chosen in range(1 << len(parents)):
            kept = [chosen >> i & 1 for i in range(len(parents))]
            if kept[0] and all(kept[p] or not k for k, p in zip(kept[1:], parents[1:], strict=True)):
                sums.append(sum(s for s, k in zip(scores, kept, strict=True) if k))
        best = sum(s for s, k in zip(scores, kept_elements(page, scores), strict=True) if k)
        assert best == pytest.approx(max(sums))


def test_very_deep_pages_end(extractor):
    page = "<div>" * 20_000 + "<b>" * 20_000 + "deep" + "</i></div>" * 20_000
    assert extractor.texts([parse_page(page)])[0] in ("deep", "")


def brute_trie(rows):
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    rebuilt = {}
    for conv in own:
        head = zlib.crc32(str(conv).encode()) % 6
        turns = {c: [t[2:] for t in sorted(own.get(c, []))] for c in (conv, conv - conv % 100)}
        rebuilt[conv] = tuple(turns[conv - conv % 100][:head] + turns[conv][head:])
    members = defaultdict(list)
    for conv in sorted(rebuilt):
        for depth in range(len(rebuilt[conv]) + 1):
            members[rebuilt[conv][:depth]].append(conv)
    found = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = ",".join(str(c) for c in convs if rebuilt[c] == node)
        found.add((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs),
                   sum(len(n) == len(node) + 1 for n in below),
                   sum(not any(m[:-1] == n and m for m in members) for n in below),
                   sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return found


def test_conversation_trie_equals_brute_force(spark):
    # Made-up turns; short texts make many conversations share their openings.
    draw = random.Random(8)
    rows = [(c, t, draw.choice(["user", "assistant"]), draw.choice(["a", "bb", "ccc"]))
            for c in [*range(100, 130), *range(205, 220)] for t in range(draw.randint(1, 9))]
    rows += [(300, t, "user", "long") for t in range(40)] + [(301, t, "user", "long") for t in range(40)]
    rows += [(302, None, None, None), (302, None, "user", "x"), (302, 1, "user", "y"), (302, 1, "user", "y")]
    table = spark.createDataFrame([*rows, (None, 1, "user", "lost")], TURNS).withColumn("size", F.lit("clash"))
    found = {tuple(r) for r in prefix_trie(table, F.expr("conv_id - conv_id % 100"), F.expr(HEAD), 5).collect()}
    assert found == brute_trie(rows)


def test_no_conversations_no_trie(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS), F.col("conv_id"), F.lit(0), 0).count() == 0


def test_executors_need_no_installed_library(data_root):
    """Run queries that broadcast models where Python workers cannot import the library."""
    code = textwrap.dedent("""
        import sys
        root, data = sys.argv[1:]
        sys.path.insert(0, root)
        from emberline.session import build_session
        from emberline.llm import language, nearest, quality, ranked_search, similar_texts
        spark = build_session("local[4]", extra={"spark.sql.shuffle.partitions": "4"})
        for query in (nearest.nearest_embeddings, quality.document_quality, language.document_languages,
                      similar_texts.document_groups, ranked_search.ranked_documents):
            assert query(spark, data).count() > 0
    """)
    root = str(Path(__file__).resolve().parents[2])
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    clean = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    subprocess.run([sys.executable, "-c", code, root, f"{data_root}/sf0.001"], cwd=folder, env=clean, check=True,
                   timeout=600)

"""Text operators on small made-up rows, against brute force or known labels."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberline.llm.language import UNKNOWN, fit_languages, identify_language, log_frequencies
from emberline.llm.nearest import top_products, whole_vectors
from emberline.llm.quality import fit_quality, score_quality
from emberline.llm.quality_rules import COUNTS, fit_rules, judge_texts
from emberline.llm.samples import sample_each
from emberline.llm.similar_texts import GramSets, may_be_similar, similar_groups
from emberline.llm.toxicity import fit_toxicity, score_toxicity

WORDS = [a + b + c for a in ("ka", "lo", "mi", "ter", "van") for b in ("ra", "shi", "un", "bel") for c in ("d", "sto", "e")]


def prose(draw, n):
    return " ".join(draw.choice(WORDS) for _ in range(n)).capitalize() + "."


def test_similar_groups_equal_brute_force(spark):
    draw, texts = random.Random(3), [None, "", "one", "ONE", "two words", "two words", " \n"]
    passage = prose(draw, 60)
    for _ in range(12):
        base = prose(draw, 80).split()
        for edits in range(4):
            copy = list(base)
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
        texts.append(passage + " " + prose(draw, 25))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, set_id int")
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for _ in texts:  # enough passes for every chain of links
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs).collect()}
    assert found == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_top_products_equal_brute_force(spark):
    draw = np.random.default_rng(5)
    rows = [(i, [float(x) for x in draw.normal(size=6)]) for i in range(90)]
    rows += [(i, rows[3][1]) for i in range(90, 130)]  # many ties
    odd = [(200, None), (201, [1.0, None]), (202, [float("nan")] * 6), (203, [float("inf")] * 6), rows[0]]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    found = top_products(whole_vectors(table), F.col("vec_id") % 10 == 0, k=7).collect()
    whole = {i: np.floor(64 * np.array(v)).astype(int) for i, v in rows}
    expected = {(q, rank, i, -score) for q in whole if q % 10 == 0 for rank, (score, i) in enumerate(
        sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:7], start=1)}
    assert {tuple(r) for r in found} == expected


def test_no_vectors_no_results(spark):
    assert top_products(whole_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")),
                        F.lit(True)).count() == 0


def test_text_statistics_equal_brute_force(spark):
    texts = [None, "", "a b c a b c", "a a a a a", "x\ny\nx\n \n \nx", "# $5 | <b>&nbsp;", "one two three four one two three"]
    rows = judge_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), [])
    for row in rows.collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:], strict=False))
        times = Counter(windows)
        lines = [line for line in text.split("\n") if line.strip()]
        inside = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        assert [row[c] for c in COUNTS] == [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                            len(lines) - len(set(lines)), len(inside)]
        assert row.base_failed and not row.kept


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up prose; some texts hold made-up insults, some are symbol junk."""
    draw, docs, labels = random.Random(11), [], []
    for i in range(400):
        text, bad, toxic = prose(draw, draw.randrange(60, 120)), i % 5 == 0, i % 5 == 1
        if bad:
            text = " ".join(w + "##" for w in text.split())
        if toxic:
            text += f" You {draw.choice(['grobzak', 'snivelwort'])}!"
        docs.append((i, text))
        labels.append((i, int(not bad), int(toxic)))
    return (spark.createDataFrame([*docs, (900, None), (901, "")], "doc_id long, text string"),
            spark.createDataFrame([*labels, (900, None, None)], "doc_id long, quality int, toxic int"))


def test_insults_are_found_despite_inserted_signs(spark, labelled):
    docs, labels = labelled
    model = fit_toxicity(docs, labels.filter("doc_id % 4 != 0"))
    wrong = score_toxicity(docs, model).join(labels.dropna(), "doc_id").filter("predicted != toxic")
    assert wrong.count() == 0
    assert model.margins(["you g-r-o-b-z-a-k"])[0] > model.limit > model.margins(["karad losto", None])[0]


def test_junk_scores_low_quality(labelled):
    docs, labels = labelled
    model = fit_quality(docs, labels.filter("doc_id % 4 != 0"))
    scored = score_quality(docs, model)
    assert scored.join(labels.dropna(), "doc_id").filter("predicted != quality").count() == 0
    assert scored.filter("score between 0 and 1").count() == docs.count()


def test_learned_rules_reject_junk_only(labelled):
    docs, labels = labelled
    judged = judge_texts(docs, fit_rules(docs, labels.filter("doc_id % 4 != 0")))
    assert judged.join(labels.dropna(), "doc_id").filter("int(kept) != quality").count() == 0


def test_models_without_labels_are_neutral(spark, labelled):
    docs, labels = labelled
    none = labels.filter("false")
    assert fit_rules(docs, none) == []
    assert score_toxicity(docs, fit_toxicity(docs, none)).filter("predicted = 1").count() == 0
    assert score_quality(docs, fit_quality(docs, none)).filter("predicted = 0").count() == 0


def test_unseen_words_fall_back_to_letter_groups(spark):
    rows = [(i, "the thing that they think with", "en") for i in range(5)]
    rows += [(i, "der schnee und die schule schon", "de") for i in range(5, 10)]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "thinking then"), (2, "schnell schule"), (3, None), (4, "12 !"), (5, "")],
                                  "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in identify_language(asked, model).collect()}
    assert found == {1: "en", 2: "de", 3: UNKNOWN, 4: UNKNOWN, 5: UNKNOWN}


def test_rare_languages_are_learned_beside_a_common_one(spark):
    # Made-up texts: one language has 2,000 of them, the other two.
    draw = random.Random(5)
    common = [prose(draw, 30) for _ in range(2000)]
    rows = [(i, text, "aa") for i, text in enumerate(common)]
    rows += [(5000 + i, "der schnee und die schule schon", "bb") for i in range(2)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(labelled, most_docs=50)
    assert model.languages == ["aa", "bb"]
    assert model.predict("die schule und der schnee")[0] == "bb"
    assert all(model.predict(text)[0] == "aa" for text in common)


def test_samples_hold_up_to_the_bound_of_each_class(spark):
    rows = spark.range(5000).selectExpr("if(id < 4990, 'many', 'few') as kind", "if(id % 2 = 0, id, null) as id")
    found = {r.kind: r["count"] for r in sample_each(rows, "kind", 40).groupBy("kind").count().collect()}
    assert found == {"many": 40, "few": 10}


def test_unseen_words_count_the_same_in_all_languages():
    # One language is known by few words; a rare word of the other must not pass for its own.
    found = log_frequencies({"aa": Counter(often=100_000, rare=2), "bb": Counter(schnee=2)}, ["aa", "bb"])
    assert found["rare"][0] > found["rare"][1]


def test_sketches_never_rule_out_similar_texts(spark):
    # Made-up texts that differ from the first in ever more words.
    words = [f"w{i}" for i in range(600)]
    texts = [" ".join([f"x{i}" if i % 600 < cut else w for i, w in enumerate(words)]) for cut in range(0, 400, 7)]
    sets = GramSets([*texts, "", None, "one two"], 5)
    grams = [set(sets.grams[a:b].tolist()) for a, b in zip(sets.borders, sets.borders[1:])]
    rows = [(i, len(g), s) for i, (g, s) in enumerate(zip(grams, sets.sketches().to_pylist()))]
    found = spark.createDataFrame(rows, "b int, m int, sketch_b array<long>").crossJoin(
        spark.createDataFrame(rows[:1], "a int, n int, sketch_a array<long>"))
    kept = {r.b for r in found.filter(may_be_similar(80)).collect()}
    similar = {i for i, g in enumerate(grams) if 100 * len(g & grams[0]) >= 80 * len(g | grams[0])}
    assert similar <= kept and len(similar) > 5
    assert len(kept) < len(texts) / 2

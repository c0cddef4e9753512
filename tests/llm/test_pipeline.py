"""The stages from documents to packed sequences keep every clean document."""

import random

from corpus_pipeline import keep_known_languages, keep_one_of_each_group

SCHEMA = "doc_id long, text string, lang string"


def test_documents_without_any_language_label_are_kept(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 !", None), (3, None, None)], SCHEMA)
    assert [r.doc_id for r in keep_known_languages(spark, docs, "").collect()] == [1]


def test_missing_and_shared_ids_lose_no_text(spark):
    # Made-up texts: distinct ones under missing or shared ids, and a copy of the first under a later id.
    draw = random.Random(8)
    texts = [" ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(5)]
    rows = [*zip([1, 7, 7, None, None], texts, ["en"] * 5, strict=True), (9, texts[0], "en"), (None, texts[0], "en")]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert keep_known_languages(spark, docs, "").count() == len(rows)
    kept = keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(r.text for r in kept) == sorted(texts)
    assert [r.doc_id for r in kept if r.text == texts[0]] == [1]

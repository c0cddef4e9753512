"""From raw documents to packed training sequences, one stored stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.language import fit_languages, language_score
from emberline.llm.packing import pack_documents
from emberline.llm.quality_rules import fit_rules, judge_texts
from emberline.llm.similar_texts import similar_groups
from emberline.llm.tokens import vocabulary_file
from emberline.session import scratch_path
from emberline.sources.tables import read_table

# A language that is this unlikely was not recognised.
LEAST_LANGUAGE_SCORE = 0.5


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the base rule or a learned quality rule rejects."""
    rules = fit_rules(docs, read_table(spark, sf_dir, "labels"))
    return judge_texts(docs, rules).filter("kept").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; without labelled ones, only those without letters."""
    model = fit_languages(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(language_score(spark, model) >= LEAST_LANGUAGE_SCORE)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of the smallest id in each group of near copies.

    Ids may be missing or shared by different texts, so documents are told
    apart by id and text; those without an id come last.
    """
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text_hash"))
    keyed = docs.withColumn("__key", key)
    groups = similar_groups(keyed, id_col="__key")
    first = groups.filter(F.col("component_id") == F.col("__key")).select("__key")
    return keyed.join(first.distinct(), "__key", "left_semi").dropDuplicates(["__key"]).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the kept documents into training sequences."""
    return pack_documents(docs, vocabulary_file())


STAGES = [
    ("quality rules", keep_good_texts),
    ("language", keep_known_languages),
    ("near copies", keep_one_of_each_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each one's result is stored and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

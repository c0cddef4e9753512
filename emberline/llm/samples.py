"""Bounded, repeatable samples of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """A document's fold: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % folds


def sample_rows(rows: DataFrame, id_col: str, most: int) -> DataFrame:
    """At most ``most`` rows in an order that only depends on their ids."""
    return rows.orderBy(F.xxhash64(F.col(id_col)), F.col(id_col)).limit(most)


def sample_each(rows: DataFrame, class_col: str, most: int) -> DataFrame:
    """At most ``most`` rows of each class, in an order that only depends on the rows.

    Counting a class's rows by ranges of their hash shows in which range its
    sample ends, so only the rows up to there are sorted, however large the
    class is.
    """
    columns = rows.columns
    hashed = rows.withColumn("__order", F.xxhash64(*columns)).withColumn("__range", F.shiftright("__order", 48))
    earlier = F.sum("n").over(Window.partitionBy(class_col).orderBy("__range")) - F.col("n")
    ends = (hashed.groupBy(class_col, "__range").agg(F.count("*").alias("n")).withColumn("earlier", earlier)
            .filter(F.col("earlier") < most).groupBy(class_col).agg(F.max("__range").alias("__end")))
    place = F.row_number().over(Window.partitionBy(class_col).orderBy("__order"))
    return (hashed.join(F.broadcast(ends), class_col).filter("__range <= __end").withColumn("__place", place)
            .filter(F.col("__place") <= most).select(columns))


def without_copies(texts: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Keep one text (of the smallest id) for each smallest hash of three neighbouring words.

    Near copies mostly share it, so that one much-copied text doesn't pass for
    evidence from many.
    """
    split = texts.withColumn("__words", F.split(F.lower(text_col), r"\s+"))
    smallest = F.array_min(F.transform("__words", lambda word, i: F.xxhash64(
        word, F.get("__words", i + 1), F.get("__words", i + 2))))
    return (split.groupBy(smallest.alias("smallest"))
            .agg(F.min(F.struct(id_col, *[c for c in texts.columns if c != id_col])).alias("row"))
            .select("row.*"))


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, most: int, id_col: str,
                   text_col: str) -> DataFrame:
    """At most ``most`` labelled texts of each class: id, text, label (0 or 1).

    A document labelled twice counts as its highest label. The sample of ids
    is bounded, so it is broadcast to the texts.
    """
    known = labels.filter(F.col(label_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).alias("label"))
    chosen = sample_rows(known.filter("label = 1"), id_col, most).union(
        sample_rows(known.filter("label = 0"), id_col, most))
    return (docs.filter(F.col(text_col).isNotNull()).select(id_col, F.col(text_col).alias("text"))
            .join(F.broadcast(chosen), id_col))

"""The main text of web pages, by boosted trees over the elements of a page.

A page is parsed into its elements. Boosted trees judge each element by its
statistics, its tag, the words of its class, id and role and those of the
elements around it. Then the page is decoded as a whole: an element can only
be kept together with all that encloses it, and of all choices of that kind
the one that agrees best with the trees is taken, so that a menu inside an
article goes and no paragraph of a dropped sidebar stays.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from emberline.llm.page_examples import example_pages
from emberline.llm.page_tree import PageParser, page_features, parse_page
from emberline.llm.scans import scan_texts
from emberline.llm.shared import Shared
from emberline.session import scratch_path
from emberline.sources.tables import read_table

# Words of attributes that fewer examples have are ignored.
LEAST_ELEMENTS = 5
# Pages whose elements are judged together.
PAGES_AT_ONCE = 64


class Trees(NamedTuple):
    """Boosted trees as one table of nodes; a leaf's feature is -1."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    low: np.ndarray
    high: np.ndarray
    value: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        total, rows = np.zeros(len(features)), np.arange(len(features))
        for root in self.roots:
            at = np.full(len(features), root)
            while (inner := self.feature[at] >= 0).any():
                below = features[rows, np.maximum(0, self.feature[at])] <= self.threshold[at]
                at = np.where(inner, np.where(below, self.low[at], self.high[at]), at)
            total += self.value[at]
        return total


class ExtractorModel(NamedTuple):
    """How tags and words of attributes lean, and the trees."""

    leanings: dict[str, float]
    trees: Trees

    def texts(self, pages: list[PageParser]) -> list[str]:
        scores = self.trees.log_odds(page_features(pages, self.leanings))
        ends = np.cumsum([len(p.elements) for p in pages])
        return [kept_text(page, kept_elements(page, scores[end - len(page.elements):end].tolist()))
                for page, end in zip(pages, ends, strict=True)]


def kept_elements(page: PageParser, scores: list[float]) -> list[bool]:
    """The choice of elements of the highest total score, in which all that encloses a kept one is kept."""
    gain = list(scores)  # of keeping an element and the best choice below it, over dropping it whole
    for at in range(len(gain) - 1, 0, -1):
        if gain[at] > 0:
            gain[page.elements[at].parent] += gain[at]
    kept = [True] * len(gain)
    for at in range(1, len(gain)):
        kept[at] = gain[at] > 0 and kept[page.elements[at].parent]
    return kept


def kept_text(page: PageParser, kept: list[bool]) -> str:
    """The kept elements' text: white space within a line becomes one space, lines are set apart by an empty one."""
    lines: dict[int, list[str]] = {}
    for piece in page.pieces:
        if kept[piece.element]:
            lines.setdefault(piece.line, []).append(piece.text)
    texts = (" ".join("".join(parts).split()) for parts in lines.values())
    return "\n\n".join(text for text in texts if text)


def marked_main(page: PageParser) -> list[bool]:
    """Which elements are marked as main text or enclose some that are."""
    main = [bool(e.main) for e in page.elements]
    for at in range(len(main) - 1, 0, -1):
        main[page.elements[at].parent] |= main[at]
    return main


def name_leanings(pages: Iterable[PageParser]) -> dict[str, float]:
    """For each tag and each word of attributes, the log odds that an element that has it is main text."""
    count: Counter = Counter()
    for page in pages:
        for e, main in zip(page.elements, marked_main(page), strict=True):
            count.update((name, main) for name in {*e.tokens, f"<{e.tag}>"})
    return {name: float(np.log((count[name, True] + 1) / (count[name, False] + 1)))
            for name in sorted({name for name, _ in count})
            if count[name, True] + count[name, False] >= LEAST_ELEMENTS}


def fit_extractor(spark: SparkSession, pages: Iterable[str], rounds: int = 20, depth: int = 5) -> ExtractorModel:
    """Learn from pages whose markup tells what to keep.

    In them ``data-main="yes"`` marks elements of main text and
    ``data-main="no"`` others; both hold for all that lies within, up to the
    next mark. What encloses main text counts as main text.
    """
    pages = list(pages)
    leanings = name_leanings(map(parse_page, pages))

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for html in batch.html:
                page = parse_page(html)
                yield pd.DataFrame({"values": list(page_features([page], leanings).astype(float)),
                                    "label": np.array(marked_main(page), float)})

    path = scratch_path(spark, "page-elements")
    spark.createDataFrame([(p,) for p in pages], "html string").mapInPandas(
        examples, "values array<double>, label double").write.parquet(path)
    # A bounded set: one partition spares the many short jobs their overhead.
    rows = spark.read.parquet(path).coalesce(1).select(array_to_vector("values").alias("features"), "label")
    model = GBTClassifier(maxIter=rounds, maxDepth=depth, stepSize=0.3, seed=1).fit(rows)
    return ExtractorModel(leanings, stored_trees(spark, model))


def stored_trees(spark: SparkSession, model) -> Trees:
    """The nodes of a boosted model, from the tables that it is saved as."""
    path = scratch_path(spark, "page-trees")
    model.write().save(path)
    nodes = spark.read.parquet(f"{path}/data").selectExpr(
        "treeID as tree", "nodeData.*").selectExpr(
        "tree", "id", "prediction", "leftChild", "rightChild", "split.featureIndex as feature",
        "get(split.leftCategoriesOrThreshold, 0) as threshold").toPandas().sort_values(["tree", "id"])
    start = nodes.groupby("tree")["id"].transform("size").groupby(nodes["tree"]).first().cumsum().shift(fill_value=0)
    first = nodes["tree"].map(start).to_numpy()
    weight = nodes["tree"].map(dict(enumerate(model.treeWeights))).to_numpy()
    return Trees(start.to_numpy(), nodes["feature"].to_numpy(), nodes["threshold"].fillna(0).to_numpy(),
                 first + nodes["leftChild"].to_numpy(), first + nodes["rightChild"].to_numpy(),
                 2 * weight * nodes["prediction"].to_numpy())


def extract_main_text(pages: DataFrame, model: ExtractorModel, id_col: str = "page_id",
                      html_col: str = "html") -> DataFrame:
    """The id column, ``text`` and ``n_chars`` (its code points) of every page.

    Character references are decoded, each block of text becomes one line, and
    blocks are joined in page order by an empty line. Null and empty pages give
    an empty text, plain text is kept as it is, broken markup is read as
    browsers do. Repeated ids stay repeated, other columns are ignored.
    """
    shared = Shared(pages.sparkSession, model)

    def extract(blocks: Iterator[tuple[list, list[str | None]]]) -> Iterator[list]:
        for ids, htmls in blocks:
            texts = []
            for at in range(0, len(htmls), PAGES_AT_ONCE):
                texts += shared.value.texts([parse_page(html) for html in htmls[at:at + PAGES_AT_ONCE]])
            yield [ids, texts, np.array([len(text) for text in texts], np.int64)]

    return scan_texts(pages, id_col, html_col, "text string, n_chars long", extract)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored page, with its address."""
    pages = read_table(spark, data_dir, "pages").selectExpr("struct(page_id, url) as page", "html")
    found = extract_main_text(pages, fit_extractor(spark, example_pages()), id_col="page")
    return found.select("page.page_id", "page.url", "text", "n_chars")

"""Readable quality rules, learned from labelled texts and applied as Spark expressions.

A rule is a conjunction of thresholds on text statistics, such as "over 3% of
the characters are symbols and under 80 words". Rules are found by sequential
covering: grow the conjunction that best separates bad texts from good ones,
prune what doesn't help on texts set aside, remove the texts it covers, and
look for the next. The list becomes one ordered CASE WHEN, so texts are judged
inside Spark's generated code. Learning only moves counts to the driver.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.samples import labelled_texts, without_copies
from emberline.sources.tables import read_table

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# What rules may look at, computed from the counted columns.
MEASURES = {
    "words": "n_words",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
    "shout_share": "n_shouts / greatest(word_chars, 1)",
}


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add COUNTS and ``n_shouts`` (capitals and exclamation marks) for every whole text.

    Words are runs of characters other than space and tab to carriage return;
    null and empty texts have none. ``n_repeat_words`` counts the words within
    windows of three words that occur twice or more in the text. Windows are
    compared by a 64-bit hash. Columns of these names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    windows = F.transform("__words", lambda word, i: F.xxhash64(
        word, F.get("__words", i + 1), F.get("__words", i + 2)))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = (docs.drop(*COUNTS, "n_shouts")
               .withColumn("__words", F.filter(F.split(text, SPACES), lambda word: word != ""))
               .withColumn("__joined", F.array_join("__words", ""))
               .withColumn("__lines", lines)
               .withColumn("n_words", F.size("__words").cast("long"))
               .withColumn("word_chars", F.char_length("__joined").cast("long"))
               .withColumn("n_symbols", F.char_length(F.regexp_replace("__joined", SYMBOLS, "")).cast("long"))
               .withColumn("n_shouts", F.char_length(F.regexp_replace("__joined", "[^A-Z!]+", "")).cast("long"))
               .withColumn("n_dup_lines", (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"))
               .withColumn("__windows", F.when(F.size("__words") > 3, F.slice(windows, 1, F.size("__words") - 2)))
               .withColumn("n_repeat_words", repeated_words(F.col("__windows")).cast("long"))
               .drop("__words", "__joined", "__lines", "__windows"))
    # Filters on the counts stop at the explode. Moved below it, each would count the texts anew.
    counts = F.explode(F.array(F.struct(*COUNTS, "n_shouts"))).alias("__counts")
    kept = [c for c in docs.columns if c not in (*COUNTS, "n_shouts")]
    return counted.select(*kept, counts).select(*kept, "__counts.*")


def repeated_words(windows: Column) -> Column:
    """How many words lie in windows of three words that occur more than once."""
    placed = F.array_sort(F.transform(windows, lambda window, i: F.struct(window.alias("w"), i.alias("i"))))
    # Equal windows are neighbours once sorted.
    def twins(ordered: Column) -> Column:
        return F.filter(F.transform(ordered, lambda x, k: F.when(
            (F.get(ordered, k - 1)["w"] == x["w"]) | (F.get(ordered, k + 1)["w"] == x["w"]), x["i"])),
            lambda i: i.isNotNull())
    # Each window adds three words, less those it shares with the window before it.
    def covered(starts: Column) -> Column:
        return F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")), lambda so_far, i: F.struct(
            (so_far["n"] + F.least(F.lit(3), i - so_far["last"])).alias("n"), i.alias("last")))["n"]

    def once(value: Column, use) -> Column:
        """Compute ``value`` once although ``use`` names it often."""
        return F.get(F.transform(F.array(value), use), F.lit(0))

    repeats = once(placed, lambda ordered: covered(F.array_sort(twins(ordered))))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), repeats).otherwise(0)


class Condition(NamedTuple):
    """A threshold on one measure."""

    measure: str
    above: bool
    limit: float

    def expression(self) -> Column:
        value = F.expr(MEASURES[self.measure])
        return value > self.limit if self.above else value <= self.limit


Rule = tuple[Condition, ...]


def holds(rule: Rule) -> Column:
    found = F.lit(True)
    for condition in rule:
        found = found & condition.expression()
    return found


def describe(rules: list[Rule]) -> list[str]:
    """The rules in words, in the order in which they apply."""
    return [" and ".join(f"{c.measure} {'>' if c.above else '<='} {c.limit:.4g}" for c in rule) for rule in rules]


def counts_by_level(rows: DataFrame, levels: dict[str, list[float]]) -> dict[tuple[str, int], tuple[int, int]]:
    """Per measure and level, the numbers of bad and good texts."""
    each = F.explode(F.array(*[F.struct(
        F.lit(name).alias("measure"),
        sum(((F.expr(MEASURES[name]) > limit).cast("int") for limit in limits), F.lit(0)).alias("level"))
        for name, limits in levels.items()]))
    found = (rows.select("label", each.alias("at")).groupBy("at.measure", "at.level")
             .agg(F.sum(1 - F.col("label")), F.sum("label")).collect())
    return {(measure, level): (bad, good) for measure, level, bad, good in found}


def best_condition(rows: DataFrame, levels: dict[str, list[float]], prior: float) -> tuple[Condition, float, int] | None:
    """The condition whose bad texts, weighed against good ones, are purest; its purity and good texts."""
    counts, best = counts_by_level(rows, levels), None
    for measure, limits in levels.items():
        column = [counts.get((measure, level), (0, 0)) for level in range(len(limits) + 1)]
        for cut, limit in enumerate(limits, start=1):
            for above, part in ((True, column[cut:]), (False, column[:cut])):
                bad, good = sum(b for b, _ in part), sum(g for _, g in part)
                # Purity, drawn towards the prior where texts are few.
                purity = (bad + 4 * prior) / (bad + good + 4)
                if bad and (best is None or (purity, bad) > (best[1], best[3])):
                    best = Condition(measure, above, float(limit)), purity, good, bad
    return best[:3] if best else None


def learn_rules(labelled: DataFrame, most_rules: int = 8, most_conditions: int = 3,
                purity: float = 0.9, least_bad: int = 3) -> list[Rule]:
    """Rules that reject bad texts, from rows of COUNTS, ``n_shouts`` and ``label`` (1 good, 0 bad).

    A third of the rows prunes the rules that the others grow. Stops when no
    rule reaches ``purity`` on both parts or covers ``least_bad`` bad texts.
    """
    rows = labelled.withColumn("aside", F.xxhash64(*COUNTS) % 3 == 0).persist()
    # Possible limits: values that split the good texts, or the bad ones, into equal parts.
    points = [i / 20 for i in range(1, 20)]
    cuts = rows.groupBy("label").agg(*[F.percentile_approx(F.expr(f"double({value})"), points, 2000).alias(name)
                                       for name, value in MEASURES.items()]).collect()
    levels = {name: sorted({limit for cut in cuts for limit in cut[name] or []}) for name in MEASURES}
    rules: list[Rule] = []
    while len(rules) < most_rules and any(levels.values()):
        left = rows.filter(~holds_any(rules))
        grown, growing = (), left.filter(~F.col("aside"))
        total = growing.agg(F.avg(1 - F.col("label"))).first()[0]
        reached = total or 0.0
        while reached and len(grown) < most_conditions:
            found = best_condition(growing.filter(holds(grown)), levels, total)
            if not found or found[1] <= reached:
                break
            grown, reached = (*grown, found[0]), found[1]
            if not found[2]:
                break
        rule = prune(left, grown, purity, least_bad)
        if not rule:
            break
        rules.append(rule)
    rows.unpersist()
    return rules


def prune(rows: DataFrame, rule: Rule, purity: float, least_bad: int) -> Rule:
    """The shortest beginning of a rule that is as pure, on rows set aside, as any; none if all fail."""
    if not rule:
        return ()
    starts = [rule[:n] for n in range(1, len(rule) + 1)]
    bad, aside = 1 - F.col("label"), F.col("aside").cast("int")
    found = rows.agg(*[F.struct(*[F.coalesce(F.sum(F.when(holds(start), value)), F.lit(0)) for value in (
        bad * aside, aside, bad, F.lit(1))]) for start in starts]).first()
    scored = [((b + 1) / (n + 1), -len(start), start) for start, (b, n, all_bad, every) in zip(starts, found, strict=True)
              if all_bad >= least_bad and all_bad >= purity * every and b >= purity * n]
    return max(scored)[2] if scored else ()


def holds_any(rules: list[Rule]) -> Column:
    found = F.lit(False)
    for rule in rules:
        found = found | holds(rule)
    return found


def fit_rules(docs: DataFrame, labels: DataFrame, most_docs: int = 3000, label_col: str = "quality",
              id_col: str = "doc_id", text_col: str = "text") -> list[Rule]:
    """Learn from at most ``most_docs`` labelled texts of each class; no labels, no rules."""
    texts = without_copies(labelled_texts(docs, labels, label_col, most_docs, id_col, text_col), id_col, "text")
    return learn_rules(text_statistics(texts, "text").select("label", "n_shouts", *COUNTS))


def judge_texts(docs: DataFrame, rules: list[Rule], text_col: str = "text") -> DataFrame:
    """``docs`` with COUNTS, ``base_failed`` and ``kept``.

    A text fails the base rule with under 50 words, or if over half of them
    lie in repeated windows. It is kept if neither the base rule nor the first
    learned rule that applies rejects it.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    verdict = F.when(F.col("base_failed"), False)
    for rule in rules:
        verdict = verdict.when(holds(rule), False)
    return (text_statistics(docs, text_col).withColumn("base_failed", failed)
               .withColumn("kept", verdict.otherwise(True)).drop("n_shouts"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document under rules learned from the quality labels."""
    docs = read_table(spark, data_dir, "documents")
    rules = fit_rules(docs, read_table(spark, data_dir, "labels"))
    return judge_texts(docs, rules).select("doc_id", *COUNTS, "base_failed", "kept")

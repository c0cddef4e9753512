"""Preparing labelled connection records for the models.

Statistics are computed with one aggregation each and come back to the
driver only as model parameters (levels of the three nominal features, the
mean and deviation of each numeric feature), as MLlib's own encoders and
scalers do. Per-row work stays in JVM expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.operators.joins import broadcast_if_small
from emberline.schemas import (BINARY_FEATURES, FEATURE_NAMES,
                               NOMINAL_FEATURES, NUMERIC_FEATURES)
from emberline.session import cut_lineage

ROLES = {**{n: "nominal" for n in NOMINAL_FEATURES}, **{n: "binary" for n in BINARY_FEATURES},
         **{n: "numeric" for n in NUMERIC_FEATURES}}

# The bad code in the su_attempted flag and its repair.
SU_ATTEMPTED_REPAIR = {2: 0}

CATEGORIES = ("benign", "dos", "probe", "r2l", "u2r")


def _unpivot(row_struct_cols: list[Column]) -> Column:
    return F.explode(F.array(*row_struct_cols))


def check_feature_roles(connections: DataFrame) -> DataFrame:
    """Per feature: its role, NULL count, numeric range and out-of-range binary values."""
    aggs = []
    for name in FEATURE_NAMES:
        c = F.col(name)
        aggs.append(F.count_if(c.isNull()).alias(f"{name}__nulls"))
        if ROLES[name] != "nominal":
            aggs.append(F.min(c.cast("double")).alias(f"{name}__min"))
            aggs.append(F.max(c.cast("double")).alias(f"{name}__max"))
        if ROLES[name] == "binary":
            aggs.append(F.count_if(c.isNotNull() & ~c.isin(0, 1)).alias(f"{name}__oor"))
    stats = connections.agg(*aggs)
    rows = []
    for name in FEATURE_NAMES:
        role = ROLES[name]
        numeric = role != "nominal"
        rows.append(F.struct(
            F.lit(name).alias("feature"), F.lit(role).alias("role"),
            F.col(f"{name}__nulls").cast("long").alias("nulls"),
            (F.col(f"{name}__min") if numeric else F.lit(None).cast("double")).alias("min"),
            (F.col(f"{name}__max") if numeric else F.lit(None).cast("double")).alias("max"),
            (F.col(f"{name}__oor") if role == "binary" else F.lit(0)).cast("long")
            .alias("out_of_range")))
    return stats.select(_unpivot(rows).alias("r")).select("r.*")


def read_attack_taxonomy(lines: DataFrame) -> DataFrame:
    """Attack -> category from raw text lines, with normal -> benign added.

    Lines are trimmed and split at runs of white space; blank lines are
    skipped; a repeated attack gives one row.
    """
    trimmed = F.regexp_replace(F.col("line"), r"^\s+|\s+$", "")
    parts = F.split(trimmed, r"\s+")
    pairs = (lines.select(trimmed.alias("t"), parts.alias("p"))
             .where(F.col("t") != "")
             .select(F.col("p")[0].alias("attack"),
                     F.try_element_at(F.col("p"), F.lit(2)).alias("category"))
             .where(F.col("category").isNotNull()))
    normal = lines.sparkSession.createDataFrame([("normal", "benign")],
                                                "attack string, category string")
    listed = pairs.where(F.col("attack") != "normal").groupBy("attack").agg(
        F.min("category").alias("category"))
    return listed.unionByName(normal)


def label_attacks(connections: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Each connection's attack category; unlisted or NULL attacks are 'unknown'.

    The unused ``success_pred`` column is not carried. The taxonomy is a
    lookup of attack names and is broadcast once its size is checked: a
    shuffle on ``attack_type`` would put every 'normal' record, often half of
    all rows, into one partition.
    """
    lookup = broadcast_if_small(taxonomy.select(F.col("attack").alias("attack_type"),
                                                F.col("category").alias("attack_category")))
    labelled = connections.drop("success_pred").join(lookup, "attack_type", "left")
    return labelled.withColumn("attack_category",
                               F.coalesce(F.col("attack_category"), F.lit("unknown")))


def attack_distribution(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("split", "attack_type", "attack_category").agg(
        F.count(F.lit(1)).alias("rows"))


def value_distribution(connections: DataFrame,
                       features: Sequence[str] = tuple(NOMINAL_FEATURES + BINARY_FEATURES)
                       ) -> DataFrame:
    """Rows per split, feature and value (as text; NULL kept as its own value).

    One scan unpivots the features and one aggregation counts them, with
    partial counts per task before the shuffle, so a dominant value (most
    records are 'tcp') never gathers its rows in one place. Shows levels that
    occur only in test and stray codes in the binary flags.
    """
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value"))
                      for f in features])
    return (connections.select("split", F.explode(cells).alias("c"))
            .groupBy("split", "c.feature", "c.value").agg(F.count(F.lit(1)).alias("rows")))


def recode_su_attempted(df: DataFrame) -> DataFrame:
    """su_attempted 2 becomes 0; other values and NULL are unchanged."""
    c = F.col("su_attempted")
    fixed = c
    for bad, good in SU_ATTEMPTED_REPAIR.items():
        fixed = F.when(c == bad, F.lit(good)).otherwise(fixed)
    return df.withColumn("su_attempted", fixed.cast("int"))


def _long_values(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """(split, feature, value) for the non-NULL values of each feature."""
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
                      for f in features])
    return (df.select("split", F.explode(cells).alias("c"))
            .select("split", "c.feature", "c.value").where(F.col("value").isNotNull()))


QUARTILES = (0.25, 0.5, 0.75)


def exact_quantiles(values: DataFrame, stats: DataFrame, probs: Sequence[float],
                    accuracy: int) -> DataFrame:
    """Exact p-quantiles per (split, feature) by rank selection in narrow brackets.

    ``values`` holds (split, feature, value) without NULLs; ``stats`` holds per
    (split, feature) the count ``n``, ``vmin``, ``vmax`` and ``bracket``: the
    approximate quantiles (``percentile_approx`` at ``accuracy``) at each
    p - 3/accuracy, then at each p + 3/accuracy. The p-quantile interpolates
    the sorted values at ranks floor(p (n - 1)) and ceil(p (n - 1)), as
    Spark's ``percentile`` does.

    Values are counted per distinct value; one pass counts, per target, the
    rows below and inside its bracket and checks that the bracket holds both
    ranks (the sketch's rank error is at most n / accuracy, so it does
    whenever n >= accuracy; otherwise the target falls back to the full
    range of a small group). Only the values inside the brackets, about
    6 n / accuracy rows per target, are then ranked by a window, so no task
    holds a feature's whole set of values.
    """
    k = len(probs)
    pos = F.col("p") * (F.col("n") - 1)
    targets = (stats.select("split", "feature", "n", "vmin", "vmax", "bracket",
                            F.posexplode(F.array(*[F.lit(float(p)) for p in probs]))
                            .alias("j", "p"))
               .select("split", "feature", "j", "vmin", "vmax", pos.alias("pos"),
                       F.floor(pos).cast("long").alias("r0"),
                       F.ceil(pos).cast("long").alias("r1"),
                       F.element_at("bracket", F.col("j") + 1).alias("lo"),
                       F.element_at("bracket", F.col("j") + 1 + k).alias("hi")))
    counted = values.groupBy("split", "feature", "value").agg(F.count(F.lit(1)).alias("c"))
    # one row per (split, feature, quantile): bounded by the schema, not the data
    per_target = broadcast_if_small(targets)
    cover = (counted.join(per_target, ["split", "feature"])
             .groupBy("split", "feature", "j")
             .agg(F.sum(F.when(F.col("value") < F.col("lo"), F.col("c"))).alias("below"),
                  F.sum(F.when(F.col("value").between(F.col("lo"), F.col("hi")), F.col("c")))
                  .alias("inside")))
    below, inside = F.coalesce(F.col("below"), F.lit(0)), F.coalesce(F.col("inside"), F.lit(0))
    holds = (below <= F.col("r0")) & (below + inside >= F.col("r1") + 1)
    brackets = broadcast_if_small(targets.join(cover, ["split", "feature", "j"]).select(
        "split", "feature", "j", "pos", "r0", "r1",
        F.when(holds, F.col("lo")).otherwise(F.col("vmin")).alias("lo"),
        F.when(holds, F.col("hi")).otherwise(F.col("vmax")).alias("hi"),
        F.when(holds, below).otherwise(F.lit(0)).alias("below")))
    inner = (counted.join(brackets, ["split", "feature"])
             .where(F.col("value").between(F.col("lo"), F.col("hi"))))
    upto = Window.partitionBy("split", "feature", "j").orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = inner.withColumn("end", F.col("below") + F.sum("c").over(upto))
    start = F.col("end") - F.col("c")

    def at(rank: str) -> Column:
        return F.max(F.when((start <= F.col(rank)) & (F.col(rank) < F.col("end")), F.col("value")))

    picked = ranked.groupBy("split", "feature", "j", "pos", "r0", "r1").agg(
        at("r0").alias("x0"), at("r1").alias("x1"))
    q = F.when(F.col("r0") == F.col("r1"), F.col("x0")).otherwise(
        (F.col("r1") - F.col("pos")) * F.col("x0") + (F.col("pos") - F.col("r0")) * F.col("x1"))
    return picked.groupBy("split", "feature").agg(
        *[F.max(F.when(F.col("j") == i, q)).alias(f"q{i}") for i in range(k)])


def describe_features(connections: DataFrame,
                      features: Sequence[str] = tuple(BINARY_FEATURES + NUMERIC_FEATURES),
                      accuracy: int = 10_000) -> DataFrame:
    """Exact summary statistics per split and feature.

    Moments, extremes and a sketch of the values come from one aggregation.
    The sketch tells between which values each quartile lies, and
    :func:`exact_quantiles` ranks only those, interpolating linearly between
    ranks. A higher ``accuracy`` makes the sketch larger and leaves fewer
    values to rank; the result is the same.
    """
    values = _long_values(connections, features)
    d = 3.0 / accuracy
    grid = [max(0.0, p - d) for p in QUARTILES] + [min(1.0, p + d) for p in QUARTILES]
    # Stored, the statistics are computed once for their three uses; one row per split and feature.
    stats = cut_lineage(values.groupBy("split", "feature").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"), F.min("value").alias("vmin"),
        F.max("value").alias("vmax"), F.percentile_approx("value", grid, accuracy).alias("bracket")))
    return stats.join(exact_quantiles(values, stats, QUARTILES, accuracy), ["split", "feature"]).select(
        "split", "feature", F.col("n").alias("count"), "mean", "stddev",
        F.col("vmin").alias("min"), F.col("q0").alias("q25"), F.col("q1").alias("q50"),
        F.col("q2").alias("q75"), F.col("vmax").alias("max"))


def approx_feature_quartiles(connections: DataFrame,
                             features: Sequence[str] = tuple(BINARY_FEATURES + NUMERIC_FEATURES),
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles (rank error within n / ``accuracy``) with exact counts and range."""
    values = _long_values(connections, features)
    return values.groupBy("split", "feature").agg(
        F.count(F.lit(1)).alias("count"), F.min("value").alias("min"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("q"),
        F.max("value").alias("max")).select(
        "split", "feature", "count", "min", F.col("q")[0].alias("q25"),
        F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"), "max")


def constant_features(train: DataFrame, features: Sequence[str] = tuple(NUMERIC_FEATURES)) -> DataFrame:
    """Numeric features whose non-NULL training values are all equal."""
    stats = train.agg(*[F.min(F.col(f).cast("double")).alias(f"{f}__lo") for f in features],
                      *[F.max(F.col(f).cast("double")).alias(f"{f}__hi") for f in features])
    rows = [F.struct(F.lit(f).alias("feature"), F.col(f"{f}__lo").alias("lo"),
                     F.col(f"{f}__hi").alias("hi")) for f in features]
    return (stats.select(_unpivot(rows).alias("r")).select("r.*")
            .where(F.col("lo").isNotNull() & (F.col("lo") == F.col("hi")))
            .select("feature", F.col("lo").alias("value")))


def fit_levels(df: DataFrame, nominal: Sequence[str] = tuple(NOMINAL_FEATURES)) -> dict[str, list[str]]:
    """Kept one-hot levels per nominal feature: distinct non-NULL values in
    code-point order, the smallest dropped."""
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("level"))
                      for f in nominal])
    distinct = (df.select(F.explode(cells).alias("c")).select("c.feature", "c.level")
                .where(F.col("level").isNotNull()).distinct())
    per_feature = distinct.groupBy("feature").agg(
        F.array_sort(F.collect_list("level")).alias("levels"))
    found = {r["feature"]: list(r["levels"]) for r in per_feature.collect()}
    return {f: found.get(f, [])[1:] for f in nominal}


def one_hot_columns(levels: dict[str, list[str]]) -> list[tuple[str, Column]]:
    """(name, expression) of each kept level's 0/1 column; NULL gives 0."""
    out = []
    for feature, kept in levels.items():
        for level in kept:
            out.append((f"{feature}_{level}",
                        F.when(F.col(feature) == level, F.lit(1)).otherwise(F.lit(0))))
    return out


def one_hot_long(df: DataFrame, levels: dict[str, list[str]]) -> DataFrame:
    """One row per connection and kept level: (conn_id, split, column, value)."""
    cells = [F.struct(F.lit(name).alias("column"), expr.cast("int").alias("value"))
             for name, expr in one_hot_columns(levels)]
    return (df.select("conn_id", "split", F.explode(F.array(*cells)).alias("c"))
            .select("conn_id", "split", "c.column", "c.value"))


def fit_scaler(train: DataFrame, features: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each feature over non-NULL training values.

    A deviation of 0 (or no values) is replaced by 1.
    """
    if not features:
        return {}
    row = train.agg(*[F.avg(F.col(f).cast("double")).alias(f"{f}__m") for f in features],
                    *[F.stddev_pop(F.col(f).cast("double")).alias(f"{f}__s") for f in features]
                    ).first()
    out = {}
    for f in features:
        mean, sd = row[f"{f}__m"], row[f"{f}__s"]
        out[f] = (mean if mean is not None else 0.0, sd if sd else 1.0)
    return out


def z_columns(stats: dict[str, tuple[float, float]]) -> list[tuple[str, Column]]:
    return [(f, (F.col(f).cast("double") - F.lit(m)) / F.lit(s)) for f, (m, s) in stats.items()]


def standardize_long(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """One row per connection and feature: (conn_id, split, feature, z)."""
    cells = [F.struct(F.lit(f).alias("feature"), z.alias("z")) for f, z in z_columns(stats)]
    return (df.select("conn_id", "split", F.explode(F.array(*cells)).alias("c"))
            .select("conn_id", "split", "c.feature", "c.z"))


class Preparation:
    """Fitted preparation: one-hot levels, binary flags and training statistics.

    ``sql()`` renders it as one SELECT over ``__THIS__`` so that it can run
    as an MLlib ``SQLTransformer`` and be saved and loaded with a model.
    """

    def __init__(self, levels: dict[str, list[str]], scaler: dict[str, tuple[float, float]],
                 binary: Sequence[str] = tuple(BINARY_FEATURES)):
        self.levels = levels
        self.scaler = scaler
        self.binary = list(binary)

    @classmethod
    def fit(cls, train_and_test: DataFrame, is_train: Column) -> "Preparation":
        """Fit from one aggregation over train and test together.

        One-hot levels come from all rows (as :func:`fit_levels`); constant
        numeric features, means and population deviations from the rows
        where ``is_train`` holds (as :func:`constant_features` and
        :func:`fit_scaler`). Every aggregate is algebraic or a set of levels,
        so each task pre-aggregates before the single shuffle.
        """
        def on_train(f: str) -> Column:
            return F.when(is_train, F.col(f).cast("double"))

        aggs = []
        for f in NUMERIC_FEATURES:
            aggs += [F.min(on_train(f)).alias(f"{f}__lo"), F.max(on_train(f)).alias(f"{f}__hi"),
                     F.avg(on_train(f)).alias(f"{f}__m"),
                     F.stddev_pop(on_train(f)).alias(f"{f}__s")]
        aggs += [F.array_sort(F.collect_set(f)).alias(f"{f}__levels") for f in NOMINAL_FEATURES]
        row = train_and_test.agg(*aggs).first()
        levels = {f: list(row[f"{f}__levels"] or [])[1:] for f in NOMINAL_FEATURES}
        scaler = {}
        for f in NUMERIC_FEATURES:
            lo, hi = row[f"{f}__lo"], row[f"{f}__hi"]
            if lo is not None and lo == hi:
                continue
            mean, sd = row[f"{f}__m"], row[f"{f}__s"]
            scaler[f] = (mean if mean is not None else 0.0, sd if sd else 1.0)
        return cls(levels, scaler)

    def feature_columns(self) -> list[str]:
        return ([f"oh_{i}" for i, _ in enumerate(one_hot_columns(self.levels))]
                + [f"bin_{b}" for b in self.binary] + [f"z_{f}" for f in self.scaler])

    def sql(self) -> str:
        def q(s: str) -> str:
            return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"

        exprs = []
        i = 0
        for feature, kept in self.levels.items():
            for level in kept:
                exprs.append(f"CASE WHEN `{feature}` = {q(level)} THEN 1.0D ELSE 0.0D END "
                             f"AS oh_{i}")
                i += 1
        for b in self.binary:
            value = f"CASE WHEN `{b}` = 2 THEN 0 ELSE `{b}` END" if b == "su_attempted" else f"`{b}`"
            exprs.append(f"coalesce(CAST({value} AS DOUBLE), 0.0D) AS bin_{b}")
        for f, (m, s) in self.scaler.items():
            exprs.append(f"coalesce((CAST(`{f}` AS DOUBLE) - ({m!r}D)) / ({s!r}D), 0.0D) AS z_{f}")
        return "SELECT *, " + ", ".join(exprs) + " FROM __THIS__"

"""Network-defense jobs over stored connection records and the attack taxonomy."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators import features as feat
from emberline.operators import models
from emberline.schemas import NUMERIC_FEATURES
from emberline.session import scratch_path, stored
from emberline.sources.tables import read_table


# Greatest depths among which a tree's is chosen.
TREE_DEPTHS = (5, 10, 20, 30)


@dataclass
class Inputs:
    labelled: DataFrame
    train: DataFrame
    test: DataFrame
    prep: feat.Preparation


def taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.read_attack_taxonomy(read_table(spark, data_dir, "attack_taxonomy"))


def labelled_connections(connections: DataFrame, taxonomy_df: DataFrame) -> Inputs:
    """Label, split and fit the preparation (levels from both sets, statistics from train)."""
    labelled = feat.label_attacks(connections, taxonomy_df)
    train = labelled.where(F.col("split") == "train")
    test = labelled.where(F.col("split") == "test")
    # the fit reads only features and split, so it skips the labelling join
    return Inputs(labelled, train, test,
                  feat.Preparation.fit(connections, F.col("split") == "train"))


def _inputs(spark: SparkSession, data_dir: str) -> Inputs:
    return labelled_connections(read_table(spark, data_dir, "connections"),
                                taxonomy(spark, data_dir))


def read_attack_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    return taxonomy(spark, data_dir)


def check_feature_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.check_feature_roles(read_table(spark, data_dir, "connections"))


def label_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.label_attacks(read_table(spark, data_dir, "connections"),
                              taxonomy(spark, data_dir)).select(
        "conn_id", "split", "attack_type", "attack_category")


def attack_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.attack_distribution(feat.label_attacks(
        read_table(spark, data_dir, "connections"), taxonomy(spark, data_dir)))


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per split and value of every nominal and binary connection feature."""
    return feat.value_distribution(read_table(spark, data_dir, "connections"))


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.describe_features(read_table(spark, data_dir, "connections"))


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.approx_feature_quartiles(read_table(spark, data_dir, "connections"))


def recode_su_attempted(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.recode_su_attempted(read_table(spark, data_dir, "connections")).select(
        "conn_id", "su_attempted")


def drop_constant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    conns = read_table(spark, data_dir, "connections")
    return feat.constant_features(conns.where(F.col("split") == "train"))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    conns = read_table(spark, data_dir, "connections")
    return feat.one_hot_long(conns, feat.fit_levels(conns))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    conns = read_table(spark, data_dir, "connections")
    train = conns.where(F.col("split") == "train")
    const = {r["feature"] for r in feat.constant_features(train).collect()}
    stats = feat.fit_scaler(train, [f for f in NUMERIC_FEATURES if f not in const])
    return feat.standardize_long(conns, stats)


def prepare_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and assembled feature vector per connection."""
    i = _inputs(spark, data_dir)
    return models.prepared_vectors(i.labelled, i.prep)


def fit_tree(i: Inputs, max_depth: int = 30) -> PipelineModel:
    known = i.train.where(F.col("attack_category") != "unknown")
    return models.fit_classifier(known, i.prep, models.decision_tree(max_depth))


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the tree, save it with its preparation, and predict the test rows."""
    i = _inputs(spark, data_dir)
    model = fit_tree(i)
    model.write().save(scratch_path(spark, "decision-tree"))
    return models.predict(model, i.test)


def tune_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the tree's depth by cross-validation, save the chosen tree and judge it once on the test rows.

    Among equally good depths the smallest is chosen.
    """
    i = _inputs(spark, data_dir)
    errors = models.validation_errors(models.prepared_vectors(i.train, i.prep), TREE_DEPTHS)
    best = min(TREE_DEPTHS, key=lambda depth: (errors[depth], depth))
    model = fit_tree(i, best)
    model.write().save(scratch_path(spark, "tuned-tree"))
    test_error = models.classification_error(models.predict(model, i.test)).first()["error"]
    return spark.createDataFrame(
        [(depth, errors[depth], depth == best, test_error if depth == best else None) for depth in TREE_DEPTHS],
        "max_depth int, validation_error double, chosen boolean, test_error double")


def train_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    return models.predict(models.fit_classifier(i.train, i.prep, models.linear_svm()), i.test)


def _vectors(i: Inputs, rows: DataFrame, id_name: str, with_label: bool) -> DataFrame:
    prepared = models.prepared_vectors(rows, i.prep)
    cols = [F.col("conn_id").alias(id_name), vector_to_array("features").alias("vec")]
    if with_label:
        cols.insert(1, F.col("attack_category").alias("label"))
    return prepared.select(*cols)


def _with_truth(i: Inputs, matches: DataFrame) -> DataFrame:
    return (i.test.select("conn_id", "attack_category")
            .join(matches.select(F.col("test_id").alias("conn_id"), "prediction"),
                  "conn_id", "left")
            .select("conn_id", "attack_category", "prediction"))


def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    matches = models.exact_nearest_neighbour(_vectors(i, i.train, "train_id", True),
                                             _vectors(i, i.test, "test_id", False))
    return _with_truth(i, matches)


def approx_nearest_neighbour(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    matches = models.approx_nearest_neighbour(_vectors(i, i.train, "train_id", True),
                                              _vectors(i, i.test, "test_id", False))
    return _with_truth(i, matches)


def knn_error(spark: SparkSession, data_dir: str) -> DataFrame:
    err = models.classification_error(knn_classify(spark, data_dir))
    return err.select(F.lit("nearest_neighbour").alias("model"), "test_rows", "errors", "error")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    model = fit_tree(i)
    return models.confusion_matrix(models.predict(model, i.test), feat.CATEGORIES)


def classification_error(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    return models.classification_error(models.predict(fit_tree(i), i.test))


def score_batch(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Score the test rows with the model saved at ``model_path``.

    Without a path, a tree is trained on the train rows and saved first.
    """
    if model_path is None:
        model_path = scratch_path(spark, "decision-tree")
        fit_tree(_inputs(spark, data_dir)).write().save(model_path)
    test = read_table(spark, data_dir, "connections").where(F.col("split") == "test")
    return PipelineModel.load(model_path).transform(test).select("conn_id", "prediction")


def _z_points(i: Inputs) -> tuple[DataFrame, list[str]]:
    cols = [z.alias(f) for f, z in feat.z_columns(i.prep.scaler)]
    names = list(i.prep.scaler)
    points = i.train.select("conn_id", *cols).fillna(0.0, subset=names)
    return points, names


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    points, names = _z_points(_inputs(spark, data_dir))
    means, comps = models.pca_components(points, names)
    return models.project(points, names, means, comps)


def kmeans_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    points, names = _z_points(_inputs(spark, data_dir))
    return models.kmeans_cluster(points, names)


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    points, names = _z_points(i)
    means, comps = models.pca_components(points, names)
    joined = (models.kmeans_cluster(points, names)
              .join(models.project(points, names, means, comps), "conn_id")
              .join(i.train.select("conn_id", "attack_category"), "conn_id"))
    return joined.groupBy("cluster", "attack_category").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("pc1").alias("avg_pc1"),
        F.avg("pc2").alias("avg_pc2"))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of the tree, the linear SVM and the nearest neighbour.

    The search's labels are stored before anything is fitted: its Python workers and the
    heap that fitting fills would otherwise need an executor's memory at the same time.
    """
    i = _inputs(spark, data_dir)
    knn = _with_truth(i, stored(models.exact_nearest_neighbour(
        _vectors(i, i.train, "train_id", True), _vectors(i, i.test, "test_id", False)).select("test_id", "prediction")))
    tree = fit_tree(i)
    svm = models.fit_classifier(i.train, i.prep, models.linear_svm())
    rows = [
        ("decision_tree", models.predict(tree, i.test), models.tree_depth(tree)),
        ("linear_svm", models.predict(svm, i.test), None),
        ("nearest_neighbour", knn, None),
    ]
    out = None
    for name, scored, depth in rows:
        err = models.classification_error(scored).select(
            F.lit(name).alias("model"), "test_rows", "error",
            F.lit(depth).cast("int").alias("depth"))
        out = err if out is None else out.unionByName(err)
    return out


def network_job(connections_train: DataFrame, connections_test: DataFrame,
                taxonomy_df: DataFrame, model_path: str) -> tuple[PipelineModel, DataFrame]:
    """Label, clean, encode and scale, fit the tree, save it and evaluate it.

    The confusion matrix and the error row are recorded as Parquet beside the
    saved model (``<model_path>-metrics/confusion`` and ``/error``); none of
    these paths may exist yet, so nothing stored is overwritten. Returns
    the fitted model and the recorded row: model, test_rows, error, depth.
    """
    both = (connections_train.withColumn("split", F.lit("train"))
            .unionByName(connections_test.withColumn("split", F.lit("test")),
                         allowMissingColumns=True))
    if "conn_id" not in both.columns:
        both = both.withColumn("conn_id", F.monotonically_increasing_id())
    i = labelled_connections(feat.recode_su_attempted(both), taxonomy_df)
    model = fit_tree(i)
    model.write().save(model_path)
    scored = models.predict(model, i.test)
    metrics = f"{model_path.rstrip('/')}-metrics"
    models.confusion_matrix(scored, models.model_labels(model)).write.mode("errorifexists") \
        .parquet(f"{metrics}/confusion")
    err = models.classification_error(scored).select(
        F.lit("decision_tree").alias("model"), "test_rows", "error",
        F.lit(models.tree_depth(model)).cast("int").alias("depth"))
    err.write.mode("errorifexists").parquet(f"{metrics}/error")
    spark = connections_train.sparkSession
    return model, spark.read.parquet(f"{metrics}/error").select(
        "model", "test_rows", "error", "depth")

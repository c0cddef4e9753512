"""Features and models: exact checks where they exist, invariants otherwise."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from emberline.operators import features as feat
from emberline.plans import network


def test_taxonomy_lines_are_trimmed_split_and_completed(spark):
    raw = spark.createDataFrame([("  smurf \t dos  ",), ("",), ("   ",), ("smurf dos",),
                                 ("Mixed_Case\tprobe",)], "line string")
    got = sorted(map(tuple, feat.read_attack_taxonomy(raw).collect()))
    assert got == [("Mixed_Case", "probe"), ("normal", "benign"), ("smurf", "dos")]


def test_unlisted_attack_is_unknown(spark):
    conns = spark.createDataFrame([(1, "train", "smurf", 0), (2, "test", "brand_new", 0),
                                   (3, "test", None, 0)],
                                  "conn_id long, split string, attack_type string, success_pred int")
    tax = spark.createDataFrame([("smurf", "dos"), ("normal", "benign")], "attack string, category string")
    got = {r["conn_id"]: r["attack_category"] for r in feat.label_attacks(conns, tax).collect()}
    assert got == {1: "dos", 2: "unknown", 3: "unknown"}
    assert "success_pred" not in feat.label_attacks(conns, tax).columns


def test_levels_from_both_sets_first_dropped_and_test_only_level_kept(spark):
    df = spark.createDataFrame([(1, "train", "tcp"), (2, "train", "udp"), (3, "test", "icmp"),
                                (4, "test", None)], "conn_id long, split string, protocol_type string")
    levels = feat.fit_levels(df, ["protocol_type"])
    assert levels == {"protocol_type": ["tcp", "udp"]}
    rows = sorted(map(tuple, feat.one_hot_long(df, levels).collect()))
    assert (2, "train", "protocol_type_udp", 1) in rows and (4, "test", "protocol_type_tcp", 0) in rows


def test_standardize_with_population_deviation_and_constant_columns(spark):
    train = spark.createDataFrame([(10.0, 7.0), (11.0, 7.0), (12.0, 7.0)], "a double, b double")
    stats = feat.fit_scaler(train, ["a", "b"])
    z = [r[0] for r in train.select(*[e for _, e in feat.z_columns({"a": stats["a"]})]).collect()]
    assert np.allclose(z, [-1.224744871, 0.0, 1.224744871])
    assert stats["b"] == (7.0, 1.0)


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    return network._inputs(spark, str(data_root / "sf0.01"))


def majority_share(test):
    counts = [r["n"] for r in test.groupBy("attack_category").agg(F.count("*").alias("n")).collect()]
    return max(counts) / sum(counts)


def test_approximate_neighbours_label_every_row_and_mostly_agree(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    exact = {r["conn_id"]: r["prediction"] for r in network.knn_classify(spark, data_dir).collect()}
    approx = {r["conn_id"]: r["prediction"]
              for r in network.approx_nearest_neighbour(spark, data_dir).collect()}
    assert set(approx) == set(exact) and None not in approx.values()
    agree = sum(approx[k] == exact[k] for k in exact) / len(exact)
    assert agree >= 0.97


def test_confusion_matrix_and_error_agree(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    cells = network.confusion_matrix(spark, data_dir).collect()
    [err] = network.classification_error(spark, data_dir).collect()
    test_rows = sum(r["rows"] for r in cells)
    right = sum(r["rows"] for r in cells
                if r["attack_category"] == r["prediction"] and r["attack_category"] != "unknown")
    assert test_rows == err["test_rows"]
    assert err["errors"] == test_rows - right
    assert abs(err["error"] - (test_rows - right) / test_rows) < 1e-12
    truths = {r["attack_category"] for r in cells}
    predicted = {r["prediction"] for r in cells}
    assert len(cells) == len(truths) * len(predicted)


def test_a_batch_is_scored_by_the_saved_model(spark, data_root, tmp_path):
    folder, path = str(data_root / "sf0.001"), str(tmp_path / "tree")
    tree = network.fit_tree(network._inputs(spark, folder))
    tree.write().save(path)
    found = {r.conn_id: r.prediction for r in network.score_batch(spark, folder, path).collect()}
    test = network._inputs(spark, folder).test
    assert found == {r.conn_id: r.prediction for r in tree.transform(test).select("conn_id", "prediction").collect()}


def test_tuned_tree_beats_the_majority_class(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = network.tune_decision_tree(spark, data_dir).collect()
    [chosen] = [r for r in rows if r["chosen"]]
    assert [r["max_depth"] for r in rows] == list(network.TREE_DEPTHS)
    assert (chosen["validation_error"], chosen["max_depth"]) == min((r["validation_error"], r["max_depth"]) for r in rows)
    assert all((r["test_error"] is None) != r["chosen"] for r in rows)
    labelled = network.label_attacks(spark, data_dir)
    for split, error in (("train", chosen["validation_error"]), ("test", chosen["test_error"])):
        counts = [r["count"] for r in labelled.where(F.col("split") == split).groupBy("attack_category").count().collect()]
        assert 1 - error > max(counts) / sum(counts)


def test_model_inputs_hold_the_standardized_features(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    prep = network._inputs(spark, data_dir).prep
    names = prep.feature_columns()
    vectors = {r["conn_id"]: r["features"].toArray() for r in network.prepare_model_inputs(spark, data_dir).collect()}
    assert len(vectors) == spark.read.parquet(f"{data_dir}/connections.parquet").count()
    assert {len(v) for v in vectors.values()} == {len(names)}
    binary = spark.read.parquet(f"{data_dir}/connections.parquet").select("conn_id", "logged_in").collect()
    at = [i for i, name in enumerate(names) if "logged_in" in name]
    assert len(at) == 1 and all(vectors[r["conn_id"]][at[0]] == (r["logged_in"] or 0) for r in binary)


def test_cluster_profile_covers_all_train_rows(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    profile = network.cluster_profile(spark, data_dir).collect()
    train = spark.read.parquet(f"{data_dir}/connections.parquet").where("split = 'train'").count()
    assert sum(r["rows"] for r in profile) == train
    # Projected points are centred.
    assert sum(r["rows"] * r["avg_pc1"] for r in profile) / train == pytest.approx(0, abs=1e-6)


def test_compared_errors_are_those_of_each_model(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    found = {r["model"]: r["error"] for r in network.compare_models(spark, data_dir).collect()}
    assert set(found) == {"decision_tree", "linear_svm", "nearest_neighbour"}
    assert found["nearest_neighbour"] == network.knn_error(spark, data_dir).first()["error"]
    assert found["decision_tree"] == network.classification_error(spark, data_dir).first()["error"]

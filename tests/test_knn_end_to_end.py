"""Nearest-neighbour labels from the raw tables, rebuilt independently with pandas and numpy."""

import re

import numpy as np
import pandas as pd
import pytest

from emberline.plans import network

NOMINAL = ["protocol_type", "service", "flag"]
BINARY = ["land", "logged_in", "root_shell", "su_attempted", "is_host_login", "is_guest_login"]
NOT_NUMERIC = set(NOMINAL + BINARY + ["conn_id", "split", "attack_type", "success_pred"])


def taxonomy(lines):
    pairs = {}
    for line in lines:
        parts = re.split(r"\s+", line.strip())
        if len(parts) >= 2 and parts[0] and parts[0] != "normal":
            pairs[parts[0]] = min(parts[1], pairs.get(parts[0], parts[1]))
    pairs["normal"] = "benign"
    return pairs


def vectors(conns):
    train = conns[conns["split"] == "train"]
    cols = []
    for f in NOMINAL:
        levels = sorted(conns[f].dropna().unique())[1:]
        cols += [(conns[f] == lv).astype(float).to_numpy() for lv in levels]
    for b in BINARY:
        v = conns[b].astype("float")
        if b == "su_attempted":
            v = v.where(v != 2, 0.0)
        cols.append(v.fillna(0.0).to_numpy())
    numeric = [c for c in conns.columns if c not in NOT_NUMERIC]
    for f in numeric:
        t = train[f].astype("float").dropna()
        if len(t) and t.min() == t.max():
            continue
        mean = t.mean() if len(t) else 0.0
        sd = t.std(ddof=0) if len(t) else 0.0
        sd = sd if sd else 1.0
        cols.append(((conns[f].astype("float") - mean) / sd).fillna(0.0).to_numpy())
    return np.column_stack(cols)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_knn_labels_equal_brute_force_from_raw_tables(spark, data_root, folder):
    data_dir = data_root / folder
    conns = pd.read_parquet(data_dir / "connections.parquet").sort_values("conn_id").reset_index(drop=True)
    lookup = taxonomy(pd.read_parquet(data_dir / "attack_taxonomy.parquet")["line"])
    category = conns["attack_type"].map(lambda a: lookup.get(a, "unknown") if a is not None else "unknown")
    x = vectors(conns)
    is_train = (conns["split"] == "train").to_numpy()
    train_x, train_ids = x[is_train], conns["conn_id"].to_numpy()[is_train]
    train_labels = category.to_numpy()[is_train]
    want = {}
    for i in np.nonzero(~is_train)[0]:
        d = ((train_x - x[i]) ** 2).sum(axis=1)
        tied = d <= d.min() * (1 + 1e-9) + 1e-9
        want[int(conns["conn_id"][i])] = train_labels[np.argmin(np.where(tied, train_ids, np.iinfo(np.int64).max))]
    got = {r["conn_id"]: r["prediction"] for r in network.knn_classify(spark, str(data_dir)).collect()}
    assert got == want

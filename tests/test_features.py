"""Exact quartiles by bracketed rank selection, against numpy."""

import numpy as np
import pytest

from emberline.operators import features as feat


@pytest.mark.parametrize("accuracy", [100, 10_000], ids=["narrow-brackets", "brackets-wider-than-groups"])
def test_exact_quartiles_equal_numpy(spark, accuracy):
    rng = np.random.default_rng(3)
    n = 5000
    x = np.round(rng.lognormal(0, 2, n), 1)
    x[:1500] = 0.0                      # a heavy tie
    y = rng.integers(0, 2, n)           # a binary flag
    rows = [("train" if i % 3 else "test", float(x[i]) if i % 97 else None, int(y[i]))
            for i in range(n)]
    rows.append(("lonely", 4.5, 1))     # a split holding a single value
    df = spark.createDataFrame(rows, "split string, src_bytes double, land int")
    got = {(r["split"], r["feature"]): r for r in
           feat.describe_features(df, ["src_bytes", "land"], accuracy=accuracy).collect()}
    for split in ("train", "test", "lonely"):
        for feature, col in (("src_bytes", 1), ("land", 2)):
            arr = np.array([r[col] for r in rows if r[0] == split and r[col] is not None],
                           dtype=float)
            row = got[(split, feature)]
            want = np.percentile(arr, [25, 50, 75], method="linear")
            assert np.allclose([row["q25"], row["q50"], row["q75"]], want, rtol=1e-12, atol=0)
            assert row["count"] == len(arr) and row["min"] == arr.min() and row["max"] == arr.max()

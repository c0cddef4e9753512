"""Every query with reference SQL equals it, on the sample tables and on the odd ones.

The odd tables hold NULLs, repeated rows and repeated keys.
"""

import json
import re

import pytest

from comparison import diff, duck, duck_rows, norm, spark_rows
from emberline.plans import detection, health, hunting, incremental, ingest, network, storage
from emberline.plans.oracles import all_oracles, tolerant_oracles

PLAN_MODULES = [detection, health, hunting, incremental, ingest, network, storage]
ORACLES = all_oracles()
TOLERANT = tolerant_oracles()


def plan(name):
    for module in PLAN_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def parsed_value(v):
    """A comparable form of a JSON value; text holding a JSON object is parsed too."""
    if isinstance(v, str) and v.startswith("{"):
        try:
            v = json.loads(v)
        except ValueError:
            return v
    if isinstance(v, dict):
        return tuple(sorted((k, parsed_value(x)) for k, x in v.items()))
    if isinstance(v, list):
        return tuple(parsed_value(x) for x in v)
    return norm(v, 12)


def tolerant_rows(rows, json_index):
    out = []
    for r in rows:
        r = list(r)
        if r[json_index] is not None:
            r[json_index] = parsed_value(json.loads(r[json_index]))
        out.append(tuple(norm(x, 12) if isinstance(x, float) else x for x in r))
    return out


def compared_column(sql):
    """The JSON column a '-- compare: <column> parsed' header names."""
    return re.match(r"-- compare: (\w+) parsed", sql).group(1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    data_dir = str(data_root / folder)
    df = plan(name)(spark, data_dir)
    got = spark_rows(df)
    want = duck_rows(duck(data_dir), ORACLES[name])
    if name in TOLERANT:
        idx = df.columns.index(compared_column(ORACLES[name]))
        got, want = tolerant_rows(got, idx), tolerant_rows(want, idx)
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql, (list(only_spark)[:3], list(only_sql)[:3])

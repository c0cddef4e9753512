"""Technique and analytic references of a rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Link prefixes for analytic ids (CAR-...) and ATT&CK technique ids.
CAR_URL = "https://car.mitre.org/analytics/"
ATTACK_URL = "https://attack.mitre.org/techniques/"


def resolve_references(mitre: Column) -> Column:
    """Split ``a;b;c`` into an array of (id, kind, url), empty parts dropped.

    Ids are kept as written. An empty or NULL text gives an empty array.
    """
    ids = F.filter(F.split(F.coalesce(mitre, F.lit("")), ";"), lambda x: x != F.lit(""))

    def ref(i: Column) -> Column:
        is_car = i.startswith("CAR-")
        return F.struct(
            i.alias("id"),
            F.when(is_car, F.lit("car")).otherwise(F.lit("attack")).alias("kind"),
            F.concat(F.when(is_car, F.lit(CAR_URL)).otherwise(F.lit(ATTACK_URL)), i,
                     F.lit("/")).alias("url"))

    return F.transform(ids, ref)

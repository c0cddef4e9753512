"""Values that every executor needs, sent once and with their code."""

from __future__ import annotations

from typing import Any

from pyspark import cloudpickle
from pyspark.sql import SparkSession


class Shared:
    """A broadcast value of any class, also one that executors have no module for.

    Plain broadcasts name an object's module and fail where it isn't
    installed. This one packs the class with the object, as Spark does for
    functions, and unpacks both once per task.
    """

    def __init__(self, spark: SparkSession, value: Any):
        self._sent = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    def __getstate__(self) -> dict:
        return {"_sent": self._sent}

    @property
    def value(self) -> Any:
        if not hasattr(self, "_value"):
            self._value = cloudpickle.loads(self._sent.value)
        return self._value

"""Broadcasting objects of this package to workers that don't have the package."""

from __future__ import annotations

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _WithItsCode:
    """Becomes ``value``, class and all, when a worker unpickles it."""

    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, value: object) -> Broadcast:
    """A broadcast whose ``value`` is ``value`` in tasks; a worker keeps the object from task to task."""
    return spark.sparkContext.broadcast(_WithItsCode(value))

"""Broadcast fitted models to executors that don't have this package installed."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickleByValue:
    """Wrapper that serializes with cloudpickle and unpickles as the wrapped value.

    A plain broadcast would pickle the value's class by reference.
    """

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model whose size is determined by its config or file, not by the corpus."""
    return spark.sparkContext.broadcast(_PickleByValue(model))

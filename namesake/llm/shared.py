"""Helpers for resources shared across tasks: broadcast models and files on shared storage."""

import pickle
import re

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession


class SharedBroadcast[T]:
    """A broadcast of a bounded-size object, deserialized once per Python worker for all its tasks.

    Unlike a plain broadcast, it also serializes the object's class, so executors don't need this
    package installed.
    """

    def __init__(self, spark: SparkSession, value: T):
        self._broadcast = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> T:
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache.pop("pickled"))
        return cache["value"]


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow filesystem and path for a Hadoop-style URI (file, hdfs, s3a, gs, abfs)."""
    if local_match := re.fullmatch(r"file:(?://)?(/.*)", uri):
        return fs.LocalFileSystem(), local_match[1]
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))

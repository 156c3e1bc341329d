"""Helpers for file listings and small JSON files on the session's Hadoop file system."""

import bisect
import json
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def resolve_filesystem(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> set[str]:
    fs, hadoop_path = resolve_filesystem(spark, folder)
    return {status.getPath().getName() for status in fs.listStatus(hadoop_path)}


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = resolve_filesystem(spark, source)
    if not fs.rename(source_path, resolve_filesystem(spark, target)[1]):
        raise OSError(f"{source} could not be moved to {target}.")


def create_empty(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_filesystem(spark, path)
    fs.create(hadoop_path, False).close()


def total_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = resolve_filesystem(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, path: str) -> int | None:
    """Hash the paths, sizes and modification times of the files at `path` without reading them."""
    listing = spark.read.format("binaryFile").load(path)
    return listing.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def read_json(spark: SparkSession, path: str) -> dict:
    fs, hadoop_path = resolve_filesystem(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


class JsonCommitLog:
    """A log of immutable JSON files, written atomically and numbered consecutively from 1."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def count(self) -> int:
        """Return the latest version number, using binary search to avoid listing a long log."""

        def is_missing(version: int) -> bool:
            return not exists(self.spark, self._path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect.bisect_left(
                range(upper_bound), True, upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def read(self, version: int) -> dict:
        return read_json(self.spark, self._path(version))

    def last(self) -> dict:
        if not (version := self.count()):
            raise FileNotFoundError(f"Nothing has been published in {self.folder}.")
        return self.read(version)

    def add(self, entry: dict) -> None:
        self.publish(self.count() + 1, entry)

    def publish(self, version: int, entry: dict) -> None:
        fs, commit_path = resolve_filesystem(self.spark, self._path(version))
        temp_path = commit_path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(entry).encode())
        finally:
            stream.close()
        if fs.exists(commit_path) or not fs.rename(temp_path, commit_path):
            raise FileExistsError(
                f"Another writer has already published {self._path(version)}."
            )

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:010d}.json"

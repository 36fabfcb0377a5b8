"""Files that tasks write and read directly in the cluster's shared storage."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and plain path of ``uri``; a path without a scheme is a local one."""
    local = re.fullmatch(r"(?:file:/*(?=/))?(/.*)", uri)
    if local:
        return fs.LocalFileSystem(), local.group(1)
    return fs.FileSystem.from_uri(uri)


@contextmanager
def replacing(uri: str) -> Iterator:
    """An output stream whose file appears under ``uri`` only when it is complete.

    A repeated or speculative task attempt writes its own temporary file and
    then takes the place of the earlier one, so readers never see half a file.
    """
    system, path = locate(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    own = f"{path}.{uuid.uuid4().hex[:8]}.tmp"
    with system.open_output_stream(own) as out:
        yield out
    system.move(own, path)


def open_input(uri: str):
    """A seekable input file."""
    system, path = locate(uri)
    return system.open_input_file(path)


def stored(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back: a cut in its lineage whose true size later joins know."""
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str | int]) -> Iterator[None]:
    """Within it, the session has these settings; afterwards those that it had before."""
    before = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def small_batches(spark: SparkSession, rows: int = 500):
    """Within it, Python functions get at most ``rows`` rows at a time, which keeps batches of long texts small."""
    return settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": rows})


def filtered_joins(spark: SparkSession):
    """Within it, joins with a filtered table use a Bloom filter of its keys on inputs of any size.

    Rows without a match are then mostly left out before they are shuffled. Spark does so by itself only where it
    scans many gigabytes.
    """
    return settings(spark, {"spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0"})

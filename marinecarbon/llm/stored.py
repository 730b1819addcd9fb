"""Intermediate tables written to the shared folder that the session names for checkpoints."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from marinecarbon.plans.attribution import shared_folder

_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def stored(df: DataFrame, keep: bool = False) -> DataFrame:
    """``df`` written as Parquet to a fresh folder and read back: computed once, and safe when executors are lost.

    With ``keep`` the table outlives an enclosing :func:`removed_after` block.
    """
    path = os.path.join(shared_folder(df.sparkSession), f"table-{uuid.uuid4().hex}")
    written = _written.get()
    if written is not None and not keep:
        written.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def removed_after(spark: SparkSession) -> Iterator[None]:
    """Deletes the tables that :func:`stored` writes inside the block once it ends, also by an error.

    Results still read those tables, so write what is needed later before the block ends, for instance by
    ``stored(result, keep=True)``.
    """
    paths: list[str] = []
    token = _written.set(paths)
    try:
        yield
    finally:
        _written.reset(token)
        for path in paths:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)

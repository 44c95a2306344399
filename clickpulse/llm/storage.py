"""Intermediate tables and state that outlives one task."""

from __future__ import annotations

import os
import sys
import types

from pyspark.sql import DataFrame

from clickpulse.session import work_path

_STATE_MODULE = "_corpus_worker_state"


def stored(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps then reuse the rows instead of computing them again, a lost
    executor costs nothing that was written, and Spark knows the table's true
    size when it chooses joins.
    """
    path = work_path(df.sparkSession, "corpus", label)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(df: DataFrame) -> int:
    """The session's shuffle partitions, which its owner sizes with the data."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def worker_state() -> dict:
    """A dictionary that lives as long as the Python worker process.

    Spark reuses workers between tasks, so models and caches kept here are
    loaded once per process.  Functions shipped by value have globals of their
    own in every task, which is why the dictionary hangs on a module entry.
    """
    module = sys.modules.setdefault(_STATE_MODULE, types.ModuleType(_STATE_MODULE))
    return module.__dict__


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)

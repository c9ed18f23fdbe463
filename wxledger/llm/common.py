"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxledger.session import job_dir

#: The six ASCII white-space characters that separate words.
WHITE = " \t\n\x0b\x0c\r"

#: One or more of them, as a regular expression for Spark.
WHITE_RUN = r"[\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in shared storage and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs no recomputation of what came before.
    """
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_KEPT: dict[Hashable, Any] = {}


def kept_in_worker(name: Hashable, build: Callable[[], Any]) -> Any:
    """What ``build`` returns, kept in this Python worker for its next tasks.

    A worker serves one operator after another.  It keeps one thing at a time, so that
    the tables of earlier operators don't fill the executor.
    """
    if name not in _KEPT:
        _KEPT.clear()
        _KEPT[name] = build()
    return _KEPT[name]


class KeyFilter:
    """A bitmap of fixed size that tells which keys can't be in a set.

    It lets tasks skip rows before a join without a shuffle.  With very many keys it
    passes more rows than it needs to, and never fewer.
    """

    BITS = 25

    def __init__(self, keys: DataFrame, column: str):
        at = F.col(column).bitwiseAND((1 << self.BITS) - 1)
        words = (
            keys.select(at.alias("at"))
            .selectExpr("shiftright(at, 6) AS word", "shiftleft(1L, CAST(at & 63 AS INT)) AS bit")
            .groupBy("word")
            .agg(F.bit_or("bit").alias("bits"))
        )
        found = words.toArrow()
        bits = np.zeros(1 << (self.BITS - 6), np.int64)
        bits[found["word"].to_numpy()] = found["bits"].to_numpy()
        self.shared = keys.sparkSession.sparkContext.broadcast(bits)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key may be in the set."""
        at = keys.astype(np.int64) & ((1 << self.BITS) - 1)
        return (self.shared.value[at >> 6] >> (at & 63)) & 1 == 1

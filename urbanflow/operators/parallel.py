"""Spreading narrow inputs before CPU-heavy per-row work.

A Parquet row group is the smallest unit Spark splits a scan into, so a
table delivered as one file with one row group is read by a single task.
When such a scan feeds expensive per-row expressions (text parsing, JSON,
WKB decoding), a round-robin repartition to the cluster's parallelism is far
cheaper than the work it spreads.  Inputs that already have enough
partitions -- the normal case for large tables -- are left untouched, so no
shuffle is added at scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` repartitioned round-robin if it has fewer than ``min_partitions`` partitions.

    ``min_partitions`` defaults to the session's default parallelism.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def keep_where(df: DataFrame, predicate) -> DataFrame:
    """Rows of ``df`` for which ``predicate(row)`` holds, tested after ``df`` is computed.

    Catalyst pushes an ordinary filter below the projection that computed
    its columns and inlines their expressions into the filter, where Spark
    does no common-subexpression elimination: an expensive derived column
    (a parsed timestamp, say) is then evaluated many times per row.  Testing
    the row inside a one-element array that is ``inline``-d back keeps the
    projection's single evaluation.  ``predicate`` receives the row as a
    struct column.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    return df.select(F.inline(F.filter(F.array(row), predicate)))

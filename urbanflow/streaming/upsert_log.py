"""An upsert table kept as a log of micro-batch updates.

A stateful streaming aggregate (update output mode) emits, for every
micro-batch, the groups whose value changed, with their full current value.
Each micro-batch's updates are written to ``<table>/updates/batch_id=<n>``,
overwriting that folder, so a micro-batch replayed after a failure rewrites
exactly the same rows instead of adding them again; Spark's checkpoint
records which batches are complete.  Readers take, per key, the row of the
highest batch id: the table behaves as if each batch were merged into it
(a merge-on-read table, which needs no transactional table format).
``compact`` folds the log into a snapshot that later reads start from.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflow.operators.ordering import latest_by

BATCH_COLUMN = "batch_id"


def write_updates(updates: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one micro-batch's changed rows; idempotent for a replayed batch id."""
    (updates.write.mode("overwrite")
     .parquet(f"{table_dir.rstrip('/')}/updates/{BATCH_COLUMN}={batch_id}"))


SNAPSHOT_COLUMN = "upto"


def _latest_snapshot(spark: SparkSession, table_dir: str) -> int | None:
    """Batch id covered by the newest compacted snapshot, if any."""
    try:
        snaps = spark.read.parquet(f"{table_dir.rstrip('/')}/snapshots")
        _ = snaps.schema
    except AnalysisException:
        return None
    row = snaps.agg(F.max(SNAPSHOT_COLUMN).alias("m")).collect()[0]
    return row["m"]


def read_latest(spark: SparkSession, table_dir: str, keys: list[str], schema: str) -> DataFrame:
    """The current table: for each key, the value from the latest batch that touched it.

    Reads the newest snapshot (see ``compact``) and only the update batches
    after it; ``batch_id`` is a partition column, so older batches are pruned
    from the scan.  Picking the latest value is a ``max_by`` aggregate, which
    combines map-side, so a key updated by many batches never gathers its
    rows in one task.  ``schema`` is the DDL of the stored value columns.
    """
    root = table_dir.rstrip("/")
    upto = _latest_snapshot(spark, root)
    parts = []
    try:
        log = spark.read.schema(f"{schema}, {BATCH_COLUMN} BIGINT").parquet(f"{root}/updates")
        _ = log.schema  # resolve now: a stream that produced no batch has no log yet
        if upto is not None:
            log = log.where(F.col(BATCH_COLUMN) > F.lit(upto))
        parts.append(log)
    except AnalysisException:
        pass
    if upto is not None:
        snap = (spark.read.schema(f"{schema}, {SNAPSHOT_COLUMN} BIGINT").parquet(f"{root}/snapshots")
                .where(F.col(SNAPSHOT_COLUMN) == F.lit(upto))
                .withColumnRenamed(SNAPSHOT_COLUMN, BATCH_COLUMN))
        parts.append(snap)
    if not parts:
        return empty_table(spark, schema)
    log = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return latest_by(log, keys, BATCH_COLUMN).drop(BATCH_COLUMN)


def compact(spark: SparkSession, table_dir: str, keys: list[str], schema: str) -> int | None:
    """Fold the log into a snapshot ``snapshots/upto=<last batch id>``; returns that id.

    Nothing is deleted: later reads start from the snapshot and skip the
    batches it covers, so the folders of old batches may be removed by the
    operator whenever convenient.  Running it twice for the same batch id
    rewrites the same snapshot.
    """
    root = table_dir.rstrip("/")
    try:
        ids = spark.read.parquet(f"{root}/updates").agg(F.max(BATCH_COLUMN).alias("m")).collect()
    except AnalysisException:
        return None
    last = ids[0]["m"]
    if last is None:
        return None
    current = read_latest(spark, root, keys, schema)
    current.write.mode("overwrite").parquet(f"{root}/snapshots/{SNAPSHOT_COLUMN}={last}")
    return int(last)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def run_available(query_builder, checkpoint_dir: str, name: str):
    """Start a streaming query that processes everything available now, and wait for it."""
    query = (query_builder.option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/{name}")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query

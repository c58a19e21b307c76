"""Continuous merge of the person change feed into the person dimension.

The dimension is kept as a base snapshot plus the change rows committed
after it (merge-on-read):

* each micro-batch (``foreachBatch``) writes only its own changes, reduced
  to the last change per person in that batch, as a new folder and records
  it in a small version log, so a batch costs what it carries, not the size
  of the dimension;
* every ``compact_every`` batches the merged dimension is written as a new
  snapshot, which bounds the number of change folders a reader merges;
* readers merge the latest snapshot (or the original dimension) with the
  later change rows: per person the row last in (``fecha_novedad``,
  ``novedad_id``) order wins, with removals kept as tombstones, so a late
  change older than one already applied changes nothing.

Merging is idempotent: a batch replayed after a restart writes the same
change rows again, and the per-person maximum is unchanged. The streaming
checkpoint makes sure no batch is committed twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ipmlens.operators.registry import PERSON_ATTRS, normalised_feed
from ipmlens.spec import CHANGE_DELETE, CHANGE_INSERT, CHANGE_UPDATE

_LOG_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("path", T.StringType()),
])
_STATE_COLS = ("persona_sk", *PERSON_ATTRS, "_when", "_change_id", "_deleted")


def _log_path(table_dir: str) -> str:
    return f"{table_dir}/_versions"


def _read_log(spark: SparkSession, table_dir: str) -> list:
    """The version log (one row per written folder); small by construction."""
    try:
        log = spark.read.schema(_LOG_SCHEMA).parquet(_log_path(table_dir))
    except Exception as err:  # no folder before the first batch
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return []
        raise
    return log.orderBy("batch_id").collect()


def _initial_state(dim: DataFrame) -> DataFrame:
    return dim.select(
        "persona_sk", *PERSON_ATTRS,
        F.lit(None).cast("timestamp").alias("_when"), F.lit(None).cast("long").alias("_change_id"),
        F.lit(False).alias("_deleted"))


def change_rows(changes: DataFrame) -> DataFrame:
    """A batch of feed rows as state rows: the last change per person, removals as tombstones."""
    batch = normalised_feed(changes).where(
        F.col("tipo_novedad").isin(CHANGE_UPDATE, CHANGE_INSERT, CHANGE_DELETE))
    rows = batch.select(
        "persona_sk", *PERSON_ATTRS,
        F.col("fecha_novedad").alias("_when"), F.col("novedad_id").alias("_change_id"),
        (F.col("tipo_novedad") == CHANGE_DELETE).alias("_deleted"))
    return latest_state(rows)


def latest_state(rows: DataFrame) -> DataFrame:
    """Per person, the state row last in change order; rows without a change order
    (the original dimension) come first. A max over an ordered struct, combined
    on each map task, so a person with many rows costs one partial row per task."""
    rank = F.struct(F.col("_when").isNotNull(), F.col("_when"), F.col("_change_id"))
    best = rows.withColumn("_rank", rank).groupBy("persona_sk").agg(
        F.max_by(F.struct(*_STATE_COLS[1:]), "_rank").alias("_b"))
    return best.select("persona_sk", *[F.col(f"_b.{c}").alias(c) for c in _STATE_COLS[1:]])


def merge_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge a batch of feed rows into a stored state; the change last in order wins."""
    return latest_state(state.unionByName(change_rows(changes)))


def current_state(spark: SparkSession, table_dir: str, base_dim: DataFrame) -> DataFrame:
    """Latest snapshot (or the original dimension) merged with the later change rows."""
    log = _read_log(spark, table_dir)
    snapshots = [r for r in log if r["kind"] == "snapshot"]
    last = snapshots[-1] if snapshots else None
    base = spark.read.parquet(last["path"]) if last else _initial_state(base_dim)
    since = last["batch_id"] if last else -1
    paths = [r["path"] for r in log if r["kind"] == "changes" and r["batch_id"] > since]
    if not paths:
        return base.select(*_STATE_COLS)
    changes = spark.read.parquet(*paths).select(*_STATE_COLS)
    return latest_state(base.select(*_STATE_COLS).unionByName(changes))


def start_person_upsert(spark: SparkSession, source_dir: str, feed_schema: T.StructType, base_dim: DataFrame,
                        table_dir: str, checkpoint_dir: str, files_per_trigger: int = 64,
                        compact_every: int = 16):
    """Start the streaming merge; returns the query (``availableNow`` trigger)."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        tag = f"b{batch_id:08d}-{uuid.uuid4().hex[:8]}"
        path = f"{table_dir}/changes/{tag}"
        change_rows(batch).write.mode("errorifexists").parquet(path)
        log = [(batch_id, "changes", path)]
        if compact_every and (batch_id + 1) % compact_every == 0:
            session.createDataFrame(log, _LOG_SCHEMA).write.mode("append").parquet(_log_path(table_dir))
            snapshot = f"{table_dir}/snapshot/{tag}"
            current_state(session, table_dir, base_dim).write.mode("errorifexists").parquet(snapshot)
            log = [(batch_id, "snapshot", snapshot)]
        session.createDataFrame(log, _LOG_SCHEMA).write.mode("append").parquet(_log_path(table_dir))

    feed = (spark.readStream.schema(feed_schema).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(source_dir))
    return (feed.writeStream.foreachBatch(merge_batch)
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def current_dimension(spark: SparkSession, table_dir: str, base_dim: DataFrame) -> DataFrame:
    """The person dimension as of the last committed batch (removed persons left out)."""
    state = current_state(spark, table_dir, base_dim)
    return state.where(~F.col("_deleted")).select(
        "persona_sk", *PERSON_ATTRS, F.col("_when").alias("changed_at"))

"""Restartable day-by-day loading of fact deliveries into a target table.

Each batch writes the deliveries of its pending days to a new folder and then appends
those days, with the folder, to the commit log. Nothing already written is
touched, so a month may arrive in any number of extracts. The table is read merge-on-read:
per ``persona_fact_sk`` the row with the latest ``fecha_carga`` across all
committed days, which is exactly what applying "replace when later" upserts
day by day produces. A restart reads the log and resumes at the first
uncommitted day; a folder that no log row names is never read.

Days are applied in order in batches of whole months, one Spark job per
batch, so years of deliveries take a handful of jobs. ``compact_target``
writes the merged result as a snapshot, after which reads merge only the later
batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ipmlens.functions.columns import utc_day
from ipmlens.plans.star import latest_per_key, spread
from ipmlens.spec import LOAD_TS, RECORD_KEY

_LOG_SCHEMA = T.StructType([T.StructField("load_day", T.DateType()), T.StructField("batch", T.LongType()),
                            T.StructField("path", T.StringType())])


def _log_path(target: str) -> str:
    return f"{target}/_committed_days"


def committed_days(spark: SparkSession, target: str) -> DataFrame:
    """Days recorded in the commit log (empty when nothing was applied yet)."""
    try:
        return spark.read.schema(_LOG_SCHEMA).parquet(_log_path(target))
    except Exception as err:  # the log folder does not exist before the first commit
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], _LOG_SCHEMA)
        raise


def apply_load_days(spark: SparkSession, deliveries: DataFrame, target: str,
                    months_per_batch: int = 12, stop_after_batches: int | None = None) -> int:
    """Apply every uncommitted load day of ``deliveries`` to ``target``, in day order.

    Returns the number of batches applied in this call. ``stop_after_batches``
    stops early, as a crash would.
    """
    staged = deliveries.withColumn("load_day", utc_day(LOAD_TS)).withColumn(
        "load_month", (F.year("load_day") * 100 + F.month("load_day")).cast("int"))
    done = committed_days(spark, target)
    # One row per calendar day: the list of pending days is small by nature.
    pending = [(r["load_month"], r["load_day"]) for r in
               staged.select("load_month", "load_day").distinct()
               .join(done.select("load_day"), "load_day", "left_anti")
               .orderBy("load_day").collect()]
    batch_no = done.agg(F.max("batch")).collect()[0][0] or 0
    months = sorted({m for m, _ in pending})
    applied = 0
    for i in range(0, len(months), months_per_batch):
        if stop_after_batches is not None and applied >= stop_after_batches:
            break
        batch_months = months[i:i + months_per_batch]
        days = [d for m, d in pending if m in set(batch_months)]
        part = staged.where(F.col("load_day").isin(days))
        # Within one day a record may be delivered twice; keep that day's latest.
        part = latest_per_key(spread(part), [RECORD_KEY, "load_day"], LOAD_TS)
        batch_no += 1
        path = f"{target}/data/b{batch_no:08d}-{uuid.uuid4().hex[:8]}"
        part.drop("load_month").write.parquet(path)
        log = spark.createDataFrame([(d, batch_no, path) for d in days], _LOG_SCHEMA)
        log.coalesce(1).write.mode("append").parquet(_log_path(target))
        applied += 1
    return applied


_SNAPSHOT_LOG_SCHEMA = T.StructType([T.StructField("batch", T.LongType()), T.StructField("path", T.StringType())])


def _snapshot_log_path(target: str) -> str:
    return f"{target}/_snapshots_log"


def _last_snapshot(spark: SparkSession, target: str):
    try:
        log = spark.read.schema(_SNAPSHOT_LOG_SCHEMA).parquet(_snapshot_log_path(target))
    except Exception as err:  # no snapshot written yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    rows = log.orderBy(F.col("batch").desc()).limit(1).collect()
    return rows[0] if rows else None


def _target_schema(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField("load_day", T.DateType())])


def read_target(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The target after all committed days: per record the latest delivery, with its load day.

    Reads the last compacted snapshot, if any, plus the batches committed after it.
    """
    log = committed_days(spark, target)
    snapshot = _last_snapshot(spark, target)
    if snapshot is not None:
        log = log.where(F.col("batch") > F.lit(snapshot["batch"]))
    # One folder per batch: a short list.
    folders = sorted(r["path"] for r in log.select("path").distinct().collect())
    if snapshot is not None:
        folders.append(snapshot["path"])
    cols = [*schema.fieldNames(), "load_day"]
    if not folders:
        return spark.createDataFrame([], _target_schema(schema)).select(*cols)
    data = spark.read.schema(_target_schema(schema)).parquet(*folders)
    return latest_per_key(spread(data), RECORD_KEY, LOAD_TS).select(*cols)


def compact_target(spark: SparkSession, target: str, schema: T.StructType) -> str:
    """Write the current target (one row per record) as a snapshot and record it.

    Later reads start from the snapshot and merge only the days committed
    after it. Older folders are kept; nothing is deleted.
    """
    batch = committed_days(spark, target).agg(F.max("batch")).collect()[0][0] or 0
    path = f"{target}/_snapshots/b{batch:08d}-{uuid.uuid4().hex[:8]}"
    read_target(spark, target, schema).write.mode("errorifexists").parquet(path)
    spark.createDataFrame([(batch, path)], _SNAPSHOT_LOG_SCHEMA).write.mode("append").parquet(
        _snapshot_log_path(target))
    return path

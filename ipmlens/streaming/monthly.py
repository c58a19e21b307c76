"""Running people and poor counts per survey month and zone from a stream of fact deliveries.

1. Deliveries arrive as Parquet files in a landing folder, in any order.
2. A delivery is late when it loads more than 60 days after the start of the
   UTC month that follows its survey; late deliveries go to a side table.
3. The columns needed of every other delivery are appended to a table, exactly
   once across restarts. No state and no watermark: whether a delivery counts depends on its own dates
   alone, never on what arrived before it.
4. Readers merge: the latest delivery of each record counts, once, in its own
   month and zone, so a correction that moves a survey leaves nothing behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ipmlens.functions.columns import late_delivery, pct_half_up, utc_month_key

COUNTED_SCHEMA = "persona_fact_sk long, fecha_carga timestamp, month int, zona_sk int, es_pobre_ipm int"


def start_monthly_poverty(spark: SparkSession, source_dir: str, schema: T.StructType, out_dir: str,
                          checkpoint_dir: str, grace_days: int = 60, files_per_trigger: int = 64):
    """Start the two streaming queries (late side table, counted deliveries); returns them.

    Both use ``availableNow`` triggers: they process what has landed and
    stop, and a restart with the same checkpoint continues where they stopped.
    """
    deliveries = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
                  .parquet(source_dir))
    late = late_delivery("fecha_encuesta", "fecha_carga", grace_days)
    counted = deliveries.where(~late).select(
        "persona_fact_sk", "fecha_carga", utc_month_key("fecha_encuesta").cast("int").alias("month"),
        "zona_sk", "es_pobre_ipm")

    def append(rows: DataFrame, name: str):
        return (rows.writeStream.format("parquet").outputMode("append").option("path", f"{out_dir}/{name}")
                .option("checkpointLocation", f"{checkpoint_dir}/{name}").trigger(availableNow=True).start())

    return append(deliveries.where(late), "late"), append(counted, "counted")


def monthly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current people and poor per survey month and zone, from each record's latest on-time delivery."""
    rows = spark.read.schema(COUNTED_SCHEMA).parquet(f"{out_dir}/counted")
    latest = rows.groupBy("persona_fact_sk").agg(
        F.max_by(F.struct("month", "zona_sk", "es_pobre_ipm"), "fecha_carga").alias("r")).select("r.*")
    return latest.groupBy("month", "zona_sk").agg(
        F.count("*").alias("people"), F.sum("es_pobre_ipm").cast("long").alias("poor"))


def monthly_trend(spark: SparkSession, out_dir: str) -> DataFrame:
    """``monthly_counts`` with the poverty rate of each month and zone."""
    counts = monthly_counts(spark, out_dir).withColumn("poor", F.coalesce("poor", F.lit(0)).cast("long"))
    return counts.withColumn("rate", pct_half_up("poor", "people"))


def late_deliveries(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{out_dir}/late")

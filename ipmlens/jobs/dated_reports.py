"""Report bundles saved by date, and what changed from one to another."""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ipmlens.jobs.batch import BUNDLE_SCHEMA, bundle_records, report_bundle
from ipmlens.plans.star import load_star
from ipmlens.session import result_dir
from ipmlens.sources.json_report import json_report_scan, json_report_sink
from ipmlens.sources.versions import current_version, publish
from ipmlens.spec import LOAD_TS, POOR_FLAG

#: The date whose reports the latest ones are compared with.
COMPARE_WITH = dt.date(2024, 1, 1)


def _folder(spark: SparkSession, base_dir: str, until: dt.date) -> str:
    return result_dir(spark, f"reports-{until:%Y-%m-%d}", base_dir)


def save_reports(spark: SparkSession, base_dir: str, until: dt.date) -> None:
    """Save the seven standard reports from the deliveries before ``until`` (00:00 UTC)."""
    star = load_star(spark, base_dir)
    midnight = int(dt.datetime(until.year, until.month, until.day, tzinfo=dt.timezone.utc).timestamp())
    star = dataclasses.replace(star, fact=star.fact.where(F.col(LOAD_TS) < F.timestamp_seconds(F.lit(midnight))))
    bundle = report_bundle(bundle_records(star).fillna(0, [POOR_FLAG]))
    publish(spark, _folder(spark, base_dir, until), lambda path: json_report_sink(bundle.coalesce(1), path))


def saved_reports(spark: SparkSession, base_dir: str, until: dt.date) -> DataFrame:
    """The reports saved for a date; ``FileNotFoundError`` when there are none."""
    schema = spark.createDataFrame([], BUNDLE_SCHEMA).schema
    return json_report_scan(spark, current_version(spark, _folder(spark, base_dir, until)), schema=schema)


def bundle_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every group of either bundle with its figures in both; groups without a name match each other."""
    keys = ["report", "key1", "key2"]

    def side(bundle: DataFrame, name: str) -> DataFrame:
        return bundle.select(*[F.col(k).alias(f"{name}_{k}") for k in keys], F.col("people").alias(f"people_{name}"),
                             F.col("rate").alias(f"rate_{name}"))

    same = [F.col(f"before_{k}").eqNullSafe(F.col(f"after_{k}")) for k in keys]
    both = side(before, "before").join(side(after, "after"), same, "full")
    status = F.when(F.col("before_report").isNull(), "new").when(F.col("after_report").isNull(), "gone")
    return both.select(
        *[F.coalesce(f"after_{k}", f"before_{k}").alias(k) for k in keys],
        "people_before", "people_after", "rate_before", "rate_after",
        F.round(F.col("rate_after") - F.col("rate_before"), 2).alias("rate_change"),
        status.otherwise("kept").alias("status"))


def report_bundle_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the reports as of ``COMPARE_WITH`` and as of now, then compare the saved figures."""
    newest = load_star(spark, base_dir).fact.agg(F.max(F.unix_seconds(LOAD_TS))).first()[0]
    today = COMPARE_WITH if newest is None else dt.datetime.fromtimestamp(newest, dt.timezone.utc).date()
    latest = max(today, COMPARE_WITH) + dt.timedelta(days=1)
    for until in (COMPARE_WITH, latest):
        save_reports(spark, base_dir, until)
    return bundle_changes(saved_reports(spark, base_dir, COMPARE_WITH), saved_reports(spark, base_dir, latest))

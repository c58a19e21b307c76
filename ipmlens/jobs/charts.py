"""The web application's data: every chart and headline report, saved as JSON documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ipmlens.jobs import web
from ipmlens.plans.star import load_star
from ipmlens.session import result_dir, work_dir
from ipmlens.sources.json_report import json_document_sink, json_report_scan
from ipmlens.sources.versions import publish

#: The reports and the columns that name their rows.
CHARTS = {
    web.group_distribution: ["position"],
    web.indicator_totals: ["codigo"],
    web.cluster_group_crosstab: ["cluster", "grupo_desc"],
    web.score_boxplot: ["grupo_desc"],
    web.indicator_correlation: ["codigo_a", "codigo_b"],
    web.top_activities_by_poor: ["rank"],
    web.cluster_indicator_means: ["cluster", "codigo"],
    web.top_municipality_scores: ["rank"],
    web.sex_group_crosstab: ["sexo", "grupo_desc"],
    web.cluster_stats: ["cluster"],
    web.zone_group_crosstab: ["zona_desc", "grupo_desc"],
    web.literacy_counts: ["alfabetismo"],
    web.headline_stats: [],
}


def long_form(report: DataFrame, name: str, keys: list[str]) -> DataFrame:
    """One row per report row and column outside ``keys``: ``report``, ``item``, ``measure``, ``value``, ``text``."""
    def cell(field: T.StructField) -> Column:
        text = isinstance(field.dataType, T.StringType)
        value, none = F.col(field.name), F.lit(None)
        return F.struct(F.lit(field.name).alias("measure"), (none if text else value).cast("double").alias("value"),
                        (value if text else none).cast("string").alias("text"))

    item = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
    cells = F.array(*[cell(f) for f in report.schema.fields if f.name not in keys])
    return report.select(F.lit(name).alias("report"), item.alias("item"), F.inline(cells))


def web_chart_bundle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the thirteen reports that the web application serves, each as one JSON document; return them in long form.

    The current records are written once, and all reports read them.
    """
    current = f"{work_dir(spark, 'current_records')}/fact"
    load_star(spark, base_dir).records().write.parquet(current)
    reports = {chart.__name__: (chart(spark, base_dir, current_fact=current), keys) for chart, keys in CHARTS.items()}

    def write(folder: str) -> None:
        for name, (report, keys) in reports.items():
            json_document_sink(report, f"{folder}/{name}", keys)

    path = publish(spark, result_dir(spark, "web_charts", base_dir), write)
    return reduce(DataFrame.unionByName, [
        long_form(json_report_scan(spark, f"{path}/{name}", schema=report.schema), name, keys)
        for name, (report, keys) in reports.items()])

"""Physical plans of the reports: no Python in the hot path, no cartesian products,
and only the needed fact columns read from Parquet."""

import contextlib
import datetime as dt
import io
import re

import pytest

from ipmlens.jobs import batch, web
from ipmlens.operators.quality import checked_fact
from ipmlens.plans import star as star_plans
from ipmlens.plans.star import load_star
from ipmlens.sources.tables import SCHEMAS, table_path

REPORTS = {
    "poverty_by_zone": batch.poverty_by_zone,
    "poverty_by_department": batch.poverty_by_department,
    "poverty_by_education": batch.poverty_by_education,
    "poverty_by_year": batch.poverty_by_year,
    "top_municipalities": batch.top_municipalities,
    "municipality_profile": web.municipality_profile,
    "indicator_profile": web.indicator_profile,
    "indicator_correlation": web.indicator_correlation,
    "group_profile": web.group_profile,
    "score_boxplot": web.score_boxplot,
    "deprivation_by_subclass": web.deprivation_by_subclass,
}


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_plan_has_no_python_and_no_cartesian(spark, sf0001, name):
    text = plan_text(REPORTS[name](spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plan contains {bad}"


def test_fact_scan_reads_only_needed_columns(spark, sf0001):
    text = plan_text(batch.poverty_by_zone(spark, sf0001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    fact = [s for s in schemas if "persona_fact_sk" in s]
    assert fact, text
    cols = {c.split(":")[0] for c in fact[0].split(",")}
    assert cols == {"persona_fact_sk", "zona_sk", "ipm_score", "es_pobre_ipm", "fecha_carga"}


def test_dedupe_limits_before_the_shuffle(spark, sf0001):
    text = plan_text(batch.poverty_by_zone(spark, sf0001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_fixed_dimensions_are_broadcast_and_person_is_not(spark, sf0001):
    # With size-based automatic broadcasting off, only our checked hints broadcast.
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(web.poverty_by_activity(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert text.count("BroadcastExchange") >= 3
    assert "SortMergeJoin" in text or "ShuffledHashJoin" in text


#: Reports that join the records with the person dimension.
PERSON_REPORTS = {
    "cluster_agreement": web.cluster_agreement,
    "cluster_group_crosstab": web.cluster_group_crosstab,
    "cluster_stats": web.cluster_stats,
    "correlation_by_segment": web.correlation_by_segment,
    "dataset_metadata": web.dataset_metadata,
    "deprivation_by_subclass": web.deprivation_by_subclass,
    "explorer_page_select": web.explorer_page_select,
    "explorer_sort_orders": web.explorer_sort_orders,
    "fact_validation_quarantine": lambda spark, folder: checked_fact(load_star(spark, folder)),
    "group_distribution": web.group_distribution,
    "group_profile": web.group_profile,
    "headline_display": web.headline_display,
    "headline_stats": web.headline_stats,
    "indicator_by_department": web.indicator_by_department,
    "indicator_correlation": web.indicator_correlation,
    "indicator_level_filter": web.indicator_level_filter,
    "indicator_profile": web.indicator_profile,
    "indicator_totals": web.indicator_totals,
    "indicator_zone_gap": web.indicator_zone_gap,
    "municipality_group_map": web.municipality_group_map,
    "municipality_name_search": web.municipality_name_search,
    "municipality_profile": web.municipality_profile,
    "municipality_rate_band": web.municipality_rate_band,
    "top_municipalities_coded": web.top_municipalities_coded,
}


@pytest.fixture(scope="module")
def one_row_tables(spark, tmp_path_factory) -> str:
    """Star tables of one made-up row each, so small that the planner would broadcast any of them."""
    folder = str(tmp_path_factory.mktemp("star"))
    values = {"int": 1, "bigint": 1, "double": 1.0, "string": "x", "timestamp": dt.datetime(2023, 1, 1)}
    for table, schema in SCHEMAS.items():
        row = tuple(values[f.dataType.simpleString()] for f in schema.fields)
        spark.createDataFrame([row], schema).write.parquet(table_path(folder, table))
    return folder


@pytest.mark.parametrize("name", sorted(PERSON_REPORTS))
def test_person_dimension_is_never_broadcast(spark, one_row_tables, name):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        PERSON_REPORTS[name](spark, one_row_tables).explain()
    assert re.findall(r"(\w+Join) \[persona_sk", out.getvalue()) == ["SortMergeJoin"]


def test_more_deliveries_make_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(star_plans, "ROWS_PER_TASK", 100)
    for n, tasks in ((1000, 10), (4000, 40)):
        rows = spark.range(n).selectExpr("id div 2 as persona_fact_sk", "id as fecha_carga")
        latest = star_plans.latest_per_key(star_plans.spread(rows), "persona_fact_sk", "fecha_carga")
        assert latest.rdd.getNumPartitions() == tasks
        assert sorted(r.fecha_carga for r in latest.collect()) == list(range(1, n, 2))

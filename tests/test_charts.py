"""The chart bundle: documents that a server can send, and rows equal to the reports'."""

import json

from ipmlens.jobs import charts, web


def test_bundle_rows_equal_the_reports(spark, sf0001):
    rows = charts.web_chart_bundle(spark, sf0001).collect()
    got = {(r.report, r.item, r.measure): r.text if r.value is None else r.value for r in rows}
    assert len(got) == len(rows) and len({r.report for r in rows}) == 13
    for r in web.indicator_totals(spark, sf0001).collect():
        assert (got["indicator_totals", r.codigo, "etiqueta"], got["indicator_totals", r.codigo, "total"]) == (r.etiqueta, r.total)
    head = web.headline_stats(spark, sf0001).first()
    assert {m: v for (n, _, m), v in got.items() if n == "headline_stats"} == head.asDict()

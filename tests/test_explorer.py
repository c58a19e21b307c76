"""The explorer's pages and sort orders, display figures and targeting, by their laws."""

import pytest

from ipmlens.jobs import web


@pytest.fixture(scope="module")
def pages(spark, sf001):
    return web.explorer_page_select(spark, sf001).collect()


def test_pages_follow_the_whole_list(spark, sf001, pages):
    whole = {r.position: r.municipio_sk for r in web.explorer_page(spark, sf001).collect()}
    asked = {n: [(r.page, r.position, r.municipio_sk) for r in pages if r.requested == n] for n in (2, 1000)}
    assert sorted(asked[2]) == [(2, p, whole[p]) for p in range(16, 31)]
    assert sorted(asked[1000]) == [(1, p, whole[p]) for p in range(1, 16)]  # past the end: page 1


def test_sort_orders_number_every_municipality_once(spark, sf001):
    rows = web.explorer_sort_orders(spark, sf001).collect()
    for column in ("by_rate_asc", "by_name", "by_people"):
        assert sorted(r[column] for r in rows) == list(range(1, len(rows) + 1))
    people = {r.municipio_sk: r.people for r in web.municipality_profile(spark, sf001).collect()}
    ordered = [people[r.municipio_sk] for r in sorted(rows, key=lambda r: r.by_people)]
    assert ordered == sorted(ordered, reverse=True)


def test_display_figures_read_back_as_the_headline_figures(spark, sf001):
    shown, figures = web.headline_display(spark, sf001).first(), web.headline_stats(spark, sf001).first()
    for name, text in shown.asDict().items():
        if name != "top_deprivation":
            assert float(text.replace(",", "").rstrip("%")) == figures[name]
    assert shown.top_deprivation == figures.top_deprivation and shown.pct_poor.endswith("%")


def test_targeting_counts_balance(spark, sf001):
    rows = web.targeting_errors(spark, sf001).collect()
    assert rows and all(r.poor - r.missed == r.targeted - r.leaked for r in rows)

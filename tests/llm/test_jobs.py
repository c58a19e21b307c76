from collections import Counter

from ipmlens.llm.jobs import personal_data_spans


def test_personal_data_counts_equal_the_spans(spark, sf001):
    rows = personal_data_spans(spark, sf001).collect()
    found = Counter()
    for r in rows:
        kinds = Counter(s.partition(":")[0] for s in r.spans.split(",") if s)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(kinds[k] for k in ("email", "ip", "card", "phone"))
        found += kinds
    assert min(found[k] for k in ("email", "ip", "card", "phone")) > 0

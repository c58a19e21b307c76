"""Places: misspelt names, neighbours and smoothed rates."""

import math
import random

from ipmlens.jobs import places as jobs
from ipmlens.operators import places


def test_planted_errors_are_found_and_doubtful_names_stay_open(spark):
    # Made-up places and misspelt names.
    dim = spark.createDataFrame([(1, "SAN JOSÉ", 10), (1, "SAN JUAN", 11), (1, "PEÑAFLOR", 12), (2, "SAN JOSÉ", 20)],
                                "cod_departamento int, clean_name string, cod_mpio int")
    asked = [(1, "SAN JOSE"), (1, "SAN JOZE"), (1, "PENAFLORR"), (1, "SAN JO"), (1, "OTRO LUGAR"), (3, "SAN JOSÉ"), (1, ""), (1, None)]
    names = spark.createDataFrame(asked, "cod_departamento int, clean_name string")
    got = {(r[0], r[1]): tuple(r)[2:] for r in places.resolve_names(names, dim, 4).collect()}
    assert got == {
        (1, "SAN JOSE"): (0, "exact", 10), (1, "SAN JOZE"): (1, "corrected", 10), (1, "PENAFLORR"): (1, "corrected", 12),
        (1, "SAN JO"): (2, "open", None), (1, "OTRO LUGAR"): (got[1, "OTRO LUGAR"][0], "open", None),
        (3, "SAN JOSÉ"): (None, "open", None), (1, ""): (8, "open", None), (1, None): (None, "open", None)}


def test_records_are_written_with_the_codes_found(spark, sf0001):
    names = jobs.place_name_resolution(spark, sf0001)
    folder = names.inputFiles()[0].rsplit("/names/", 1)[0]
    records = spark.read.parquet(f"{folder}/records")
    assert records.count() == records.select("num_ficha").distinct().count()
    assert records.where("name_status is null or (found_cod_mpio is null) <> (name_status = 'open')").count() == 0
    assert spark.read.parquet(f"{folder}/open_names").count() == names.where("status = 'open'").count()


def _neighbours(spark, points, k):
    table = spark.createDataFrame(points, "id int, latitud double, longitud double")
    out = {}
    for r in places.nearest_neighbours(table, "id", k).collect():
        out.setdefault(r[0], set()).add(r[1])
    return out


def test_neighbours_equal_brute_force_over_the_whole_globe(spark):
    rng = random.Random(5)
    points = [(i, rng.uniform(-89, 89), rng.uniform(-180, 180)) for i in range(60)]
    points += [(100 + i, 4 + rng.random(), -74 + rng.random()) for i in range(60)] + [(200, 4.5, -73.5), (201, 4.5, -73.5)]

    def distance(a, b):
        la, lo, lb, ob = map(math.radians, (*a[1:], *b[1:]))
        return math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lo - ob) / 2) ** 2

    want = {p[0]: {q[0] for q in sorted((q for q in points if q != p), key=lambda q: (distance(p, q), q[0]))[:5]} for p in points}
    assert _neighbours(spark, points, 5) == want


def test_few_places_are_all_neighbours(spark):
    assert _neighbours(spark, [(1, 0.0, 0.0), (2, 0.0, 180.0), (3, 89.0, 5.0)], 5) == {1: {2, 3}, 2: {1, 3}, 3: {1, 2}}
    assert _neighbours(spark, [(1, 0.0, 0.0)], 5) == {}


def test_smoothing_recovers_true_rates_better_than_raw_ones(spark):
    # Simulated municipalities: true rates vary around 40%, half of them have few records.
    rng = random.Random(11)
    truth, rows = {}, []
    for i in range(200):
        truth[i], people = rng.gauss(0.4, 0.08), 20 if i % 2 else 5000
        rows.append((i, 1, people, sum(rng.random() < truth[i] for _ in range(people))))
    counts = spark.createDataFrame(rows, "place int, region int, people long, poor long")
    out = places.smoothed_rates(counts, "place", "region").collect()
    error = {c: sum((r[c] / 100 - truth[r.place]) ** 2 for r in out) for c in ("rate", "smoothed_rate")}
    assert error["smoothed_rate"] < 0.5 * error["rate"]
    assert min(r.weight for r in out if r.people == 5000) > 0.95 > 0.6 > max(r.weight for r in out if r.people == 20)

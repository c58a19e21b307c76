"""Places: codes for misspelt names, neighbours on the map, and rates of small places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ipmlens.functions.text import unaccented
from ipmlens.plans.star import bounded_broadcast

#: A name is corrected when at most one in so many of its characters is wrong.
CHARACTERS_PER_ERROR = 5


def resolve_names(names: DataFrame, places: DataFrame, place_rows: int) -> DataFrame:
    """``names`` with the nearest place of their department: ``distance``, ``status`` and ``cod_mpio``.

    Both sides have ``cod_departamento`` and ``clean_name``; accents don't count. Every
    name is held against all places of its department, which arrive as one array,
    so no pair becomes a row. A tie between places, or more errors than
    ``CHARACTERS_PER_ERROR`` allows, leaves the name open.
    """
    candidates = places.select("cod_departamento", unaccented("clean_name").alias("name"), "cod_mpio").distinct()
    per_department = candidates.groupBy("cod_departamento").agg(
        F.collect_list(F.struct("name", "cod_mpio")).alias("_places"))
    plain = names.withColumn("_plain", unaccented("clean_name"))
    measured = plain.join(bounded_broadcast(per_department, place_rows), "cod_departamento", "left").withColumn(
        "_places", F.transform("_places", lambda p: F.struct(
            F.levenshtein("_plain", p["name"]).alias("distance"), p["cod_mpio"].alias("cod_mpio"))))
    nearest = measured.withColumn("distance", F.array_min(F.transform("_places", lambda p: p["distance"])))
    codes = F.array_distinct(F.transform(
        F.filter("_places", lambda p: p["distance"] == F.col("distance")), lambda p: p["cod_mpio"]))
    decided = (F.size(codes) == 1) & (F.col("distance") * CHARACTERS_PER_ERROR <= F.length("clean_name"))
    decided = F.coalesce(decided, F.lit(False))
    return nearest.select(
        *names.columns, "distance",
        F.when(~decided, "open").when(F.col("distance") == 0, "exact").otherwise("corrected").alias("status"),
        F.when(decided, codes[0]).alias("cod_mpio"))


# ------------------------------------------------------------------ neighbours

def _on_unit_sphere() -> list[Column]:
    lat, lon = F.radians("latitud"), F.radians("longitud")
    return [(F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")]


def nearest_neighbours(places: DataFrame, key: str, k: int, first_cell: float = 0.02) -> DataFrame:
    """The ``k`` nearest other places of every place (``key``, ``neighbour``), by great-circle distance.

    Places are points on a unit sphere in a grid of cubes. All points within one cube
    side lie in the 27 cubes around a place, so its neighbours are settled once
    the k-th is that close; for places still open the cubes double (the first
    side, 0.02, is about 130 km). Ties go to the smaller key; with fewer than
    ``k`` other places all of them are neighbours. ``places`` needs ``latitud`` and ``longitud``.
    """
    points = places.select(F.col(key).alias("id"), *_on_unit_sphere()).checkpoint()
    open_points, side, settled = points, first_cell, []
    while True:
        cell = [F.floor(F.col(c) / side) for c in "xyz"]
        around = [F.explode(F.array(*[F.lit(d) + cell[i] for d in (-1, 0, 1)])).alias(f"c{i}") for i in range(3)]
        asked = open_points.select("*", around[0]).select("*", around[1]).select("*", around[2])
        held = points.select(F.col("id").alias("neighbour"), *[F.col(c).alias(f"n{c}") for c in "xyz"],
                             *[cell[i].alias(f"c{i}") for i in range(3)])
        chord = sum(((F.col(c) - F.col(f"n{c}")) ** 2 for c in "xyz"), F.lit(0.0))
        nearest = Window.partitionBy("id").orderBy("distance", "neighbour")
        found = asked.join(held, ["c0", "c1", "c2"]).where("id != neighbour").select(
            "id", "neighbour", F.sqrt(chord).alias("distance")).withColumn(
            "place", F.row_number().over(nearest)).where(F.col("place") <= k)
        all_seen = side >= 2  # the whole sphere lies within reach
        near_enough = F.lit(True) if all_seen else F.col("distance") <= side
        done = found.groupBy("id").agg(F.count_if(near_enough).alias("n")).where(F.lit(all_seen) | (F.col("n") == k))
        settled.append(found.join(done, "id", "left_semi").select(F.col("id").alias(key), "neighbour").checkpoint())
        open_points = open_points.join(done, "id", "left_anti").checkpoint()
        if all_seen or open_points.isEmpty():
            break
        side *= 2
    out = settled[0]
    for part in settled[1:]:
        out = out.unionAll(part)
    return out


def local_moran(rates: DataFrame, neighbours: DataFrame, key: str) -> DataFrame:
    """How each place's ``rate`` compares with its neighbours': ``neighbour_rate``, ``local_moran``, ``moran``, ``pattern``.

    ``rates`` has one row per place, a number that a dimension bounds, so the means over
    all places are taken in one window. Places without a neighbour get nulls.
    """
    everywhere = Window.partitionBy()
    scaled = rates.select(
        key, "rate", F.avg("rate").over(everywhere).alias("_mean"), F.stddev_pop("rate").over(everywhere).alias("_sd"))
    scaled = scaled.withColumn("_z", F.try_divide(F.col("rate") - F.col("_mean"), F.col("_sd")))
    around = neighbours.join(scaled.select(F.col(key).alias("neighbour"), "rate", "_z"), "neighbour").groupBy(key).agg(
        F.avg("rate").alias("neighbour_rate"), F.avg("_z").alias("_around"))
    both = scaled.join(around, key, "left").withColumn("local_moran", F.col("_z") * F.col("_around"))

    def level(rate: str) -> Column:
        return F.when(F.col(rate) > F.col("_mean"), "high").when(F.col(rate).isNotNull(), "low")

    return both.select(
        key, "rate", "neighbour_rate", "local_moran", F.avg("local_moran").over(everywhere).alias("moran"),
        F.concat(level("rate"), F.lit("-"), level("neighbour_rate")).alias("pattern"))


# ------------------------------------------------------------------- shrinkage

def smoothed_rates(counts: DataFrame, key: str, region: str) -> DataFrame:
    """Empirical Bayes rates: each place's share of poor, drawn towards its region's by how few records it has.

    ``counts`` has one row per place with ``people`` and ``poor``. The true rates of a
    region's places are taken to vary around its mean by what the observed variance
    exceeds chance; a place keeps the part of its deviation that this
    variation explains. All rates are percentages.
    """
    n, inside = F.col("people"), Window.partitionBy(region)
    total = F.sum(n).over(inside)
    parts = counts.withColumn("_r", F.col("poor") / n).withColumn("_m", F.sum("poor").over(inside) / total)
    chance = F.col("_m") * (1 - F.col("_m"))
    spread = F.sum(n * (F.col("_r") - F.col("_m")) ** 2).over(inside) / total
    per_place = total / F.count("*").over(inside)
    parts = parts.withColumn("_a", F.greatest(F.lit(0.0), spread - chance / per_place))
    weight = F.when(F.col("_a") > 0, F.col("_a") / (F.col("_a") + chance / n)).otherwise(0.0)
    return parts.withColumn("weight", weight).select(
        key, "people", (100 * F.col("_r")).alias("rate"), (100 * F.col("_m")).alias("department_rate"), "weight",
        (100 * (F.col("_m") + F.col("weight") * (F.col("_r") - F.col("_m")))).alias("smoothed_rate"))

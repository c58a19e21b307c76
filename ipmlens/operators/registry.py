"""The person dimension and its change feed: merge (upsert) and version history.

A change row carries a person's full new record (ACTUALIZACION, INGRESO) or
removes the person (RETIRO). Repeated deliveries of one ``novedad_id`` are
identical and count once; the order of changes is (``fecha_novedad``,
``novedad_id``), never the arrival time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ipmlens.functions.columns import utc_day
from ipmlens.spec import CHANGE_INSERT, CHANGE_UPDATE

PERSON_ATTRS = ("sexo", "edad", "alfabetismo", "nivel_educativo", "cotiza_pension", "actividad_economica")


def _normalised_type(feed: DataFrame) -> DataFrame:
    return feed.withColumn("tipo_novedad", F.upper(F.trim("tipo_novedad")))


def normalised_feed(feed: DataFrame) -> DataFrame:
    """One row per ``novedad_id`` with ``tipo_novedad`` trimmed and upper-cased."""
    return _normalised_type(feed.dropDuplicates(["novedad_id"]))


def last_change_per_person(feed: DataFrame) -> DataFrame:
    """Per person, the change that comes last in (fecha_novedad, novedad_id) order.

    Written as a max over a struct whose first fields are the order: an
    aggregate that combines partial maxima on each map task, so a person with
    very many changes costs one partial row per task. Repeated deliveries are
    identical and cannot change a maximum, so they need not be dropped first.
    """
    order = F.struct("fecha_novedad", "novedad_id", "tipo_novedad", *PERSON_ATTRS)
    last = _normalised_type(feed).groupBy("persona_sk").agg(F.max(order).alias("_c"))
    return last.select("persona_sk", *[F.col(f"_c.{c}").alias(c) for c in
                                       ("fecha_novedad", "novedad_id", "tipo_novedad", *PERSON_ATTRS)])


def apply_changes(dim: DataFrame, feed: DataFrame) -> DataFrame:
    """The person dimension after the feed: last change wins, RETIRO removes the person.

    One full outer join on ``persona_sk`` between the dimension and the last
    change per person; both sides are keyed by person, so the join shuffles
    each side once and holds no group in memory. ``changed_at`` is the
    deciding change's ``fecha_novedad`` (null for untouched persons).
    """
    last = last_change_per_person(feed).select(
        "persona_sk", F.col("tipo_novedad").alias("_tipo"), F.col("fecha_novedad").alias("_when"),
        *[F.col(c).alias(f"_new_{c}") for c in PERSON_ATTRS])
    old = dim.select("persona_sk", *PERSON_ATTRS)
    j = old.join(last, "persona_sk", "full_outer")
    changed = F.col("_tipo").isNotNull()
    kept = j.where(~changed | F.col("_tipo").isin(CHANGE_UPDATE, CHANGE_INSERT))
    return kept.select(
        "persona_sk",
        *[F.when(changed, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in PERSON_ATTRS],
        F.when(changed, F.col("_when")).alias("changed_at"),
    )


def person_history(dim: DataFrame, feed: DataFrame) -> DataFrame:
    """Every version of each person with its validity interval.

    Version 0 is the dimension row (valid from null); each ACTUALIZACION or
    INGRESO adds the next version; every version ends at the person's next
    change of any type.

    A person's changes are split into day buckets so that no window holds
    all changes of one person: a small per-person window over the buckets
    gives each bucket its version offset and the time of the next bucket's
    first change, and the row-level window runs per (person, day).
    """
    changes = normalised_feed(feed).select(
        "persona_sk", F.lit(1).alias("_kind"), "tipo_novedad", "fecha_novedad", "novedad_id",
        *PERSON_ATTRS)
    base = dim.select(
        "persona_sk", F.lit(0).alias("_kind"), F.lit(None).cast("string").alias("tipo_novedad"),
        F.lit(None).cast("timestamp").alias("fecha_novedad"),
        F.lit(None).cast("long").alias("novedad_id"), *PERSON_ATTRS)
    adds = (F.col("_kind") == 1) & F.col("tipo_novedad").isin(CHANGE_UPDATE, CHANGE_INSERT)
    events = base.unionByName(changes).withColumn(
        "_bucket", F.when(F.col("_kind") == 0, F.lit(-1)).otherwise(F.unix_date(utc_day("fecha_novedad"))))
    events = events.withColumn("_add", F.when(adds, 1).otherwise(0))

    # One row per person and day with changes (plus the dimension row's bucket).
    buckets = events.groupBy("persona_sk", "_bucket").agg(
        F.sum("_add").alias("_bucket_adds"), F.min("fecha_novedad").alias("_first"))
    per_person = Window.partitionBy("persona_sk").orderBy("_bucket")
    buckets = buckets.select(
        "persona_sk", "_bucket",
        F.coalesce(F.sum("_bucket_adds").over(
            per_person.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lead("_first").over(per_person).alias("_next_first"))

    order = [F.col("_kind").asc(), F.col("fecha_novedad").asc(), F.col("novedad_id").asc()]
    in_bucket = Window.partitionBy("persona_sk", "_bucket").orderBy(*order)
    ev = events.join(buckets, ["persona_sk", "_bucket"]).select(
        "*",
        F.coalesce(F.lead("fecha_novedad").over(in_bucket), F.col("_next_first")).alias("valid_to"),
        (F.col("_offset") + F.sum("_add").over(
            in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))).alias("_version"),
    )
    versions = ev.where((F.col("_kind") == 0) | adds)
    return versions.select(
        "persona_sk",
        F.col("_version").cast("int").alias("version"),
        *PERSON_ATTRS,
        F.col("fecha_novedad").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def daily_change_counts(feed: DataFrame) -> DataFrame:
    """Changes and distinct persons per UTC day of ``fecha_novedad`` and change type."""
    f = normalised_feed(feed)
    return f.groupBy(utc_day("fecha_novedad").alias("day"), "tipo_novedad").agg(
        F.count_distinct("novedad_id").alias("changes"),
        F.count_distinct("persona_sk").alias("persons"),
    )


__all__ = ["apply_changes", "person_history", "daily_change_counts", "last_change_per_person",
           "normalised_feed", "PERSON_ATTRS"]

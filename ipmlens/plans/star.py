"""The person-record star: loading, current records and the joined record sets.

Every report starts from one of three record sets:

* ``current_records``: per ``persona_fact_sk`` the delivery with the latest
  ``fecha_carga`` (repeated and corrected deliveries collapse to one row);
* ``left_records``: current records left-joined to the chosen dimensions, so
  orphan or null keys keep the record with null attributes;
* ``matched_records``: current records kept only when person, place, class
  and zone all resolve (inner joins), as the web reports count them.

Join strategy. The place, class, zone and time dimensions are small and of
fixed size; they are broadcast, but only after their row counts were checked
against ``BROADCAST_ROW_LIMIT`` (otherwise the planner's shuffle join is kept).
The person dimension grows with the registry and is never broadcast: it is
joined by a shuffle on ``persona_sk``, where adaptive execution splits a hot
key. Only the dimensions a report reads are joined, because an unused left
join is not removed by the optimizer.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ipmlens.sources.tables import read_table
from ipmlens.spec import BROADCAST_ROW_LIMIT, LOAD_TS, RECORD_KEY

# Dimension name -> (join key, attributes it contributes).
DIMENSIONS: dict[str, tuple[str, tuple[str, ...]]] = {
    "municipio": (
        "municipio_sk",
        ("nom_municipio", "nom_departamento", "cod_mpio", "cod_departamento", "tipo_entidad",
         "longitud", "latitud"),
    ),
    "persona": (
        "persona_sk",
        ("sexo", "edad", "grupo_edad", "alfabetismo", "nivel_educativo", "cotiza_pension",
         "actividad_economica"),
    ),
    "clasificacion": (
        "clasificacion_sk",
        ("grupo_cod", "clasificacion_cod", "nivel", "grupo_desc", "clasificacion_desc"),
    ),
    "zona": ("zona_sk", ("zona_cod", "zona_desc", "tipo")),
    "tiempo": ("tiempo_sk", ("anio", "mes", "trimestre")),
}

# Dimensions whose size does not grow with the registry.
FIXED_DIMENSIONS = ("municipio", "clasificacion", "zona", "tiempo")

# Checked row counts of the fixed dimensions, per (application, table folder).
# These tables are small reference tables; counting them once per session
# keeps the size check from adding a job to every report.
_FIXED_ROWS_CACHE: dict[tuple[str, str], dict[str, int]] = {}
#: Whole fact rows that one task holds at a time when they are compared by record.
ROWS_PER_TASK = 500_000
MATCHED_DIMENSIONS = ("persona", "municipio", "clasificacion", "zona")


def spread(rows: DataFrame, key: str = RECORD_KEY) -> DataFrame:
    """``rows`` dealt by ``key`` over more tasks the more there are, about ``ROWS_PER_TASK`` to each.

    Comparing or merging the rows of a key then needs no further shuffle, and a task's memory does
    not grow with the table. Rows that fit one task are left as they are.
    """
    tasks = -(-rows.count() // ROWS_PER_TASK)
    return rows.repartition(tasks, key) if tasks > 1 else rows


def latest_per_key(df: DataFrame, key: str | list[str], order_col: str) -> DataFrame:
    """Keep, per key, the row with the greatest ``order_col``.

    A ``row_number() = 1`` filter: Spark plans it as a group limit applied on
    each map task before the shuffle and again after it, so repeated
    deliveries are dropped before they cross the network. Rows tied on the
    order column must be identical copies for the result to be deterministic.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_records(fact: DataFrame) -> DataFrame:
    """Per ``persona_fact_sk``, the delivery with the latest ``fecha_carga``."""
    return latest_per_key(fact, RECORD_KEY, LOAD_TS)


def dedupe_dimension(dim: DataFrame, key: str, order_col: str | None = None) -> DataFrame:
    """One row per key of a dimension.

    With ``order_col`` the row with its greatest value wins; without it the
    repeated keys must be identical copies, and any copy is kept.
    """
    if order_col is not None:
        return latest_per_key(dim, key, order_col)
    return dim.dropDuplicates([key])


def bounded_broadcast(df: DataFrame, rows: int | None, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` when its checked row count is within ``limit``; else leave the
    join strategy to the planner (sort-merge or shuffle-hash)."""
    if rows is not None and rows <= limit:
        return F.broadcast(df)
    return df


def shuffled(persons: DataFrame) -> DataFrame:
    """``persons``, a side of a join that grows with the registry, so that it is never broadcast.

    A few narrow columns of a large dimension look small to the planner, as it judges by
    the compressed file; the broadcast table then takes many times that in memory.
    """
    return persons.hint("merge")


@dataclass
class Star:
    """The star tables of one registry snapshot."""

    fact: DataFrame
    persona: DataFrame
    municipio: DataFrame
    clasificacion: DataFrame
    zona: DataFrame
    tiempo: DataFrame
    catalogue: DataFrame | None = None
    current: DataFrame | None = None
    _rows: dict[str, int] | None = field(default=None, repr=False)
    cache_key: tuple[str, str] | None = field(default=None, repr=False)

    def dim(self, name: str) -> DataFrame:
        df = getattr(self, name)
        if name == "tiempo":
            df = dedupe_dimension(df, "tiempo_sk")
        return df

    def fixed_dimension_rows(self) -> dict[str, int]:
        """Row counts of the fixed-size dimensions, checked once with a single job."""
        if self._rows is None and self.cache_key is not None:
            cached = _FIXED_ROWS_CACHE.get(self.cache_key)
            if cached is not None and (self.catalogue is None or "catalogue" in cached):
                self._rows = cached
        if self._rows is None:
            names = list(FIXED_DIMENSIONS) + (["catalogue"] if self.catalogue is not None else [])
            parts = [self.dim(n).select(F.lit(n).alias("dim")) for n in names]
            union = parts[0]
            for p in parts[1:]:
                union = union.unionAll(p)
            row = union.agg(*[F.count_if(F.col("dim") == n).alias(n) for n in names]).collect()[0]
            self._rows = {n: int(row[n]) for n in names}
            if self.cache_key is not None:
                _FIXED_ROWS_CACHE[self.cache_key] = self._rows
        return self._rows

    def join_side(self, name: str, attrs: Iterable[str] | None = None) -> DataFrame:
        key, default_attrs = DIMENSIONS[name]
        cols = [key, *(attrs if attrs is not None else default_attrs)]
        side = self.dim(name).select(*cols)
        if name in FIXED_DIMENSIONS:
            return bounded_broadcast(side, self.fixed_dimension_rows()[name])
        return shuffled(side)

    def catalogue_side(self) -> DataFrame:
        """The indicator catalogue, broadcast after its row count is checked."""
        if self.catalogue is None:
            raise ValueError("the star was loaded without the indicator catalogue")
        return bounded_broadcast(self.catalogue, self.fixed_dimension_rows()["catalogue"])

    def records(self) -> DataFrame:
        """Current records: the materialised current fact when one was given, else the
        latest delivery per record computed from the raw fact."""
        if self.current is not None:
            return self.current
        return current_records(self.fact)

    def left_records(self, dims: Iterable[str], attrs: dict[str, Iterable[str]] | None = None,
                     records: DataFrame | None = None) -> DataFrame:
        """Current records left-joined to ``dims``; orphans keep null attributes."""
        df = records if records is not None else self.records()
        for name in dims:
            key = DIMENSIONS[name][0]
            df = df.join(self.join_side(name, (attrs or {}).get(name)), key, "left")
        return df

    def matched_records(self, attrs: dict[str, Iterable[str]] | None = None,
                        extra_left: Iterable[str] = (),
                        records: DataFrame | None = None) -> DataFrame:
        """Current records whose person, place, class and zone keys all resolve,
        optionally left-joined to further dimensions (``extra_left``)."""
        df = records if records is not None else self.records()
        # Fixed dimensions first: their broadcast joins drop unmatched records
        # before the one shuffle join, on the person key.
        for name in ("municipio", "clasificacion", "zona", "persona"):
            key = DIMENSIONS[name][0]
            df = df.join(self.join_side(name, (attrs or {}).get(name)), key, "inner")
        for name in extra_left:
            key = DIMENSIONS[name][0]
            df = df.join(self.join_side(name, (attrs or {}).get(name)), key, "left")
        return df


def load_star(spark: SparkSession, base_dir: str, with_catalogue: bool = False,
              current_fact: str | None = None) -> Star:
    """Load the star tables stored as ``<base_dir>/<table>.parquet``.

    ``current_fact`` names a table already holding one current row per record
    (as written by the deduplication job); reports then read it directly and
    skip the per-report deduplication shuffle.
    """
    current = None
    if current_fact is not None:
        current = spark.read.schema(read_table(spark, base_dir, "fact_caracteristicas").schema).parquet(current_fact)
    return Star(
        fact=read_table(spark, base_dir, "fact_caracteristicas"),
        persona=read_table(spark, base_dir, "dim_persona"),
        municipio=read_table(spark, base_dir, "dim_municipio"),
        clasificacion=read_table(spark, base_dir, "dim_clasificacion"),
        zona=read_table(spark, base_dir, "dim_zona"),
        tiempo=read_table(spark, base_dir, "dim_tiempo"),
        catalogue=read_table(spark, base_dir, "cat_indicadores") if with_catalogue else None,
        current=current,
        cache_key=(spark.sparkContext.applicationId, base_dir.rstrip("/")),
    )

"""Import of the star from CSV files, so that every report can run on them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ipmlens.session import result_dir
from ipmlens.sources.csv import MISFIT, checked_csv_scan
from ipmlens.sources.tables import SCHEMAS, read_table, table_path
from ipmlens.sources.versions import current_version, publish

STAR_TABLES = ("fact_caracteristicas", "dim_persona", "dim_municipio", "dim_clasificacion", "dim_zona", "dim_tiempo")


def import_star(spark: SparkSession, csv_dir: str) -> str:
    """Load ``<csv_dir>/<table>.csv`` into typed tables and publish them; returns their folder.

    The folder works as the table folder of every report. Lines that do not fit the
    declared columns are kept out of the tables and written to
    ``<table>_misfits.parquet`` beside them; files without such lines are read once.
    """
    def write(folder: str) -> None:
        for table in STAR_TABLES:
            lines = checked_csv_scan(spark, csv_dir, table)
            seen = Observation()
            fitting = lines.observe(seen, F.count(MISFIT).alias("misfits")).where(F.col(MISFIT).isNull())
            fitting.drop(MISFIT).write.parquet(table_path(folder, table))
            if seen.get["misfits"]:
                lines.where(F.col(MISFIT).isNotNull()).write.parquet(table_path(folder, f"{table}_misfits"))

    return publish(spark, result_dir(spark, "star", csv_dir), write)


def imported_star(spark: SparkSession, csv_dir: str) -> str:
    """Folder of the tables last imported from ``csv_dir``; ``FileNotFoundError`` when there are none."""
    return current_version(spark, result_dir(spark, "star", csv_dir))


def table_profile(rows: DataFrame, table: str) -> DataFrame:
    """Rows, nulls and value range of every column of a table, from one pass over it."""
    measures, columns = [F.count("*").alias("rows")], []
    for i, field in enumerate(rows.schema.fields):
        value = F.col(field.name)
        if isinstance(field.dataType, T.TimestampType):
            value = F.unix_micros(value)
        measures += [F.count(value).alias(f"known{i}"), F.min(value).alias(f"min{i}"), F.max(value).alias(f"max{i}")]
        is_text = isinstance(field.dataType, T.StringType)
        low, high, none = F.col(f"min{i}"), F.col(f"max{i}"), F.lit(None)
        columns.append(F.struct(
            F.lit(table).alias("table_name"), F.lit(field.name).alias("column_name"), F.col("rows"),
            (F.col("rows") - F.col(f"known{i}")).alias("nulls"),
            (low if is_text else none).cast("string").alias("min_text"),
            (high if is_text else none).cast("string").alias("max_text"),
            (none if is_text else low).cast("double").alias("min_number"),
            (none if is_text else high).cast("double").alias("max_number")))
    return rows.agg(*measures).select(F.inline(F.array(*columns)))


def star_csv_import(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Import the star from CSV files and describe every column of what was loaded."""
    folder = import_star(spark, csv_dir)
    return reduce(DataFrame.unionByName, [
        table_profile(read_table(spark, folder, table).select(*SCHEMAS[table].names), table) for table in STAR_TABLES])

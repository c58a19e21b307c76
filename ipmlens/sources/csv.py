"""Header CSV tables, as the registry's source extracts are delivered.

Spark strips a UTF-8 byte-order mark from the header. Empty fields become
null; the text ``NA`` stays text unless it is given as ``null_value``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ipmlens.sources.tables import SCHEMAS

#: Column of ``checked_csv_scan`` with the text of a line that does not fit the declared columns.
MISFIT = "_misfit"
_EMPTY = "\u0001"


def csv_scan(spark: SparkSession, base_dir: str, table: str, schema: T.StructType | None = None,
             infer: bool = False, null_value: str | None = None) -> DataFrame:
    """Read ``<base_dir>/<table>.csv``.

    The declared schema of the table is used when there is one (no inference
    pass over the file); ``infer=True`` infers types instead.
    """
    reader = spark.read.option("header", True).option("encoding", "UTF-8").option("mode", "FAILFAST")
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    declared = schema if schema is not None else SCHEMAS.get(table)
    if declared is not None and not infer:
        reader = reader.schema(declared)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(f"{base_dir.rstrip('/')}/{table}.csv")


def csv_sink(df: DataFrame, path: str) -> None:
    """Write a header CSV folder (UTF-8) at a path of this run."""
    df.write.mode("errorifexists").option("header", True).option("encoding", "UTF-8").csv(path)


def checked_csv_scan(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Read ``<base_dir>/<table>.csv`` with its declared columns and ``MISFIT``, null where a line fits.

    Text stays as it is, line breaks and outer spaces included; a quoted empty
    field is an empty text, a bare one is null. As text may span lines, a file is
    read by one task: deliver large tables as folders of many files.
    """
    declared = SCHEMAS[table].fields
    reader = spark.read.schema(T.StructType([*declared, T.StructField(MISFIT, T.StringType())])).options(
        header=True, encoding="UTF-8", mode="PERMISSIVE", columnNameOfCorruptRecord=MISFIT, multiLine=True,
        lineSep="\n", escape='"', emptyValue=_EMPTY)
    texts = {f.name: F.when(F.col(f.name) == _EMPTY, "").otherwise(F.col(f.name))
             for f in declared if isinstance(f.dataType, T.StringType)}
    lines = reader.csv(f"{base_dir.rstrip('/')}/{table}.csv")
    return lines.withColumns(texts) if texts else lines

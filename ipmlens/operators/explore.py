"""Explorer operations over small report tables: sort modes, filters, labels and formatting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ipmlens.functions.columns import col_of, rate_band, spanish_sort_key

SORT_MODES = ("rate_desc", "rate_asc", "name", "population")


def explorer_sort(df: DataFrame, mode: str, rate: str = "rate", name: str = "nom_municipio",
                  population: str = "people", key: str = "municipio_sk") -> DataFrame:
    """Order the municipality table by rate (either way), Spanish name order, or population."""
    tie = [F.col(key).asc()]
    if mode == "rate_desc":
        order = [F.col(rate).desc_nulls_last(), spanish_sort_key(name).asc()]
    elif mode == "rate_asc":
        order = [F.col(rate).asc_nulls_last(), spanish_sort_key(name).asc()]
    elif mode == "name":
        order = [spanish_sort_key(name).asc()]
    elif mode == "population":
        order = [F.col(population).desc_nulls_last(), spanish_sort_key(name).asc()]
    else:
        raise ValueError(f"unknown sort mode {mode!r}; one of {SORT_MODES}")
    return df.orderBy(*order, *tie)


def indicator_filter(levels: DataFrame, level: str | None = None, dimension: str | None = None) -> DataFrame:
    """Indicators of one prevalence level and, optionally, one dimension; None keeps all."""
    out = levels
    if level is not None:
        out = out.where(F.col("level") == level)
    if dimension is not None:
        out = out.where(F.col("dimension") == dimension)
    return out


def indicator_labels(df: DataFrame, catalogue: DataFrame, code_col: str = "codigo",
                     label_col: str = "etiqueta") -> DataFrame:
    """Attach the catalogue label to each indicator code.

    Pass the catalogue as a size-checked side (``Star.catalogue_side``) to have it broadcast.
    """
    labels = catalogue.select(F.col("codigo").alias(code_col), F.col("etiqueta").alias(label_col))
    return df.join(labels, code_col, "left")


def sliced(records: DataFrame, filters: dict[str, Sequence]) -> DataFrame:
    """Keep records whose columns take one of the given values (e.g. zone, group, segment)."""
    out = records
    for column, values in filters.items():
        out = out.where(F.col(column).isin(list(values)))
    return out


def format_measure(c: Column | str, style: str, digits: int = 1) -> Column:
    """Text for display.

    * ``count``: thousands with commas, ``315,612``
    * ``percent``: one decimal and a percent sign, ``59.0%``
    * ``decimal``: two decimals, ``3.31``
    * ``es_count``: Colombian grouping with dots, ``315.612``
    """
    x = col_of(c)
    if style == "count":
        text = F.format_number(x, 0)
    elif style == "percent":
        text = F.concat(F.format_string(f"%.{digits}f", x), F.lit("%"))
    elif style == "decimal":
        text = F.format_string("%.2f", x)
    elif style == "es_count":
        text = F.translate(F.format_number(x, 0), ",", ".")
    else:
        raise ValueError(f"unknown format style {style!r}")
    return F.when(x.isNotNull(), text)


def exclude_placeholder(df: DataFrame, col: str, value: str) -> DataFrame:
    """Drop rows whose ``col``, trimmed and ignoring case, equals ``value`` (an uncoded place)."""
    return df.where(~F.coalesce(F.lower(F.trim(F.col(col))) == value.strip().lower(), F.lit(False)))


def segment_values(df: DataFrame, key: str, value, measure: str, id_col: str | None = None) -> DataFrame:
    """The non-null ``measure`` values of one segment (``key == value``)."""
    cols = ([id_col] if id_col else []) + [measure]
    return df.where((F.col(key) == F.lit(value)) & F.col(measure).isNotNull()).select(*cols)


def name_search(df: DataFrame, col: str, text: str) -> DataFrame:
    """Rows whose lower-cased ``col`` contains the lower-cased text literally; accents are not
    folded, and an empty text keeps every row."""
    if not text:
        return df
    return df.where(F.lower(F.col(col)).contains(text.lower()))


def rate_band_filter(df: DataFrame, col: str, band: str | None) -> DataFrame:
    """Rows in one filter band of ``col`` (high > 80, medium 50..80, low < 50); None keeps all."""
    if band is None:
        return df
    return df.where(rate_band(col) == band)


def report_columns(report: DataFrame, columns: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """A small report as one row of column lists (one array per column, rows in ``order``).

    Only for aggregated reports: all of their rows end up in one row.
    """
    keyed = report.select(F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(order)]).alias("_k"),
                          F.struct(*columns).alias("_r"))
    rows = keyed.agg(F.sort_array(F.collect_list(F.struct("_k", "_r"))).alias("_all"))
    def field(name: str):
        return lambda x: x["_r"][name]

    return rows.select(*[F.transform("_all", field(c)).alias(c) for c in columns])


def labelled_matrix(long: DataFrame, row_col: str, col_col: str, value_col: str,
                    col_values: Sequence[str] | None = None) -> DataFrame:
    """Long (row, column, value) cells as a matrix: one row per row label, one column per
    column label (a pivot; the labels come from a small report)."""
    grouped = long.groupBy(row_col)
    pivoted = grouped.pivot(col_col, list(col_values)) if col_values is not None else grouped.pivot(col_col)
    return pivoted.agg(F.first(value_col))

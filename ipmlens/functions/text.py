"""Text normalisation that Spark SQL has no built-in for.

Unicode composition (NFC) is done by an Arrow-batched pandas UDF. Reports
apply it after a first aggregation, so it only ever sees the few distinct
spellings of a column, never one call per record.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from ipmlens.functions.columns import col_of


@pandas_udf(StringType())
def _nfc(values: pd.Series) -> pd.Series:
    return values.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else s)


def nfc(c: Column | str) -> Column:
    """Unicode composed form (NFC) of a text column."""
    return _nfc(col_of(c))


@pandas_udf(StringType())
def _unaccented(values: pd.Series) -> pd.Series:
    def plain(s):
        if not isinstance(s, str):
            return None
        return "".join(ch for ch in unicodedata.normalize("NFD", s) if not unicodedata.combining(ch))
    return values.map(plain)


def unaccented(c: Column | str) -> Column:
    """Text without accents and other marks on its letters: 'Á' becomes 'A' and 'Ñ' becomes 'N'."""
    return _unaccented(col_of(c))


def normalised_answer(c: Column | str) -> Column:
    """Trimmed, composed and upper-cased answer, so 'Sí', 'SÍ' and a decomposed 'Sí' agree."""
    return F.upper(nfc(F.trim(col_of(c))))


def collapse_spaces(c: Column | str) -> Column:
    """Trim and collapse inner white-space runs to one space."""
    return F.trim(F.regexp_replace(col_of(c), r"\s+", " "))

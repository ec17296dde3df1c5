"""Text normalisation for matching free-form product names against the catalog."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _nfc(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


def nfc(text: Column) -> Column:
    """Unicode NFC form of the text (Arrow-batched; apply it to distinct values, not to facts)."""
    return _nfc(text)


def product_key(text: Column) -> Column:
    """Catalog lookup key of a product text: NFC, surrounding white space removed, lower case."""
    return F.lower(F.regexp_replace(nfc(text), r"(?U)^\s+|\s+$", ""))

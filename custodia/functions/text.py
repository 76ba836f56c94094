"""Text normalisation used to find values stored in several spellings."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def normalized(value: str | None) -> str | None:
    """The normal form of one value, see :func:`normal_form`."""
    if value is None:
        return None
    return unicodedata.normalize("NFC", value).strip().lower()


@F.pandas_udf(StringType())
def _normal_form_udf(values: pd.Series) -> pd.Series:
    return values.map(normalized, na_action="ignore")


def normal_form(column: Column) -> Column:
    """Unicode NFC form, surrounding white space removed, then full lower-case mapping.

    Spark has no built-in Unicode normalisation, so this is an Arrow-batched
    pandas UDF; callers apply it to distinct values, not to every row.
    """
    return _normal_form_udf(column)

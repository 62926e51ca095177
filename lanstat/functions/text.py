"""Unicode normalization for comparing printed names.

Spark SQL has no Unicode normalization function, so NFC is applied in an
Arrow-batched pandas UDF.  It only ever runs on a column of distinct
labels, never on fact rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def nfc_stripped(s: pd.Series) -> pd.Series:
    """Unicode NFC form with surrounding white space removed (NULL stays NULL)."""
    return s.map(lambda x: None if x is None else unicodedata.normalize("NFC", x).strip())


def comparable_name(c: Column | str) -> Column:
    return nfc_stripped(F.col(c) if isinstance(c, str) else c)

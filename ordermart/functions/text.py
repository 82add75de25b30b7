"""Text helpers for review messages.

Words are maximal runs of Unicode letters and digits after NFC
normalization and lower-casing.  Spark has no Unicode normalization
function, so NFC runs in an Arrow-batched pandas UDF (one call per batch of
rows, not per row); lower-casing and word splitting stay in the JVM.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

WORD_PATTERN = r"[\p{L}\p{N}]+"


@pandas_udf(StringType())
def nfc(texts: pd.Series) -> pd.Series:
    """Unicode NFC form of each string (NULL stays NULL)."""
    return texts.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else None)


def normalized_words(text: Column) -> Column:
    """Array of lower-cased NFC words of ``text``."""
    return F.regexp_extract_all(F.lower(nfc(text)), F.lit(WORD_PATTERN), 0)

"""Missing-value tokens in exported text data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Text values the exports use for a missing value (the usual CSV reader
#: defaults); matched exactly, case-sensitive, without trimming.
MISSING_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
                  "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")


def null_tokens(df: DataFrame, tokens: Sequence[str] = MISSING_TOKENS, skip: Sequence[str] = ()) -> DataFrame:
    """Replace missing-value tokens with null in every string column not in ``skip``."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType) and field.name not in skip:
            c = F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c).alias(field.name)
        cols.append(c)
    return df.select(*cols)

"""Text labels for reports and charts."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def correlation_strength(r: Column | str) -> Column:
    """'weak' for |r| < 0.3, 'moderate' for |r| < 0.7, else 'strong'; null for null r."""
    c = _col(r)
    return (
        F.when(c.isNull() | F.isnan(c), F.lit(None).cast("string"))
        .when(F.abs(c) < 0.3, "weak")
        .when(F.abs(c) < 0.7, "moderate")
        .otherwise("strong")
    )


def _fixed(values: pd.Series, decimals: pd.Series) -> pd.Series:
    # Python's float formatting rounds the exact binary value half to even,
    # which the JVM formatter does not (it rounds the shortest decimal form up).
    out = []
    for v, d in zip(values, decimals):
        if v is None or pd.isna(v) or d is None or pd.isna(d):
            out.append(None)
        else:
            out.append(f"{float(v):.{int(d)}f}")
    return pd.Series(out, dtype=object)


_fixed_udf = F.pandas_udf(_fixed, T.StringType())


def fixed_decimals_label(value: Column | str, decimals: int, suffix: str) -> Column:
    """``value`` written with ``decimals`` decimals and ``suffix`` appended.

    The exact binary value is rounded half to even (1.25 -> '1.2'), and a value
    rounding to zero from below keeps its sign ('-0.0').  Used on small result
    tables only, so the Arrow round trip is cheap.
    """
    text = _fixed_udf(_col(value).cast("double"), F.lit(decimals))
    return F.when(text.isNotNull(), F.concat(text, F.lit(suffix)))

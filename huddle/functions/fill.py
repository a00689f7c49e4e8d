"""Zero-fill of missing statistics, with columns chosen by type."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Key columns that keep their missing values: a missing season or week is not zero.
PROTECTED_COLUMNS = ("season", "week", "games")


def fill_columns(df: DataFrame, protected: Iterable[str] = PROTECTED_COLUMNS) -> list[str]:
    """Numeric columns of ``df`` whose name is not protected (exact, case-sensitive)."""
    keep = set(protected)
    return [
        f.name for f in df.schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name not in keep
    ]


def zero_fill(df: DataFrame, protected: Iterable[str] = PROTECTED_COLUMNS) -> DataFrame:
    """Replace null and NaN with zero in every unprotected numeric column.

    Infinities and every other value stay. String, boolean, date and timestamp
    columns are left alone. The fill is one projection, so it fuses into the
    surrounding stage.
    """
    targets = set(fill_columns(df, protected))
    if not targets:
        return df
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.name in targets:
            if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
                c = F.coalesce(F.nanvl(c, F.lit(None).cast(f.dataType)), F.lit(0).cast(f.dataType))
            else:
                c = F.coalesce(c, F.lit(0).cast(f.dataType))
            c = c.alias(f.name)
        out.append(c)
    return df.select(*out)

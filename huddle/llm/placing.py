"""Number rows and add up sizes in a fixed order, without one task per key.

The rows of a key are dealt into slices by a hash. Totals per slice give each
slice its start, and only the rows of one slice are ordered together, so a key
that holds a large share of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_ROWS = 50_000


def with_running_totals(rows: DataFrame, key: str, order: list[str], totals: dict[str, Column],
                        n_rows: int, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Add, for each entry of ``totals``, the sum of its value over the key's earlier rows.

    The order is by a hash of the ``order`` columns and then by those columns,
    the same in every run. Rows that are equal in them follow each other in any
    order. ``key`` must not be null.
    """
    rows = rows.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(max(1, -(-n_rows // slice_rows)))))
    starts = rows.groupBy(key, "_slice").agg(*(F.sum(v).alias(f"_sum_{n}") for n, v in totals.items()))
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select(F.col(key).alias("_key"), F.col("_slice").alias("_start_slice"), *(
        F.coalesce(F.sum(f"_sum_{n}").over(earlier), F.lit(0)).alias(f"_start_{n}") for n in totals))
    within = Window.partitionBy(key, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    joined = rows.join(starts, (F.col(key) == F.col("_key")) & (F.col("_slice") == F.col("_start_slice")))
    return joined.withColumns({
        n: F.col(f"_start_{n}") + F.coalesce(F.sum(v).over(within), F.lit(0)) for n, v in totals.items()
    }).drop("_slice", "_key", "_start_slice", *(f"_start_{n}" for n in totals))

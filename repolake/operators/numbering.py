"""Consecutive row numbers in a global order, without funnelling rows through one task.

``row_number()`` over a window with no partition moves every row to a single
task. Instead the rows are range-partitioned and sorted by the order key,
tagged with ``monotonically_increasing_id`` (partition index in the upper bits,
position in the lower 33 bits), and frozen with a reliable checkpoint so that a
recomputation cannot re-partition them. Per-partition counts -- one row per
partition -- then give each partition's offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolake.lake import ensure_checkpoint_dir
from repolake.operators.lookup import bounded_lookup

_LOW_BITS = 33


def number_rows(df: DataFrame, order_by: Sequence[str], name: str = "position") -> DataFrame:
    """Add ``name``: 1, 2, ... in ascending order of ``order_by`` (a unique key gives a total order)."""
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (df.orderBy(*order_by)
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    part = F.shiftright("_mid", _LOW_BITS)
    local = F.col("_mid") - F.shiftleft(part, _LOW_BITS)
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    return (tagged.withColumn("_part", part)
                  .join(bounded_lookup(offsets.select("_part", "_offset")), "_part")
                  .withColumn(name, (F.col("_offset") + local + 1).cast("int"))
                  .drop("_part", "_offset", "_mid"))

"""Global row positions without a single-partition window.

``row_number()`` over an un-partitioned window moves every row into one
task.  Instead the table is range-partitioned and sorted, stored once in the
checkpoint folder (so both passes see the same partitions), and each row's
position is its partition's offset plus its index inside the partition.  The
offsets, one number per partition, are joined to the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id: partition id above, row index below


def with_global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Sort by ``order`` and add a 1-based, gap-free ``name`` column.

    Rows tied under ``order`` take consecutive positions in no fixed order.  They are told apart by where
    they were read, so ties that hold a large share of the rows fill many partitions.
    """
    read_at = df.withColumn("__read_at", F.monotonically_increasing_id())
    stored = read_at.orderBy(*order, "__read_at").drop("__read_at").checkpoint(eager=True)
    part = F.shiftright("__mid", _LOCAL_BITS)
    tagged = stored.withColumn("__mid", F.monotonically_increasing_id()).withColumn("__part", part)
    counts = sorted(tagged.groupBy("__part").count().collect())
    before = accumulate((n for _, n in counts), initial=0)
    offsets = df.sparkSession.createDataFrame([(p, n) for (p, _), n in zip(counts, before)], "__part bigint, __before bigint")
    local = F.col("__mid") - F.shiftleft("__part", _LOCAL_BITS)
    return tagged.join(offsets, "__part").withColumn(name, F.col("__before") + local + 1).drop("__part", "__mid", "__before")

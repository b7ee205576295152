"""Global positions in a sort order without moving all rows to one task.

Rows are range-partitioned on the order keys (equal keys never straddle two
partitions) and sorted inside each partition; the sorted rows are
checkpointed, each partition's row count gives its offset, and one vectorized
pass per partition assigns positions.  Only one count per partition reaches
the Spark driver.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _tie_start(frame: pd.DataFrame, keys: list[str], prev: tuple | None) -> pd.Series:
    """True where a row's keys differ from the row before it (NULLs equal)."""
    same = pd.Series(True, index=frame.index)
    for k in keys:
        s = frame[k]
        before = s.shift(1)
        eq = (s == before) | (s.isna() & before.isna())
        same &= eq.fillna(False).astype(bool)
    if len(frame):
        first_same = prev is not None and all(
            (pd.isna(a) and pd.isna(b)) or (not pd.isna(a) and not pd.isna(b) and a == b)
            for a, b in zip(prev, frame.iloc[0][keys].tolist()))
        same.iloc[0] = first_same
    return ~same


def ordered_positions(df: DataFrame, order: list[Column], key_columns: list[str],
                      out: str = "position", ties_share: bool = True) -> DataFrame:
    """Add ``out``: 1 + rows strictly before (``ties_share``) or the row number.

    ``order`` is the sort order; ``key_columns`` names the plain columns it
    sorts on (used to detect ties), which must be atomic types.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    saved = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    # The stored partition number stays right when the result is coalesced or united with others.
    saved = saved.withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    counts = dict(saved.groupBy("_part").count().collect())
    offsets, total = {}, 0
    for p in range(saved.rdd.getNumPartitions()):
        offsets[p] = total
        total += counts.get(p, 0)
    if not ties_share:
        # Within a partition, monotonically_increasing_id() counts rows in the
        # stored (sorted) order: partition id in the upper bits, index below.
        mid = F.monotonically_increasing_id()
        pid = F.shiftright(mid, 33)
        index = mid.bitwiseAND(F.lit((1 << 33) - 1))
        base = F.element_at(F.array(*[F.lit(offsets[p]) for p in sorted(offsets)]), (pid + 1).cast("int"))
        return saved.withColumn(out, (base + index + 1).cast("long")).drop("_part")
    schema = T.StructType(saved.schema.fields + [T.StructField(out, T.LongType())])

    def number(batches):
        base, seen, prev, last_start = 0, 0, None, 0
        for batch in batches:
            size = batch.num_rows
            if size:
                base = offsets[batch.column("_part")[0].as_py()]
            idx = pd.Series(range(seen + 1, seen + size + 1), dtype="int64")
            if ties_share and size:
                keys = batch.select(key_columns).to_pandas()
                starts = _tie_start(keys, key_columns, prev)
                pos = idx.where(starts.to_numpy())
                if pd.isna(pos.iloc[0]):
                    pos.iloc[0] = last_start
                pos = pos.ffill().astype("int64")
                last_start = int(pos.iloc[-1])
                prev = tuple(keys.iloc[-1].tolist())
            else:
                pos = idx
            seen += size
            yield batch.append_column(out, pa.array((pos + base).to_numpy(), type=pa.int64()))

    return saved.mapInArrow(number, schema).drop("_part")


def positions_within(df: DataFrame, group_columns: list[str], order: list[Column],
                     key_columns: list[str], out: str = "position") -> DataFrame:
    """Row numbers 1, 2, … inside each group, in ``order``.

    Built from one global numbering over (group, order): a group's rows are
    consecutive there, so subtracting the group's first number gives its local
    number.  No group is gathered into a single task, however large it is.
    """
    full_order = [F.asc_nulls_last(c) for c in group_columns] + order
    numbered = ordered_positions(df, full_order, group_columns + key_columns, out="_global",
                                 ties_share=False)
    firsts = numbered.groupBy(*group_columns).agg(F.min("_global").alias("_first"))
    return (numbered.join(firsts, group_columns)
            .withColumn(out, (F.col("_global") - F.col("_first") + 1).cast("int"))
            .drop("_global", "_first"))


def top_k_per_group(df: DataFrame, group_columns: list[str], order: list[Column], k: int,
                    out: str = "position", buckets: int = 64, salt: Column | None = None) -> DataFrame:
    """The first k rows of each group in ``order``, numbered 1..k.

    Two rounds: the top k inside each (group, bucket) and then inside each
    group over at most k x buckets rows, so a huge group is cut down across
    many tasks before any single task sees it.
    """
    from pyspark.sql import Window

    salt = salt if salt is not None else F.xxhash64(*df.columns)
    bucketed = df.withColumn("_bucket", F.pmod(salt, F.lit(buckets)))
    local = Window.partitionBy(*group_columns, "_bucket").orderBy(*order)
    pruned = bucketed.withColumn("_r", F.row_number().over(local)).filter(F.col("_r") <= k).drop("_r", "_bucket")
    final = Window.partitionBy(*group_columns).orderBy(*order)
    return pruned.withColumn(out, F.row_number().over(final).cast("int")).filter(F.col(out) <= k)

"""Running sums within groups of any size, and the per-account day total built on them.

A window per group would put a settlement account's day, perhaps a large share
of all rows, into one task. Busy groups are therefore cut into slices:

1. A fixed share of the rows, chosen by a hash of their place in the order, is
   gathered by group. Groups with many of them are busy, and every so many of
   their chosen rows is a cut. The cuts are few and broadcast.
2. A window computes the running sum within each group and slice: the only
   shuffle of whole rows.
3. One aggregate of the busy groups' rows gives the sum of each slice, and a window
   over those the sum before it, which is added to the slice's rows. This table
   has at most ``BUSY_GROUPS`` x ``SLICES`` rows; without busy groups it is empty.

A group beyond the ``BUSY_GROUPS`` busiest stays whole: it has less than that
fraction of all rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_ROWS = 1_000_000
BUSY_GROUPS = 2000
SLICES = 200
CHOSEN = 8  # rows gathered for each slice


def contribution(amount: Column) -> Column:
    """What a row adds to its day: a positive amount (+Infinity included), else 0."""
    return F.when(amount.isNotNull() & ~F.isnan(amount) & (amount > 0), amount).otherwise(F.lit(0.0))


def with_running_sums(df: DataFrame, group: Sequence[str], order: Sequence[str], sums: Mapping[str, str],
                      slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Add, for each ``out: value`` of ``sums``, the sum of ``value`` up to and with each row of its group.

    Nulls are one group and come first in ``order``. ``df`` is read three times,
    twice for a few columns, so an expensive one should be checkpointed. Rows
    equal in ``order`` share a slice.
    """
    place = F.struct(*order)
    chosen = F.pmod(F.xxhash64(*order), F.lit(max(1, slice_rows // CHOSEN))) == 0
    step = F.greatest(F.lit(CHOSEN), F.ceil(F.size("_s_seen") / SLICES))
    cuts = (
        df.where(chosen).groupBy(*group).agg(F.collect_list(place).alias("_s_seen"))
        .where(F.size("_s_seen") >= 2 * CHOSEN).orderBy(F.desc(F.size("_s_seen")), *group).limit(BUSY_GROUPS)
        .select(*[F.col(g).alias(f"_s_{i}") for i, g in enumerate(group)],
                F.filter(F.array_sort("_s_seen"), lambda _, i: (i > 0) & (i % step == 0)).alias("_s_cuts"))
    )
    same = F.lit(True)
    for i, g in enumerate(group):
        same = same & F.col(g).eqNullSafe(F.col(f"_s_{i}"))
    mine = [f"_s_{i}" for i in range(len(group))]
    slice_of = F.size(F.filter("_s_cuts", lambda cut: cut <= place))

    busy = df.join(F.broadcast(cuts), same).groupBy(*mine, slice_of.alias("_s_of")).agg(
        *[F.sum(value).alias(f"_s_sum_{out}") for out, value in sums.items()]
    )
    earlier = Window.partitionBy(*mine).orderBy("_s_of").rowsBetween(Window.unboundedPreceding, -1)
    before = busy.select(*mine, "_s_of", *[F.sum(f"_s_sum_{out}").over(earlier).alias(f"_s_before_{out}") for out in sums])

    sliced = df.join(F.broadcast(cuts), same, "left").withColumn(
        "_s_slice", F.when(F.col("_s_cuts").isNull(), F.lit(0)).otherwise(slice_of)
    ).drop("_s_cuts", *mine)
    upto = Window.partitionBy(*group, "_s_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = sliced.withColumns({f"_s_within_{out}": F.sum(value).over(upto) for out, value in sums.items()})
    joined = within.join(F.broadcast(before), same & (F.col("_s_slice") == F.col("_s_of")), "left")
    totals = {out: F.col(f"_s_within_{out}") + F.coalesce(F.col(f"_s_before_{out}"), F.lit(0)) for out in sums}
    return joined.withColumns(totals).drop("_s_slice", "_s_of", *mine, *[f"_s_{part}_{out}" for part in ("within", "before") for out in sums])


def with_daily_running_total(
    df: DataFrame,
    account: str,
    ts: str,
    amount: str,
    order: Sequence[str],
    out: str = "daily_accumulated_usd",
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add ``out``: the positive amounts of the same account and UTC day up to and with each row.

    ``account`` is the raw grouping key (null is one group), ``ts`` a timestamp
    column whose UTC date is the day, ``amount`` a double column, and
    ``order`` the columns that break timestamp ties, in priority order. Rows
    count whatever their currency, type or later verdict. A row without a
    timestamp gets only its own amount.
    """
    t = F.col(ts).cast("timestamp")
    keyed = df.withColumns({
        "_g_day": F.to_date(t), "_g_own": contribution(F.col(amount)),
        # Rows without a timestamp belong to no day; a hash spreads them over the tasks.
        "_g_spread": F.when(t.isNull(), F.xxhash64(*order)).otherwise(F.lit(0).cast("long")),
    })
    summed = with_running_sums(keyed, [account, "_g_day", "_g_spread"], [ts, *order], {"_g_total": "_g_own"}, slice_rows)
    return summed.withColumn(out, F.when(t.isNull(), F.col("_g_own")).otherwise(F.col("_g_total"))).drop(
        "_g_day", "_g_own", "_g_spread", "_g_total"
    )

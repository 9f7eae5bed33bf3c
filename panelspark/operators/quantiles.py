"""Exact linearly interpolated quantiles that never hold a whole group in one buffer.

Quantile p of n sorted values x1..xn is x_f + (h - f)(x_(f+1) - x_f) with h = (n - 1)p + 1 and
f = floor(h) (the common "type 7" definition). ``percentile`` would hold every value of a group in
one aggregation buffer; instead:

1. one aggregate per group gives n and, from a bounded-memory sketch (``percentile_approx``),
   values that bracket the two order statistics each quantile needs;
2. only rows inside the bracket are counted per distinct value, and the number of rows below it
   is added back, so a small window over the bracketed values finds the exact order statistics;
   the nearest value on each side of the bracket is kept at its exact rank, since for small
   groups the wanted rank can lie one step outside the sketch's bracket.

Every quantile has a bracket of its own, which holds about 6n/accuracy rows plus ties. Ties are
counted before the window, so few of a group's rows are ever ranked, however many quantiles are wanted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10_000


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: list[float],
    group_cols: list[str] | None = None,
    accuracy: int = ACCURACY,
) -> DataFrame:
    """One row per group with ``n`` and a column ``q_<i>`` per entry of ``probs``.

    Null and NaN values are ignored; infinite values are ordinary values. Groups with no value
    produce no row.
    """
    groups = list(group_cols or [])
    if not groups:
        # A constant key keeps the global case on equi-joins; the window below then sees only
        # the bracketed values, whose number is bounded by the sketch accuracy.
        df = df.withColumn("_all", F.lit(0))
        groups = ["_all"]
    x = F.col(value)
    clean = df.select(*groups, x.cast("double").alias("_x")).where(F.col("_x").isNotNull() & ~F.isnan("_x"))
    # Margins (as fractions) that push each approximate quantile safely past the wanted rank.
    margin = 3.0 / accuracy
    lo_probs = [max(0.0, p - margin) for p in probs]
    hi_probs = [min(1.0, p + margin) for p in probs]
    stats = clean.groupBy(*groups).agg(
        F.count("*").alias("_n"),
        F.percentile_approx("_x", F.array(*[F.lit(v) for v in lo_probs]), accuracy).alias("_lo"),
        F.percentile_approx("_x", F.array(*[F.lit(v) for v in hi_probs]), accuracy).alias("_hi"),
        F.min("_x").alias("_min"),
        F.max("_x").alias("_max"),
    )
    # The sketch's ends are the exact extremes.
    brackets = [
        F.struct(
            F.lit(i).alias("q"),
            (F.col("_min") if lo_probs[i] == 0 else F.col("_lo")[i]).alias("lo"),
            (F.col("_max") if hi_probs[i] == 1 else F.col("_hi")[i]).alias("hi"),
        )
        for i in range(len(probs))
    ]
    stats = stats.select(*groups, "_n", F.array(*brackets).alias("_brackets"))
    # Without groups the statistics are a single row.
    tagged = clean.join(stats if group_cols else F.broadcast(stats), groups, "inner")
    # Counts below and through each bracket, and the nearest value on each side of it: the rank
    # the interpolation needs can lie one step outside the sketch's bracket (small groups).
    x_ = F.col("_x")
    lo, hi = [F.col("_brackets")[i]["lo"] for i in range(len(probs))], [F.col("_brackets")[i]["hi"] for i in range(len(probs))]
    sides = tagged.groupBy(*groups).agg(
        F.first("_n").alias("_n"),
        F.array(*[
            F.struct(
                F.lit(i).alias("_q"),
                F.count_if(x_ < lo[i]).alias("_below"),
                F.count_if(x_ <= hi[i]).alias("_through"),
                F.max(F.when(x_ < lo[i], x_)).alias("_prev"),
                F.min(F.when(x_ > hi[i], x_)).alias("_next"),
            )
            for i in range(len(probs))
        ]).alias("_sides"),
    ).select(*groups, "_n", F.inline("_sides"))
    keys = [*groups, "_q"]
    held = F.filter("_brackets", lambda b: (x_ >= b["lo"]) & (x_ <= b["hi"]))
    bracket = tagged.select(*groups, "_x", F.explode(held["q"]).alias("_q")).groupBy(*keys, "_x").agg(F.count("*").alias("_c"))
    order = Window.partitionBy(*keys).orderBy("_x")
    ranked = bracket.join(sides.select(*keys, "_below"), keys, "inner")
    ranked = ranked.withColumn("_upto", F.col("_below") + F.sum("_c").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    ranked = ranked.select(*keys, "_x", (F.col("_upto") - F.col("_c") + 1).alias("_from"), "_upto")
    before = sides.where(F.col("_prev").isNotNull()).select(
        *keys, F.col("_prev").alias("_x"), F.col("_below").alias("_from"), F.col("_below").alias("_upto")
    )
    after = sides.where(F.col("_next").isNotNull()).select(
        *keys, F.col("_next").alias("_x"), (F.col("_through") + 1).alias("_from"), (F.col("_through") + 1).alias("_upto")
    )
    ranked = ranked.unionByName(before).unionByName(after)
    ranked = ranked.join(sides.select(*keys, "_n"), keys, "inner")
    aggs: list[Column] = []
    for i, p in enumerate(probs):
        h = (F.col("_n") - 1) * F.lit(p) + 1
        f = F.floor(h)
        f2 = F.least(f + 1, F.col("_n"))
        own = F.col("_q") == i
        at_f = F.first(F.when(own & (F.col("_from") <= f) & (f <= F.col("_upto")), x_), ignorenulls=True)
        at_f2 = F.first(F.when(own & (F.col("_from") <= f2) & (f2 <= F.col("_upto")), x_), ignorenulls=True)
        frac = F.first(h - f)
        aggs.append(F.when(frac == 0, at_f).otherwise(at_f + frac * (at_f2 - at_f)).alias(f"q_{i}"))
    result = ranked.groupBy(*groups).agg(F.first("_n").alias("n"), *aggs)
    return result if group_cols else result.drop("_all")

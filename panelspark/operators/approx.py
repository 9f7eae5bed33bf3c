"""Approximate aggregates for fast checks on large tables (bounded-memory sketches)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILE_PROBS = [0.1, 0.25, 0.5, 0.75, 0.9]


def approx_quantiles_long(
    df: DataFrame, value: str, group: str, probs: list[float] = QUANTILE_PROBS, accuracy: int = 10_000
) -> DataFrame:
    """(group, p, count, value) rows from a mergeable quantile sketch per group.

    With accuracy A the returned value's rank is within n/A of p*n, well inside the 1% + 1 rank
    tolerance the checks use.
    """
    x = F.col(value)
    per_group = df.where(x.isNotNull() & ~F.isnan(x)).groupBy(group).agg(
        F.count("*").alias("contracts"),
        F.percentile_approx(x, F.array(*[F.lit(p) for p in probs]), accuracy).alias("_q"),
    )
    return per_group.select(
        group,
        F.posexplode("_q").alias("_i", "value"),
        "contracts",
    ).select(
        group,
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_i") + 1).alias("p"),
        "contracts",
        "value",
    )


def approx_distinct(df: DataFrame, keys: list[str], col: str, rsd: float = 0.01) -> DataFrame:
    """Exact row count and HyperLogLog++ distinct estimate of ``col`` per group."""
    return df.groupBy(*keys).agg(
        F.count("*").alias("rows"),
        F.approx_count_distinct(col, rsd).alias("players_approx"),
    )

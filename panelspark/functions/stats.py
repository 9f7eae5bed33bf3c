"""Aggregate expressions built from sums and counts, so Spark combines them map-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelspark.functions.labels import nan_to_null


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def weighted_mean(value: Column | str, weight: Column | str) -> Column:
    """Weighted mean over rows whose value is present (NaN counts as missing).

    sum(value * weight) / sum(weight); rows of weight 0 add nothing; the result is null when a
    row with a present value has a null weight, or when the weight sum is 0. Every part is a sum
    or a count, so partial aggregation happens before the shuffle.
    """
    x = nan_to_null(_c(value).cast("double"))
    w = _c(weight).cast("double")
    has_x = x.isNotNull()
    num = F.sum(F.when(has_x & (w != 0), x * w))
    den = F.sum(F.when(has_x, w))
    null_weights = F.count_if(has_x & w.isNull())
    return F.when((null_weights > 0) | den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(
        F.coalesce(num, F.lit(0.0)) / den
    )


def sql_weighted_mean(value: str, weight: str) -> str:
    """The same weighted mean as a SQL aggregate expression."""
    x = f"(CASE WHEN isnan({value}) THEN NULL ELSE {value} END)"
    return (
        f"(CASE WHEN count(*) FILTER (WHERE {x} IS NOT NULL AND {weight} IS NULL) > 0 "
        f"OR coalesce(sum(CASE WHEN {x} IS NOT NULL THEN {weight} END), 0) = 0 THEN NULL "
        f"ELSE coalesce(sum(CASE WHEN {x} IS NOT NULL AND {weight} <> 0 THEN {x} * {weight} END), 0) "
        f"/ sum(CASE WHEN {x} IS NOT NULL THEN {weight} END) END)"
    )

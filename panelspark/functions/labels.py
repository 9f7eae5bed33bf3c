"""Label checks and money conversion for the cap-share label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest finite single-precision value; labels at or beyond it cannot be held as model input.
FLOAT32_MAX = 3.4028234663852886e38

# Salary cap in millions used to turn a cap share into money: 208.2 for signing year 2023 and
# 255.4 for every other year.
CAP_MILLIONS_BY_YEAR = {2023: 208.2}
DEFAULT_CAP_MILLIONS = 255.4


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_valid_label(col: Column | str) -> Column:
    """Present, a number, finite and of magnitude below single-precision range.

    ``abs(NaN) < x`` is false in Spark, so NaN is rejected by the comparison; null is rejected
    explicitly so the predicate is never null.
    """
    c = _c(col)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(FLOAT32_MAX))


def label_status(col: Column | str) -> Column:
    """'missing', 'nan', 'infinite', 'too_large' or 'valid'."""
    c = _c(col)
    return (
        F.when(c.isNull(), "missing")
        .when(F.isnan(c), "nan")
        .when(F.abs(c) == F.lit(float("inf")), "infinite")
        .when(F.abs(c) >= F.lit(FLOAT32_MAX), "too_large")
        .otherwise("valid")
    )


def cap_millions(share: Column | str, year: Column | str) -> Column:
    """Cap share -> yearly money in millions, with the cap looked up by signing year.

    NaN and null shares give null; an infinite share gives an infinite amount.
    """
    s = _c(share)
    y = _c(year)
    rate = F.lit(DEFAULT_CAP_MILLIONS)
    for yr, cap in sorted(CAP_MILLIONS_BY_YEAR.items(), reverse=True):
        rate = F.when(y == F.lit(yr), F.lit(cap)).otherwise(rate)
    return F.when(s.isNull() | F.isnan(s), F.lit(None).cast("double")).otherwise(s * rate)


def nan_to_null(col: Column | str) -> Column:
    """NaN -> null, so aggregates skip undefined values the way missing ones are skipped."""
    c = _c(col)
    return F.nanvl(c, F.lit(None).cast("double"))

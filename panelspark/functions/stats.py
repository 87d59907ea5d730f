"""Aggregate statistics that stay NULL-safe under ANSI mode.

Spark's ``corr`` raises DIVIDE_BY_ZERO on a constant column in ANSI mode. Pearson's r is instead
built from the ``regr_*`` co-moment aggregates, which use only rows where both inputs are
non-NULL and are partially aggregated before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _d(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("double")


def pearson(x: Column | str, y: Column | str) -> Column:
    """Pearson's r over pairs where both are non-NULL; NULL below two pairs or if either is constant."""
    xd, yd = _d(x), _d(y)
    r = F.try_divide(F.regr_sxy(yd, xd), F.sqrt(F.regr_sxx(yd, xd) * F.regr_syy(yd, xd)))
    # Guard the last bit of floating error so the coefficient stays within [-1, 1];
    # greatest/least skip NULLs, so a NULL coefficient is kept explicitly.
    return F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def pair_count(x: Column | str, y: Column | str) -> Column:
    """Number of rows where both values are non-NULL."""
    return F.regr_count(_d(y), _d(x))


def ols_slope(x: Column | str, y: Column | str) -> Column:
    """Least-squares slope of y on x; NULL below two pairs or with constant x."""
    xd, yd = _d(x), _d(y)
    return F.try_divide(F.regr_sxy(yd, xd), F.regr_sxx(yd, xd))


def ols_intercept(x: Column | str, y: Column | str) -> Column:
    """Least-squares intercept of y on x, from the pair means; NULL where the slope is NULL."""
    xd, yd = _d(x), _d(y)
    return F.regr_avgy(yd, xd) - ols_slope(x, y) * F.regr_avgx(yd, xd)


def exact_mean(c: Column | str) -> Column:
    """Mean of non-NULL values as a double, from the exact (decimal) sum; NULL when there are none."""
    col = F.col(c) if isinstance(c, str) else c
    return F.try_divide(F.sum(col).cast("double"), F.count(col))


def strength_label(r: Column) -> Column:
    """'weak' below 0.3 in magnitude, 'moderate' below 0.7, else 'strong'; NULL for NULL."""
    a = F.abs(r)
    return (F.when(r.isNull(), F.lit(None).cast("string"))
            .when(a < 0.3, "weak").when(a < 0.7, "moderate").otherwise("strong"))


def direction_label(r: Column) -> Column:
    """'positive', 'negative' or 'none' by the sign of r; NULL for NULL."""
    return (F.when(r.isNull(), F.lit(None).cast("string"))
            .when(r > 0, "positive").when(r < 0, "negative").otherwise("none"))


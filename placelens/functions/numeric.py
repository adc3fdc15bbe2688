"""Exact half-up rounding for shares and means.

Doubles cannot round half-up reliably (1.005 is 1.00499...), so shares are
computed from integer counts and means from exact decimal sums, then
rounded with integer division: round(a / b) = (2a + b) div 2b for a, b >= 0
(negative means round their magnitude, i.e. half away from zero).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 18 decimal places keep a double's digits; ratings far outside 1 to 5 give
# scores above 1.
SCORE_SUM_TYPE = "decimal(24,18)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct_2(count, total) -> Column:
    """count * 100 / total rounded half up to 2 places, as decimal(5,2);
    NULL when total is 0 or NULL."""
    c, t = _col(count).cast("long"), _col(total).cast("long")
    # decimal(20,0) / decimal(20,0) keeps 18 fraction digits, far more than
    # the 1 / (2 * total) resolution needed for an exact floor.
    scaled = (c * 20000 + t).cast("decimal(20,0)")
    q = F.floor(scaled / (t * 2).cast("decimal(20,0)"))
    return F.when(t > 0, (q.cast("decimal(20,0)") / 100).cast("decimal(5,2)"))


def score_sum(score) -> Column:
    """Aggregate: exact decimal sum of scores (NULLs skipped)."""
    return F.sum(_col(score).cast(SCORE_SUM_TYPE))


def mean_4(total_sum, n) -> Column:
    """sum / n rounded half away from zero to 4 places, as decimal(5,4);
    NULL when n is 0 or the mean is 10 or more.  ``total_sum`` is an exact
    decimal sum."""
    s = _col(total_sum).cast("decimal(30,18)")
    k = _col(n).cast("long")
    num = F.abs(s) * F.lit(20000).cast("decimal(5,0)") + k.cast("decimal(20,0)")
    q = F.floor(num / (k * 2).cast("decimal(20,0)")).cast("decimal(30,0)")
    signed = F.when(s < 0, -q).otherwise(q)
    return F.when(k > 0, (signed / 10000).try_cast("decimal(5,4)"))


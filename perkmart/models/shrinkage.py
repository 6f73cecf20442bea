"""Empirical Bayes effects for many groups, most of which have little data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide

# Prevents low-information groups from dominating the between-group variance estimate.
_INFORMATION_FLOOR = 4.0


def shrunk_effect(groups: DataFrame, residual: Column, information: Column) -> Column:
    """Estimate each group's effect, shrunk toward 0 according to its sampling noise.

    ``residual`` is the group's observed total minus its expected total, and ``information`` is that
    total's sampling variance. The between-group variance is estimated from all groups by the method
    of moments, weighted so that a group's influence levels off as it grows.
    """
    weight = 1 / (information + _INFORMATION_FLOOR) ** 2
    excess_var = try_divide(
        F.sum(weight * (residual**2 - information)), F.sum(weight * information**2)
    )
    prior_var = max(groups.agg(excess_var).first()[0] or 0.0, 0.0)
    return prior_var * residual / (1 + prior_var * information)

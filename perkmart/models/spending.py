"""Customer spend forecast for the next period, trained on previous periods."""

import datetime
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    datediff,
    exp,
    explode,
    greatest,
    least,
    lit,
    stddev_pop,
    when,
)

from perkmart.functions.money import sum_or_zero, zero_if_null
from perkmart.plans.purchases import read_spending
from perkmart.sources.scratch import materialize

# Short-, medium- and long-term decay constants: days until a purchase's weight falls to 1/e.
DECAY_DAYS = (60, 240, 960)
# Days of history needed for a customer's observed rate to outweigh the prior.
_PRIOR_DAYS = 180
# Cap a day's historical spend per basket at this many standard deviations above the mean.
_OUTLIER_DEVIATIONS = 3
_FEATURES = [
    "one",
    *(f"{kind}_{days}" for days in DECAY_DAYS for kind in ("gross", "baskets", "new")),
]


def non_negative_least_squares(gram: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the non-negative weights that minimize squared error, given X'X and X'y.

    This is the active-set method of Lawson and Hanson, "Solving Least Squares Problems" (1974).
    """
    scale = np.sqrt(np.where(np.diag(gram) > 0, np.diag(gram), 1))
    gram = gram / scale / scale[:, None]
    target = target / scale
    weights = np.zeros(len(target))
    tolerance = 1e-9 * np.abs(target).max()
    for _ in range(3 * len(target)):
        neg_gradient = np.where(weights > 0, 0, target - gram @ weights)
        if neg_gradient.max() <= tolerance:
            break
        free = (weights > 0) | (np.arange(len(neg_gradient)) == neg_gradient.argmax())
        while free.any():
            candidate = np.zeros(len(target))
            candidate[free] = np.linalg.lstsq(gram[free][:, free], target[free])[0]
            if not len(negative_idx := np.flatnonzero(candidate < 0)):
                weights = candidate
                break
            steps = weights[negative_idx] / (weights - candidate)[negative_idx]
            weights += steps.min() * (candidate - weights)
            free[negative_idx[steps.argmin()]] = False
    return weights / scale


def _build_spending_features(
    spending: DataFrame, starts: list[datetime.date], days: int, cap: float
) -> DataFrame:
    """Build rate features and the ``spent`` label per start date and customer with prior baskets."""
    exploded = spending.select("*", explode(lit(starts)).alias("start"))
    age = datediff("start", "day")
    capped_gross = least(greatest("gross", lit(0.0)), col("baskets") * cap)
    decayed_sums = {
        f"{kind}_{decay}": F.sum(when(age > 0, amount * exp(-age / decay)))
        for decay in DECAY_DAYS
        for kind, amount in (("gross", capped_gross), ("baskets", col("baskets")))
    }
    customers = exploded.groupBy("customer_id", "start").agg(
        F.max(age).alias("known_days"),
        F.sum(when(age > 0, col("baskets"))).alias("history_baskets"),
        sum_or_zero(when(age.between(1 - days, 0), col("gross"))).alias("spent"),
        *(total.alias(name) for name, total in decayed_sums.items()),
    )
    features = {"one": lit(1.0)}
    for decay in DECAY_DAYS:
        per_period = days / (
            decay * (1 - exp(-col("known_days") / decay)) + _PRIOR_DAYS
        )
        features[f"new_{decay}"] = per_period
        features |= {
            name: col(name) * per_period
            for name in decayed_sums
            if name.endswith(f"_{decay}")
        }
    return customers.filter("known_days > 0").withColumns(features)


@dataclass(frozen=True)
class SpendModel:
    """A linear model with non-negative weights on time-decayed purchase and spend rates."""

    start: datetime.date
    days: int
    cap: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, spending: DataFrame, start: datetime.date, days: int, periods: int = 4
    ) -> "SpendModel":
        """Fit on the last ``periods`` before ``start`` for all customers, ignoring later data.

        Only the aggregated feature cross-products are collected to the driver.
        """
        history = spending.filter(col("day") < start)
        basket_value = col("gross") / col("baskets")
        outlier_threshold = avg(basket_value) + _OUTLIER_DEVIATIONS * stddev_pop(
            basket_value
        )
        cap = max(history.agg(zero_if_null(outlier_threshold)).first()[0], 0.0)
        starts = [
            start - datetime.timedelta(days * (lag + 1)) for lag in range(periods)
        ]
        # Spend variance grows with basket count, so weight inversely to stop resellers dominating.
        weight = 1 / (1 + col(f"baskets_{DECAY_DAYS[-1]}"))
        pairs = combinations_with_replacement([*_FEATURES, "spent"], 2)
        cross_products = (
            sum_or_zero(weight * col(left) * col(right)) for left, right in pairs
        )
        moments = np.zeros((len(_FEATURES) + 1,) * 2)
        training = _build_spending_features(history, starts, days, cap)
        moments[np.triu_indices_from(moments)] = training.agg(*cross_products).first()
        moments += np.triu(moments, 1).T
        weights = non_negative_least_squares(moments[:-1, :-1], moments[:-1, -1])
        return cls(start, days, cap, dict(zip(_FEATURES, weights.tolist())))

    def predict(self, spending: DataFrame) -> DataFrame:
        """Return forecast and period-to-date sales per customer with a basket before ``start``."""
        forecast = sum(col(name) * weight for name, weight in self.weights.items())
        return _build_spending_features(
            spending, [self.start], self.days, self.cap
        ).select(
            "customer_id",
            "history_baskets",
            col("spent").alias("actual_sales"),
            forecast.alias("forecast_sales"),
        )


def customer_spend_forecast(
    spark: SparkSession,
    data_dir: str,
    start: datetime.date = datetime.date(2025, 10, 1),
    days: int = 92,
) -> DataFrame:
    """Return each existing customer's predicted and actual gross sales for the forecast period."""
    spending = materialize(read_spending(spark, data_dir))
    return SpendModel.fit(spending, start, days).predict(spending)

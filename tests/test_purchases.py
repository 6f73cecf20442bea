"""Test sales attribution and spend forecasts on all baskets, with or without a voucher."""

import datetime
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from perkmart.definitions import with_shared_ctes
from perkmart.models.spending import (
    SpendModel,
    customer_spend_forecast,
    non_negative_least_squares,
)
from perkmart.plans.purchases import read_spending
from perkmart.reports.attribution import mailing_sales_attribution
from perkmart.schemas import SIDE_SCHEMAS
from perkmart.sources.scratch import materialize
from tests.support import assert_same_rows, connect, collect_rows, write_tables

START_DATE = datetime.date(2025, 10, 1)
OUTCOMES_SQL = with_shared_ctes("""
SELECT customer_id, count(*) FILTER (bought_on < '2025-10-01') AS history_baskets,
       ifnull(sum(gross) FILTER (bought_on BETWEEN '2025-10-01' AND '2025-12-31'), 0) AS actual,
       ifnull(sum(gross) FILTER (bought_on BETWEEN '2024-10-01' AND '2025-09-30'), 0) * 92 / 365
FROM purchases GROUP BY customer_id HAVING history_baskets > 0 ORDER BY customer_id
""")


def build_side_table_rows(table: str, *rows: tuple) -> list[dict]:
    return [dict(zip(SIDE_SCHEMAS[table].names, row)) for row in rows]


def test_attribution_matches_hand_computed_values(spark, tmp_path):
    march = datetime.date(2025, 3, 1)
    april = datetime.date(2025, 4, 1)
    lines = [
        ("A", 40),
        ("A ", 20),
        ("B", 90),
        ("C", 30),
        ("C", 30),
        ("D", 7),
        ("E", 11),
        ("X", 999),
    ]
    data_dir = write_tables(
        tmp_path,
        campaign_audience=build_side_table_rows(
            "campaign_audience",
            *[(1, 5, march, True)] * 2,
            (2, 5, march, True),
            (2, 5, april, True),
            (3, 5, april, True),
            (4, 5, april, False),
            (None, 6, march, True),
        ),
        basket_headers=build_side_table_rows(
            "basket_headers",
            (" A", 5, "3/1/2025"),
            ("A", 6, "2025-03-01"),
            ("A", 4, "2025-03-02"),
            ("B", 5, "2025-04-25"),
            ("C", 5, "2025-04-26"),
            ("D", 5, "2025-02-28"),
            ("E", 6, "2025-03-05"),
            ("F", 5, "2025-03-05"),
            ("X", None, "2025-03-05"),
            ("X", 5, "soon"),
        ),
        bucket_sales=[
            {"transaction_id": key, "sales_before_discount": gross}
            for key, gross in lines
        ],
    )
    # Basket B is 55 days after the first mailings and C is 56 days after. F has no line items.
    assert_same_rows(
        mailing_sales_attribution(spark, data_dir),
        [
            (1, 3, 150.0, 30.0 + 30, 30.0),
            (2, 4, 210.0, 30.0 + 30 + 30, 30.0 + 45 + 30),
            (3, 2, 150.0, 30.0 + 30, 45.0 + 30),
            (None, 2, 18.0, 18.0, 18.0),
        ],
    )


@pytest.mark.parametrize("seed", range(20))
def test_non_negative_least_squares_matches_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    features = (rng.normal(size=(30, 5)) + rng.normal(size=(30, 1)) * 2) * [
        1,
        1e3,
        1,
        0,
        1e-2,
    ]
    target = features @ (rng.normal(size=5) / [1, 1e3, 1, 1, 1e-2]) + rng.normal(
        size=30
    )
    fits = (
        np.linalg.lstsq(features * mask, target)[0] * mask
        for mask in product([0, 1], repeat=5)
    )
    min_error = min(
        np.linalg.norm(features @ fit - target) for fit in fits if fit.min() >= 0
    )
    coefs = non_negative_least_squares(features.T @ features, features.T @ target)
    assert coefs.min() >= 0 and np.linalg.norm(
        features @ coefs - target
    ) == pytest.approx(min_error)


def test_forecast_beats_prior_year_run_rate_and_approximates_total_sales(
    spark, test_data
):
    data_dir = str(test_data / "sf0.1")
    rows = sorted(collect_rows(customer_spend_forecast(spark, data_dir)))
    with connect(data_dir) as connection:
        expected = connection.sql(OUTCOMES_SQL).fetchall()
    assert_same_rows([row[:3] for row in rows], [row[:3] for row in expected])
    inliers = [
        (*row[2:], reference[3])
        for row, reference in zip(rows, expected)
        if row[1] <= 200
    ]
    actual, forecast, baseline = np.array(inliers).T
    assert ((forecast - actual) ** 2).sum() <= 0.95 * ((baseline - actual) ** 2).sum()
    assert forecast.sum() == pytest.approx(actual.sum(), rel=0.1)


def test_forecasts_on_messy_data_are_bounded_and_ignore_future_baskets(spark, messy):
    spending = materialize(read_spending(spark, messy))
    full_results, truncated_results = (
        collect_rows(
            SpendModel.fit(df, START_DATE, 92).predict(df).drop("actual_sales")
        )
        for df in (spending, spending.filter(col("day") < START_DATE))
    )
    assert_same_rows(full_results, truncated_results)
    assert len(full_results) > 20 and all(
        0 <= forecast < 1e6 for *_, forecast in full_results
    )

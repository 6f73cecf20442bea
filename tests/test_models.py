"""Evaluate the models on held-out data against simple baselines and synthetic patterns."""

import datetime
import random

import numpy as np
import pandas as pd
import pytest

from perkmart.definitions import with_shared_ctes
from perkmart.jobs import all_jobs
from perkmart.models.abuse import keyed_sale_abuse_scores, voucher_abuse_scores
from perkmart.models.forecast import forecast_usage
from perkmart.models.experiments import campaign_holdout_lift
from perkmart.models.incrementality import campaign_incremental_sales
from perkmart.models.segments import FEATURE_COLUMNS
from perkmart.sources.scratch import create_small_df
from tests.messy import messy_raw_tables
from tests.support import (
    assert_same_rows,
    connect,
    parallel_map,
    collect_rows,
    write_tables,
)

JULY = pd.Timestamp(2025, 7, 1)
MODEL_JOBS = [
    "voucher_use_propensity",
    "redeemer_segments",
    "next_voucher_recommendations",
    "store_usage_forecast",
    "missing_cogs_estimates",
]


@pytest.fixture(scope="module")
def sample(test_data):
    return str(test_data / "sf0.1")


@pytest.fixture(scope="module")
def results(spark, sample):
    jobs = all_jobs()
    return dict(
        zip(
            MODEL_JOBS,
            parallel_map(lambda name: jobs[name](spark, sample).toPandas(), MODEL_JOBS),
        )
    )


def table(data_dir: str, query: str) -> pd.DataFrame:
    with connect(data_dir) as connection:
        return connection.sql(with_shared_ctes(query)).df()


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_propensity_is_calibrated_and_beats_campaign_rate_baseline(results, sample):
    carts = table(
        sample,
        "SELECT *, ifnull(used_on - paid_on BETWEEN 0 AND 30, false) AS outcome FROM carts",
    )
    training = carts[carts.paid_on < "2025-06-01"]
    holdout = carts[carts.paid_on.between(JULY, "2025-11-30")]
    scored = holdout.merge(
        results["voucher_use_propensity"], on="cart_id", how="outer", validate="1:1"
    )
    assert (
        len(scored) == len(holdout) and (scored.outcome == scored.used_in_30_days).all()
    )

    rates = training.groupby("voucher_id").outcome.mean()
    baseline = (
        scored.voucher_id.map(rates).astype(float).fillna(training.outcome.mean())
    )
    assert scored.probability.between(0, 1).all()
    assert scored.probability.mean() == pytest.approx(scored.outcome.mean(), abs=0.05)
    assert area_under_curve(scored.outcome, scored.probability) >= area_under_curve(
        scored.outcome, baseline
    )


def test_segments_are_compact_and_converged(results):
    customers = results["redeemer_segments"]
    log_features = np.log1p(customers[FEATURE_COLUMNS].astype(float))
    standardized = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = standardized.groupby(customers.segment).mean()
    distances = ((standardized.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )

    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.days_since.is_monotonic_increasing
    )
    assert (
        distances[np.arange(len(customers)), customers.segment].sum()
        <= 0.4 * (standardized**2).to_numpy().sum()
    )
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.98
    assert customers.groupby(FEATURE_COLUMNS).segment.nunique().max() == 1


def get_products_before_and_after_cutoff(data_dir: str) -> tuple[pd.Series, pd.Series]:
    """Return each customer's redeemed products before July and from July onward."""
    rows = table(
        data_dir, "SELECT customer_id, voucher_id, paid_on FROM redemptions"
    ).dropna()
    before = rows.paid_on < JULY
    return tuple(
        rows[mask].groupby("customer_id").voucher_id.agg(set)
        for mask in (before, ~before)
    )


def assert_valid_offers(offers: pd.DataFrame, history: pd.Series) -> pd.Series:
    products = set().union(*history)
    by_customer = offers.sort_values("offer_rank").groupby("customer_id")
    offered = by_customer.voucher_id.agg(set)
    assert (offers.offer_rank == by_customer.cumcount().sort_index() + 1).all()
    assert (
        by_customer.score.is_monotonic_decreasing.all()
        and np.isfinite(offers.score).all()
    )
    assert len(offers) == offered.map(len).sum() and set(offered.index) <= set(
        history.index
    )
    for customer, redeemed in history.items():
        selected = offered.get(customer, set())
        assert selected <= products - redeemed and len(selected) == min(
            5, len(products - redeemed)
        )
    return offered


def test_recommendations_beat_popularity_baseline(results, sample):
    history, holdout = get_products_before_and_after_cutoff(sample)
    offered = assert_valid_offers(results["next_voucher_recommendations"], history)
    popular = history.explode().value_counts().index
    hits = baseline_hits = 0
    for customer in history.index.intersection(holdout.index):
        unseen = holdout[customer] - history[customer]
        hits += bool(unseen & offered.get(customer, set()))
        baseline_hits += bool(
            unseen & set([p for p in popular if p not in history[customer]][:5])
        )
    assert hits >= 1.25 * baseline_hits


def test_forecast_beats_weekday_mean_baseline(results, sample):
    uses = table(
        sample, "SELECT store_code, sold_on FROM sales WHERE transaction_id IS NOT NULL"
    ).dropna()
    history = uses[uses.sold_on < "2025-12-04"]
    forecast = results["store_usage_forecast"].assign(
        day=lambda f: pd.to_datetime(f.forecast_date)
    )
    assert (
        len(forecast.drop_duplicates(["store_code", "day"]))
        == len(forecast)
        == 28 * history.store_code.nunique()
    )
    actuals = uses.value_counts().reindex(
        zip(forecast.store_code, forecast.day), fill_value=0
    )
    assert (actuals.to_numpy() == forecast.actual).all() and (
        forecast.forecast >= 0
    ).all()

    recent = history[history.sold_on >= "2025-10-09"]
    weekday_means = recent.groupby(["store_code", recent.sold_on.dt.weekday]).size() / 8
    baseline = weekday_means.reindex(
        zip(forecast.store_code, forecast.day.dt.weekday), fill_value=0
    ).to_numpy()
    assert ((forecast.forecast - forecast.actual) ** 2).sum() < (
        (baseline - forecast.actual) ** 2
    ).sum()
    assert forecast.forecast.sum() == pytest.approx(forecast.actual.sum(), rel=0.1)


def test_forecast_captures_store_seasonality_and_closure(spark):
    start = datetime.date(2025, 6, 2)
    days = [start - datetime.timedelta(days_ago) for days_ago in range(1, 365)]
    rows = [("steady", day, 100) for day in days]
    rows += [("weekends", day, 300) for day in days if day.weekday() > 4]
    rows += [("closed", day, 100) for day in days[60:]]
    daily_df = create_small_df(spark, rows, "store_code string, day date, uses bigint")
    for store, day, forecast in collect_rows(forecast_usage(daily_df, start, 7)):
        expected = {"steady": 100, "weekends": 300 * (day.weekday() > 4), "closed": 0}[
            store
        ]
        assert forecast == pytest.approx(expected, abs=3)


def test_cogs_estimates_beat_overall_ratio_baseline(results, sample):
    lines = table(sample, "SELECT * FROM basket_lines WHERE sales_before_discount > 0")
    held_out = lines.product_cogs.notna() & lines.trimmed_id.fillna("").str.endswith(
        "0"
    )
    training = lines[lines.product_cogs.notna() & ~held_out]
    estimates = results["missing_cogs_estimates"]
    assert (len(estimates), estimates.held_out.sum()) == (
        len(lines) - len(training),
        held_out.sum(),
    )

    validation = estimates[estimates.held_out]
    overall_ratio = training.product_cogs.sum() / training.sales_before_discount.sum()
    baseline = validation.sales_before_discount * overall_ratio
    mae = (validation.estimated_cogs - validation.product_cogs).abs().mean()
    assert mae <= 0.6 * (baseline - validation.product_cogs).abs().mean()
    assert (estimates.estimated_cogs >= 0).all()


def test_held_out_data_does_not_leak_into_models(spark, messy, tmp_path):
    def is_on_or_after_cutoff(text):
        days = (
            pd.to_datetime(text, format=f, errors="coerce")
            for f in ("%Y-%m-%d", "%m/%d/%Y")
        )
        return any(day is not None and day >= JULY for day in days)

    altered = messy_raw_tables()
    altered["voucher_sales"] = [
        r
        for r in altered["voucher_sales"]
        if not is_on_or_after_cutoff(r.get("transaction_date"))
    ]
    for row in altered["voucher_codes"]:
        row["voucher_use_date"] = None
    for row in altered["bucket_sales"]:
        if (row.get("transaction_id") or "").strip().endswith("0") and row.get(
            "product_cogs"
        ) is not None:
            row["product_cogs"] = 1e6
    altered_sales_dir = write_tables(tmp_path / "sales", **altered)
    altered["voucher_redemption"] = [
        r
        for r in altered["voucher_redemption"]
        if not is_on_or_after_cutoff(r.get("payment_date"))
    ]
    truncated_carts_dir = write_tables(tmp_path / "carts", **altered)

    jobs = all_jobs()
    forecast_options = {"start": JULY.date()}
    cases = [
        ("voucher_use_propensity", altered_sales_dir, {}, ["used_in_30_days"]),
        ("store_usage_forecast", altered_sales_dir, forecast_options, ["actual"]),
        ("missing_cogs_estimates", altered_sales_dir, {}, ["product_cogs"]),
        ("next_voucher_recommendations", truncated_carts_dir, {}, []),
    ]

    def assert_predictions_unchanged(case):
        name, data_dir, options, labels = case
        original, changed = (
            collect_rows(jobs[name](spark, d, **options).drop(*labels))
            for d in (messy, data_dir)
        )
        assert original
        assert_same_rows(changed, original)

    parallel_map(assert_predictions_unchanged, cases)


def test_recommendations_and_segments_handle_messy_data(spark, messy):
    jobs = all_jobs()
    assert_valid_offers(
        jobs["next_voucher_recommendations"](spark, messy).toPandas(),
        get_products_before_and_after_cutoff(messy)[0],
    )
    features = table(
        messy,
        """SELECT customer_id, max(max(paid_on)) OVER () - max(paid_on), count(DISTINCT paid_on),
                  greatest(sum(point_cost), 0)::BIGINT
           FROM (SELECT DISTINCT * FROM redemptions)
           WHERE customer_id IS NOT NULL AND paid_on IS NOT NULL
           GROUP BY customer_id""",
    )
    assert_same_rows(
        jobs["redeemer_segments"](spark, messy).drop("segment"),
        features.itertuples(index=False),
    )


class Shop:
    """Builder for synthetic voucher redemption and sales tables."""

    def __init__(self):
        self.tables = {
            name: []
            for name in (
                "voucher_redemption",
                "voucher_codes",
                "voucher_sales",
                "customer_history",
            )
        }

    def redeem(self, customer, day, voucher_id=1) -> str:
        cart_id = len(self.tables["voucher_codes"])
        self.tables["voucher_redemption"].append(
            {
                "cart_id": cart_id,
                "customer_id": customer,
                "voucher_id": voucher_id,
                "payment_date": str(day),
            }
        )
        self.tables["voucher_codes"].append(
            {"cart_id": cart_id, "voucher_code": f"C{cart_id}"}
        )
        return f"C{cart_id}"

    def spend(
        self, code, customer, day, store="S0", transaction=None, amount=100.0
    ) -> None:
        self.tables["voucher_sales"].append(
            {
                "transaction_id": transaction
                or f"T{len(self.tables['voucher_sales'])}",
                "voucher_code": code,
                "customer_id": customer,
                "store_code": store,
                "transaction_date": str(day),
                "sales_after_discount": amount,
            }
        )


def test_injected_abusers_get_highest_scores(spark, tmp_path):
    shop = Shop()
    rng = random.Random(2)
    start_date = datetime.date(2025, 1, 1)
    for customer in range(300):
        for n in range(60 if customer == 0 else 8):
            day = start_date + datetime.timedelta(20 * n)
            spender = rng.randrange(300) if rng.random() < 0.05 else customer
            shop.spend(
                shop.redeem(customer, day), spender, day, f"S{rng.randrange(20)}"
            )
    for n in range(24):
        day = start_date + datetime.timedelta(20 * n)
        shop.redeem(901, start_date)
        shop.spend(shop.redeem(100 + n, day), 902, day)
        shop.spend(shop.redeem(903, day), 903, day, transaction=f"stack {n // 6}")
        code = shop.redeem(904, day)
        for _ in range(2):
            shop.spend(code, 904, day, store="lenient")

    scores = voucher_abuse_scores(
        spark, write_tables(tmp_path, **shop.tables)
    ).toPandas()
    ranked = scores.sort_values("score", ascending=False).groupby("entity_kind")
    assert dict(
        ranked.get_group("customer").head(4)[["entity_id", "main_sign"]].to_numpy()
    ) == {
        "901": "bought_in_burst",
        "902": "transferred",
        "903": "stacked",
        "904": "spent_again",
    }
    # S0 is also flagged because the injected transfers and stacking all use the default store.
    stores = ranked.get_group("store")
    assert set(stores.entity_id[stores.score > 1]) == {"S0", "lenient"}
    assert scores.set_index("entity_id").score["0"] == 0


def test_flags_keyed_sales_that_reuse_scanned_codes(spark, tmp_path):
    shop = Shop()
    for customer in range(200):
        shop.spend(
            shop.redeem(customer, "2025-01-01").lower(), customer, "2025-01-09", " s1"
        )
    scanned_codes = [shop.redeem(customer, "2025-02-01") for customer in range(12)]
    for code in scanned_codes:
        shop.spend(f" {code}", 900, "2025-02-20", "S2")
    keyed_sales, shop.tables["voucher_sales"] = shop.tables["voucher_sales"], []
    for customer, code in enumerate(scanned_codes):
        shop.spend(code, customer, "2025-02-09", transaction=f"scanned {code}")

    data_dir = write_tables(tmp_path, keyed_sales=keyed_sales * 2, **shop.tables)
    scores = keyed_sale_abuse_scores(spark, data_dir)
    flagged = scores.where("score > 0").select(
        "entity_id", "vouchers", "transferred", "spent_again"
    )
    assert_same_rows(flagged, [("900", 12, 12, 12), ("S2", 12, 12, 12)])
    assert scores.count() == 203


def test_incremental_sales_control_for_selection_bias_and_seasonality(spark, tmp_path):
    shop, rng = Shop(), random.Random(4)
    true_effects = {1: 300.0, 2: 0.0}
    shop.redeem(-1, "2025-01-05")
    shop.redeem(-1, "2025-04-05")
    for customer in range(3000):
        shop.tables["customer_history"].append({"customer_id": customer})
        base_spend = rng.choice([100, 1500])
        # Confounders: high spenders redeem more often, and everyone spends more from March onward.
        voucher_id = (
            rng.choice([1, 2]) if rng.random() < base_spend / 3000 + 0.05 else None
        )
        for month in range(1, 5):
            amount = base_spend * (1.2 if month > 2 else 1) + rng.gauss(0, 10)
            shop.spend("unrelated", customer, f"2025-{month}-10", amount=amount)
        if voucher_id:
            shop.spend(
                shop.redeem(customer, "2025-03-02", voucher_id),
                customer,
                "2025-03-20",
                amount=true_effects[voucher_id],
            )

    rows = campaign_incremental_sales(
        spark, write_tables(tmp_path, **shop.tables)
    ).collect()
    assert sum(row.carts for row in rows) == len(shop.tables["voucher_redemption"])
    assert sum(row.unmeasured_carts for row in rows) == 2
    measured = [row for row in rows if row.observed_sales is not None]
    assert {row.voucher_id for row in measured} == true_effects.keys()
    for row in measured:
        carts = row.carts - row.unmeasured_carts
        effect = true_effects[row.voucher_id]
        assert row.standard_error < 5 * carts
        assert (
            abs(row.sales_over_non_redeemers - effect * carts) <= 4 * row.standard_error
        )
        peer_effect = true_effects[3 - row.voucher_id]
        assert (
            abs(row.incremental_sales - (effect - peer_effect) * carts)
            <= 4 * row.standard_error
        )


def test_placebo_campaign_has_no_incremental_sales_for_voucher_only_customers(
    spark, tmp_path
):
    shop, rng = Shop(), random.Random(6)
    for customer in range(1500):
        for month in rng.sample(range(1, 9), 3):
            code = shop.redeem(customer, f"2025-{month}-03", rng.randrange(1, 6))
            shop.spend(code, customer, f"2025-{month}-15", amount=rng.gauss(500, 100))

    for row in campaign_incremental_sales(
        spark, write_tables(tmp_path, **shop.tables)
    ).collect():
        assert abs(row.incremental_sales) <= min(
            3.5 * row.standard_error, 0.1 * row.observed_sales
        )
        assert row.sales_over_non_redeemers > 0.3 * row.observed_sales


def test_holdout_lift_recovers_true_effect_and_is_zero_for_placebo(spark, tmp_path):
    rng = random.Random(7)
    audience = []
    headers = []
    lines = []
    for customer in range(4000):
        voucher_id = customer % 3
        mailed = customer % 3 == 0 or rng.random() < 0.8
        keys = {"voucher_id": voucher_id, "customer_id": customer}
        for start, is_mailed in ((1, mailed), (1, mailed), (8, True)):
            audience.append(
                {
                    **keys,
                    "start_date": datetime.date(2025, 3, start),
                    "mailed": is_mailed,
                }
            )
        baseline = rng.uniform(100, 2000)
        lift = 40 * (mailed and voucher_id == 1)
        visits = {
            "2/10/2025": baseline,
            "2025-03-20": baseline + lift,
            "2025-09-01": 9999.0 * mailed,
        }
        for day, amount in visits.items():
            basket = f"T{len(lines)}"
            lines.append(
                {
                    "transaction_id": basket,
                    "sales_before_discount": rng.gauss(amount, 20),
                }
            )
            headers += [
                {
                    "transaction_id": f" {basket}",
                    "customer_id": customer,
                    "basket_date": day,
                }
            ] * 2
    tables = {
        "campaign_audience": audience,
        "basket_headers": headers,
        "bucket_sales": lines,
    }

    lift_df = campaign_holdout_lift(spark, write_tables(tmp_path, **tables)).orderBy(
        "voucher_id"
    )
    without_holdout, effective, placebo = lift_df.collect()
    assert (without_holdout.mailed, without_holdout.held_out) == (1334, 0)
    assert without_holdout.lift_per_mailed is None
    for row, lift in ((effective, 40), (placebo, 0)):
        assert (
            row.standard_error < 3
            and abs(row.lift_per_mailed - lift) < 3 * row.standard_error
        )

"""Compare sketches and samples with exact results on tables large enough to force approximation."""

import bisect
import math
import random
from collections import Counter, defaultdict

import pytest

from perkmart.definitions import with_shared_ctes
from perkmart.estimates.audiences import (
    approx_brand_audience_overlap,
    approx_campaign_reach,
)
from perkmart.estimates.hot_keys import MONITORED_KEYS, approx_hot_keys
from perkmart.estimates.transactions import approx_sales_quantiles, store_audit_sample
from tests.messy import messy_raw_tables
from tests.support import SCHEMAS, connect, collect_rows, write_table, write_tables


@pytest.fixture(scope="module")
def tables():
    """Extend the messy tables with enough rows to push the sketches into estimation mode."""
    tables = messy_raw_tables()
    rng = random.Random(11)
    for n in range(150_000):
        customer_id = rng.choices(
            [1000, 1001, 1002, rng.randrange(10**5)], [300, 11, 4, 685]
        )[0]
        payment_date = f"2025-{n % 3 + 1}-1"
        tables["voucher_redemption"].append(
            {
                "customer_id": customer_id,
                "voucher_id": n % 2,
                "payment_date": payment_date,
            }
        )
        tables["voucher_sales"].append(
            {
                "transaction_id": f"X{n}",
                "customer_id": customer_id,
                "store_code": rng.choices(
                    ["S0", "S1", "S4", f"K{n % 40}"], [50, 40, 9, 1]
                )[0],
                "sales_after_discount": round(rng.lognormvariate(6, 1), 2),
            }
        )
    return tables


@pytest.fixture(scope="module")
def data_dir(tables, tmp_path_factory):
    """Write each table as four files so that sketches must be merged across tasks."""
    output_dir = tmp_path_factory.mktemp("estimates")
    for table in SCHEMAS:
        for part in range(4):
            path = output_dir / f"{table}.parquet" / f"{part}.parquet"
            write_table(path, table, tables.get(table, [])[part::4])
    return str(output_dir)


def run_reference_query(data_dir: str, query: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(with_shared_ctes(query)).fetchall()


def test_reach_is_within_five_percent_at_every_grouping_level(spark, data_dir):
    expected = run_reference_query(
        data_dir,
        """SELECT ['campaign_month', 'campaign', 'month', 'total'][grouping(voucher_id, month) + 1],
                  voucher_id, month, count(*), count(DISTINCT customer_id)
           FROM (SELECT *, strftime(paid_on, '%Y-%m') AS month FROM redemptions)
           WHERE customer_id IS NOT NULL AND voucher_id IS NOT NULL AND paid_on IS NOT NULL
           GROUP BY CUBE (voucher_id, month)""",
    )
    estimates = {
        row[:4]: row[4] for row in collect_rows(approx_campaign_reach(spark, data_dir))
    }
    assert estimates.keys() == {row[:4] for row in expected}
    for *group_key, customer_count in expected:
        assert estimates[tuple(group_key)] == pytest.approx(
            customer_count, rel=0.05, abs=2
        )


def test_overlap_error_is_within_five_percent_of_union_size(spark, data_dir):
    audiences = dict(
        run_reference_query(
            data_dir,
            """SELECT brand, list(DISTINCT customer_id)
               FROM voucher_sales JOIN store_branch USING (store_code)
               WHERE brand IS NOT NULL AND customer_id IS NOT NULL AND transaction_id IS NOT NULL
               GROUP BY brand""",
        )
    )
    rows = collect_rows(approx_brand_audience_overlap(spark, data_dir))
    assert sorted(row[:2] for row in rows) == sorted(
        (a, b) for a in audiences for b in audiences if a < b
    )
    for brand_a, brand_b, union_size, overlap_size in rows:
        a, b = set(audiences[brand_a]), set(audiences[brand_b])
        tolerance = 0.05 * len(a | b) + 2
        assert (
            abs(union_size - len(a | b)) <= tolerance
            and abs(overlap_size - len(a & b)) <= tolerance
        )
        assert 0 <= overlap_size <= union_size


def test_reports_all_hot_keys_and_excludes_infrequent_keys(spark, data_dir, tables):
    rows = collect_rows(approx_hot_keys(spark, data_dir))
    for table, key in MONITORED_KEYS:
        counts = Counter(
            str(row[key]) for row in tables[table] if row.get(key) is not None
        )
        non_null_count = counts.total()
        reported = {
            value: stats for name, value, *stats in rows if name == f"{table}.{key}"
        }
        assert {
            value for value, count in counts.items() if count >= 0.01 * non_null_count
        } <= reported.keys()
        for value, (reported_total, approx_rows) in reported.items():
            assert (
                reported_total == non_null_count
                and counts[value] >= 0.005 * non_null_count
            )
            assert abs(approx_rows - counts[value]) <= 0.005 * non_null_count


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sales_by_store = dict(
        run_reference_query(
            data_dir,
            """SELECT store_code, list(net ORDER BY net)
               FROM (SELECT store_code, trimmed_id, max(sales_after_discount) AS net
                     FROM sales GROUP BY ALL)
               WHERE store_code IS NOT NULL AND trimmed_id IS NOT NULL AND net IS NOT NULL
               GROUP BY store_code""",
        )
    )
    rows = collect_rows(approx_sales_quantiles(spark, data_dir))
    assert len(rows) == 6 * len(sales_by_store)
    for store, percentile, transaction_count, estimate in rows:
        net_sales = sales_by_store[store]
        min_rank = bisect.bisect_left(net_sales, estimate) + 1
        max_rank = bisect.bisect_right(net_sales, estimate)
        target_rank = len(net_sales) * percentile / 100
        tolerance = 0.01 * len(net_sales) + 1
        assert transaction_count == len(net_sales) and min_rank <= max_rank
        assert min_rank - tolerance <= target_rank <= max_rank + tolerance


def test_audit_sample_is_uniform_weighted_and_deterministic(
    spark, data_dir, tables, tmp_path
):
    population = dict(
        run_reference_query(
            data_dir,
            """SELECT store_code, list(DISTINCT trimmed_id ORDER BY trimmed_id) FROM sales
               WHERE store_code IS NOT NULL AND trimmed_id IS NOT NULL GROUP BY store_code""",
        )
    )
    sample = collect_rows(store_audit_sample(spark, data_dir))
    sampled_ids, ranks = defaultdict(set), []
    for store, transaction_id, stratum_size, weight in sample:
        sampled_ids[store].add(transaction_id)
        assert stratum_size == len(population[store]) and weight == stratum_size / min(
            stratum_size, 20
        )
        if stratum_size > 20:
            ranks.append((population[store].index(transaction_id) + 0.5) / stratum_size)
    assert {s: len(ids) for s, ids in sampled_ids.items()} == {
        s: min(len(ids), 20) for s, ids in population.items()
    }
    assert abs(sum(ranks) / len(ranks) - 0.5) <= 1.5 / math.sqrt(len(ranks))

    replay_dir = write_tables(
        tmp_path,
        voucher_sales=tables["voucher_sales"][::-1] + tables["voucher_sales"][:999],
    )
    assert sorted(collect_rows(store_audit_sample(spark, replay_dir))) == sorted(sample)

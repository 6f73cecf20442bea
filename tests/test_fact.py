"""Tests for the fact table against hand-computed cases. Each cart is all or part of one case."""

import re
from collections import defaultdict

import pytest

from perkmart.definitions import build_job_sql
from perkmart.operators.checks import find_orphan_values
from perkmart.plans.catalog import Catalog
from perkmart.plans.fact import (
    FACT_VIEW,
    build_fact,
    build_ordered_fact,
    voucher_sales_fact,
)
from perkmart.plans.quality import check_fact, build_fact_counts
from perkmart.plans.staging import POS_DATE_FORMATS, Staging
from perkmart.schemas import RAW_SCHEMAS
from perkmart.sources.raw import read_raw
from perkmart.sources.scratch import materialize
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    write_tables,
)

ALLOCATED_COLUMNS = [
    "allocated_sales_before_discount",
    "allocated_sales_after_discount",
    "allocated_product_cogs",
]


def make_sale(code, transaction, discount, **columns):
    return {
        "voucher_code": code,
        "transaction_id": transaction,
        "voucher_discount": discount,
        **columns,
    }


def make_basket(transaction, gross_sales, cogs=None):
    return {
        "transaction_id": transaction,
        "sales_before_discount": gross_sales,
        "product_cogs": cogs,
    }


def make_promo(store_code, discount):
    return {"store_code": store_code, "ref_no": 1, "promotion_code_discount": discount}


@pytest.fixture(scope="module")
def cases(tmp_path_factory):
    receipt = {"store_code": "S1", "ref_no": 1}
    return write_tables(
        tmp_path_factory.mktemp("cases"),
        voucher_redemption=[
            {
                "cart_id": n,
                "customer_id": n,
                "voucher_id": n,
                "payment_date": f"2025-1-{29 - n}",
            }
            for n in range(1, 16)
        ]
        + [{"cart_id": 16, "payment_date": "2025-02-30"}],
        voucher_codes=[
            {"cart_id": n, "voucher_code": f"C{n}", "voucher_use_date": "2025-03-01"}
            for n in range(1, 16)
        ],
        voucher_sales=[
            make_sale(
                "C1",
                "unequal",
                100,
                sales_after_discount=600,
                transaction_date="7/12/2025",
            ),
            make_sale("C2", "unequal", 300, sales_after_discount=600, customer_id=1),
            make_sale("C3", "promoted", 100, **receipt),
            make_sale("C4", "promoted", 300, **receipt),
            *(make_sale(f"C{n}", "thirds", 10) for n in (5, 6, 7)),
            make_sale("C8", "gift", 0),
            make_sale("C9", "no basket", 100),
            make_sale("C10", "shared with a stranger", 50),
            make_sale("never issued", "shared with a stranger", 50),
            make_sale("C11", "spelled", 5),
            make_sale("C12", "padded\t", 5),
        ],
        promocode_discount=[
            make_promo("S1", 50),
            make_promo("S1", 50),
            make_promo("S2", 999),
        ],
        bucket_sales=[
            make_basket("unequal", 400, 0.2),
            make_basket("unequal", 600, 0.046),
            *(
                make_basket(name, 1000)
                for name in ("promoted", "gift", "shared with a stranger")
            ),
            make_basket("thirds", 100),
            make_basket("spelled", 600),
            make_basket("spelled ", 400),
        ],
        customer_history=[
            {"customer_id": 1, "customer_history_id": 9, "consent_date": "2025-01-01"},
            {"customer_id": 1, "customer_history_id": 10, "consent_date": "1900-01-00"},
            {"customer_id": 2, "customer_history_id": 11, "consent_date": "2025-10-1"},
        ],
        voucher_history=[{"voucher_id": 14, "voucher_name": name} for name in "ab"],
        store_branch=[{"store_code": "S1", "brand": "North"}],
    )


@pytest.fixture(scope="module")
def ordered_rows(spark, cases):
    return voucher_sales_fact(spark, cases).collect()


@pytest.fixture(scope="module")
def cart(ordered_rows):
    """Return a lookup, ``cart(id, column)``, that lists a column's values in a cart's fact rows."""
    rows_by_cart = defaultdict(list)
    for row in ordered_rows:
        rows_by_cart[row.redeem_order_id].append(row)
    return lambda cart_id, column: [row[column] for row in rows_by_cart[cart_id]]


def test_amounts_are_allocated_in_proportion_to_discount(cart):
    assert [cart(1, name) for name in ALLOCATED_COLUMNS] == [[250.0], [150.0], [0.06]]
    assert [cart(2, name) for name in ALLOCATED_COLUMNS] == [[750.0], [450.0], [0.18]]


def test_cogs_is_rounded_only_after_allocation(cart):
    assert cart(2, "bucket_product_cogs") == [0.25]
    assert cart(2, "allocated_product_cogs") == [0.18]


def test_each_voucher_gets_full_promo_discount_of_its_receipt(cart):
    assert (
        cart(3, "promotion_code_discount")
        == cart(4, "promotion_code_discount")
        == [100.0]
    )
    assert cart(3, ALLOCATED_COLUMNS[0]) + cart(4, ALLOCATED_COLUMNS[0]) == [
        333.33,
        666.67,
    ]
    assert cart(3, "used_brand") == ["North"]


def test_rounding_remainder_is_not_redistributed(cart):
    assert [cart(n, ALLOCATED_COLUMNS[0]) for n in (5, 6, 7)] == [[33.33]] * 3


def test_zero_discount_transaction_has_null_allocations(cart):
    assert cart(8, "voucher_status") == ["voucher_used"]
    assert [cart(8, name) for name in ALLOCATED_COLUMNS] == [[None]] * 3


def test_missing_basket_defaults_to_zero(cart):
    assert cart(9, "sales_before_discount") == cart(9, ALLOCATED_COLUMNS[0]) == [0.0]


def test_sale_without_redemption_is_excluded_from_allocation(cart):
    assert cart(10, ALLOCATED_COLUMNS[0]) == [1000.0]


def test_duplicate_join_keys_fan_out_rows(cart):
    assert sorted(cart(11, ALLOCATED_COLUMNS[0])) == [200.0, 300.0]
    assert sorted(cart(14, "redeem_product_name")) == ["a", "b"]


def test_voucher_with_use_date_but_no_sale_is_unused(cart):
    assert cart(13, "voucher_status") == ["voucher_unused"]
    assert cart(13, "qty") == cart(13, "total_discount") == [0]
    assert [cart(13, name) for name in ALLOCATED_COLUMNS] == [[None]] * 3


def test_consent_comes_from_redeemers_highest_history_id(cart):
    assert cart(1, "consent_date") == [None]
    assert cart(2, "consent_date") == ["2025-10-01"]


def test_rows_are_sorted_by_redemption_date_nulls_first(ordered_rows):
    dates = [row.redeem_date for row in ordered_rows]
    assert dates[0] is None and dates[1:] == sorted(dates[1:])
    assert {row.redeem_time for row in ordered_rows[1:]} == {"00:00:00"}


def test_fact_is_registered_as_view(session, cases):
    assert (
        voucher_sales_fact(session, cases).columns == session.table(FACT_VIEW).columns
    )


def test_slash_date_parsing_is_opt_in(spark, cases, cart):
    assert cart(1, "used_date") == [None]
    fact_df = build_fact(Staging.read(spark, cases, POS_DATE_FORMATS))
    assert (
        fact_df.filter("redeem_order_id = 1").select("used_date").first()[0]
        == "2025-07-12"
    )


def test_raw_tables_can_be_read_from_catalog(session, cases, ordered_rows):
    for table in RAW_SCHEMAS:
        read_raw(session, cases, table).createOrReplaceTempView(table)
    assert_same_rows(build_fact(Staging(session.table)), map(tuple, ordered_rows))


def test_quality_checks_detect_seeded_violations(spark, cases):
    staging = Staging.read(spark, cases)
    assert check_fact(build_fact(staging), staging.sales).failures == {
        "order_id_not_null": 0,
        "order_id_unique": 2,
        "transaction_exists": 1,
        "code_not_null": 1,
    }


def test_each_join_runs_once_in_jvm_and_is_distributed(session, cases):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plans = []

    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    plans.append(
        get_physical_plan(build_fact(Staging.read(session, cases), materialize_spy))
    )
    assert [plan.count("Join") for plan in plans] == [7, 1]
    assert [plan.count("FileScan") for plan in plans] == [8, 2]
    plans.append(get_physical_plan(voucher_sales_fact(session, cases)))
    assert not re.search(
        "Python|Broadcast|CartesianProduct|SinglePartition", "".join(plans)
    )
    assert "date_create" not in "".join(plans)


def test_quality_checks_skip_joins_for_unused_columns(session, cases):
    plan = get_physical_plan(build_fact_counts(Staging.read(session, cases)))
    assert not re.search("customer_history_id|promotion_code_discount|Window", plan)


def test_catalog_fact_view_matches_reference_sql(spark, messy, tmp_path):
    catalog = Catalog(spark, "same_fact", str(tmp_path))
    catalog.publish()
    for table in RAW_SCHEMAS:
        catalog.replace(table, read_raw(spark, messy, table))
    view_df = spark.newSession().table("same_fact.voucher_sales_fact")
    assert_matches_sql(view_df, build_job_sql("voucher_sales_fact"), messy)


def test_only_voucher_and_branch_dimensions_are_broadcast(session, cases, tmp_path):
    catalog = Catalog(session, "shuffled_fact", str(tmp_path))
    catalog.publish()
    for table in RAW_SCHEMAS:
        catalog.replace(table, read_raw(session, cases, table))
    queries = [session.table("shuffled_fact.voucher_sales_fact")]

    def materialize_spy(df):
        queries.append(df)
        return materialize(df)

    staging = Staging.read(session, cases)
    fact_df = build_fact(staging, materialize_spy)
    sales_df = staging.sales
    orphans_df = find_orphan_values(
        materialize(fact_df), "used_transaction_id", sales_df, "transaction_id"
    )
    for query in (*queries, fact_df, orphans_df):
        query.collect()
        join_keys = re.findall(r"BroadcastHashJoin \[(.*?)\]", get_physical_plan(query))
        assert set(re.findall(r"(\w+)#", " ".join(join_keys))) <= {
            "voucher_id",
            "store_code",
        }


@pytest.mark.parametrize(("limit", "names_last"), [("10m", True), ("100b", False)])
def test_name_columns_join_after_last_shuffle_if_broadcastable(
    session, messy, limit, names_last
):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    fact_df = build_ordered_fact(Staging.read(session, messy))
    scratch_path = next(
        path for path in fact_df.inputFiles() if "perkmart-rows" in path
    )
    name_columns = {"promotion_name_en", "store_name"}
    assert name_columns & set(session.read.parquet(scratch_path).columns) == (
        set() if names_last else name_columns
    )
    dates = [row.redeem_date or "" for row in fact_df.collect()]
    assert dates == sorted(dates)
    assert_matches_sql(fact_df, build_job_sql("voucher_sales_fact"), messy)


def test_unsorted_fact_materializes_and_shuffles_narrow_rows(
    session, cases, ordered_rows
):
    plans = []

    def materialize_spy(df):
        assert not {"voucher_name", "promotion_name_en", "brand", "store_name"} & set(
            df.columns
        )
        plans.append(get_physical_plan(df))
        return materialize(df)

    fact_df = build_fact(Staging.read(session, cases), materialize_spy)
    assert not re.search(
        r"xxhash64\(.*\) AS ", "".join([*plans, get_physical_plan(fact_df)])
    )
    assert_same_rows(fact_df, map(tuple, ordered_rows))


def test_sorted_fact_shuffles_and_sorts_materialized_rows_once(session, cases):
    plan = (
        build_ordered_fact(Staging.read(session, cases))
        ._jdf.queryExecution()
        .executedPlan()
    )
    stack, fact_node_names = [plan.executedPlan()], []
    while stack:
        node = stack.pop()
        stack += (node.children().apply(n) for n in range(node.children().size()))
        if "customer_number" in node.schema().json():
            fact_node_names.append(node.nodeName())
    assert [fact_node_names.count(name) for name in ("Exchange", "Sort")] == [1, 1]

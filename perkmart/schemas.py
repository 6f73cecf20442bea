"""Schemas and source file mappings for the eight raw tables.

There are no key constraints and all columns are nullable. Dates remain strings until staging.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
INTEGER = LongType()
MONEY = DoubleType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_SCHEMAS = {
    "voucher_redemption": _build_schema(
        payment_date=TEXT,
        cart_id=INTEGER,
        customer_number=INTEGER,
        customer_id=INTEGER,
        voucher_id=INTEGER,
        point_cost=INTEGER,
        date_create=TEXT,
    ),
    "voucher_codes": _build_schema(
        cart_id=INTEGER, voucher_code=TEXT, voucher_use_date=TEXT
    ),
    "voucher_sales": _build_schema(
        transaction_id=TEXT,
        customer_id=INTEGER,
        transaction_date=TEXT,
        store_code=TEXT,
        ref_no=INTEGER,
        sales_after_discount=MONEY,
        qty=INTEGER,
        voucher_code=TEXT,
        voucher_discount=MONEY,
    ),
    "promocode_discount": _build_schema(
        store_code=TEXT, ref_no=INTEGER, promotion_code_discount=MONEY
    ),
    "bucket_sales": _build_schema(
        transaction_id=TEXT, sales_before_discount=MONEY, product_cogs=MONEY
    ),
    "customer_history": _build_schema(
        customer_history_id=INTEGER,
        customer_id=INTEGER,
        account_status=TEXT,
        consent=TEXT,
        consent_date=TEXT,
    ),
    "voucher_history": _build_schema(
        voucher_id=INTEGER, voucher_name=TEXT, promotion_name_en=TEXT
    ),
    "store_branch": _build_schema(
        store_code=TEXT, brand=TEXT, store_name=TEXT, store_type=TEXT
    ),
}

# Supplementary exports that are not part of the daily delivery.
SIDE_SCHEMAS = {
    "campaign_audience": _build_schema(
        voucher_id=INTEGER,
        customer_id=INTEGER,
        start_date=DateType(),
        mailed=BooleanType(),
    ),
    "basket_headers": _build_schema(
        transaction_id=TEXT, customer_id=INTEGER, basket_date=TEXT
    ),
    "keyed_sales": RAW_SCHEMAS["voucher_sales"],
}

# Raw string columns that contain dates.
DATE_COLUMNS = {
    "voucher_redemption": ("payment_date", "date_create"),
    "voucher_codes": ("voucher_use_date",),
    "voucher_sales": ("transaction_date",),
    "customer_history": ("consent_date",),
}

# Map each file in the daily delivery to the raw table it overwrites.
MANIFEST = {
    "voucher_redemption.csv": "voucher_redemption",
    "voucher_code.csv": "voucher_codes",
    "voucher_sales.csv": "voucher_sales",
    "promocode_discount.csv": "promocode_discount",
    "bucket_sales.csv": "bucket_sales",
    "customer.csv": "customer_history",
    "voucher_history.csv": "voucher_history",
    "branch.csv": "store_branch",
}

# Files with free-text columns, whose quoted fields may contain line breaks.
MULTI_LINE_FILES = ("voucher_history.csv", "branch.csv")

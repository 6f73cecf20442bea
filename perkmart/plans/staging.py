"""Staging models: the raw tables with declared columns and parsed dates. No rows are dropped."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from perkmart.functions.dates import SLASH_DATE, try_parse_date
from perkmart.operators.profile import profile_columns
from perkmart.schemas import DATE_COLUMNS, RAW_SCHEMAS
from perkmart.sources.raw import read_raw

# Most POS terminals write month/day/year. This format is opt-in for the fact; analyses accept it.
POS_DATE_FORMATS = (SLASH_DATE,)


def stage(
    raw_df: DataFrame, table: str, extra_date_formats: Sequence[str] = ()
) -> DataFrame:
    """Select a raw table's declared columns and parse its dates. Unparseable dates become null."""
    dates = {
        name: try_parse_date(name, extra_date_formats)
        for name in DATE_COLUMNS.get(table, ())
    }
    return raw_df.selectExpr(*RAW_SCHEMAS[table].names).withColumns(dates)


def view_name(table: str) -> str:
    return f"staged_{table}"


class Staging:
    """The eight staging models over a source of raw tables, each created lazily on first use."""

    def __init__(
        self,
        raw_reader: Callable[[str], DataFrame],
        sale_date_formats: Sequence[str] = (),
    ):
        self._raw = raw_reader
        self.sale_date_formats = list(sale_date_formats)
        self._models: dict[str, DataFrame] = {}

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, sale_date_formats: Sequence[str] = ()
    ) -> "Staging":
        return cls(partial(read_raw, spark, data_dir), sale_date_formats)

    def model(self, table: str) -> DataFrame:
        if table not in self._models:
            formats = self.sale_date_formats if table == "voucher_sales" else ()
            self._models[table] = stage(self._raw(table), table, formats)
        return self._models[table]

    def publish(self) -> None:
        """Register every model as the temp view ``staged_<table>``, without materializing it."""
        for table in RAW_SCHEMAS:
            self.model(table).createOrReplaceTempView(view_name(table))

    @property
    def redemptions(self) -> DataFrame:
        return self.model("voucher_redemption")

    @property
    def codes(self) -> DataFrame:
        return self.model("voucher_codes")

    @property
    def sales(self) -> DataFrame:
        return self.model("voucher_sales")

    @property
    def promo_lines(self) -> DataFrame:
        return self.model("promocode_discount")

    @property
    def basket_lines(self) -> DataFrame:
        return self.model("bucket_sales")

    @property
    def profile_versions(self) -> DataFrame:
        return self.model("customer_history")

    @property
    def catalog(self) -> DataFrame:
        return self.model("voucher_history")

    @property
    def branches(self) -> DataFrame:
        return self.model("store_branch")


def staging_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging views and profile every column to show the effect of the casts."""
    Staging.read(spark, data_dir).publish()
    profiles = (
        profile_columns(spark.table(view_name(table))).select(
            lit(table).alias("table_name"), "*"
        )
        for table in RAW_SCHEMAS
    )
    return reduce(DataFrame.union, profiles)

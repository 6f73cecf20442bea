"""Data quality checks. Each returns its violations, so an empty result means the check passed."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from perkmart.functions.columns import named, present
from perkmart.functions.money import sum_or_zero
from perkmart.operators.joins import disable_broadcast
from perkmart.operators.ordering import COPIES_COLUMN, row_count


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return (
        df.filter(present(column)).groupBy(column).agg(row_count(df).alias("n_records"))
    )


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null."""
    return df.filter(col(column).isNull())


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null value, with its row count as ``n_records``."""
    return _value_counts(df, column).filter(col("n_records") > 1)


def find_orphan_values(
    df: DataFrame, column: str, parent_df: DataFrame, parent_column: str
) -> DataFrame:
    """Return each non-null value missing from the parent, with its row count as ``n_records``."""
    counts = _value_counts(df, column)
    parent_keys = parent_df.select(parent_column).toDF("_known")
    # With try_cast, a malformed number or date is unmatched; a plain comparison would raise.
    dtypes = {counts.dtypes[0][1], parent_keys.dtypes[0][1]}
    child_key, parent_key = col(column), col("_known")
    if "string" in dtypes and (other_types := dtypes - {"string", "void"}):
        child_key, parent_key = (
            key.try_cast(min(other_types)) for key in (child_key, parent_key)
        )
    return counts.join(
        disable_broadcast(parent_keys.distinct()), child_key == parent_key, "left_anti"
    )


def _select_column_or_null(df: DataFrame, column: str) -> DataFrame:
    """Select ``column`` by its exact name as ``value``, or nulls if the column is missing."""
    value = named(column) if column in df.columns else lit(None)
    return df.select(value.alias("value"), *({COPIES_COLUMN} & set(df.columns)))


@dataclass(frozen=True)
class Check:
    """A rule for one column: ``not_null``, ``unique``, or a ``relationship`` to a parent column."""

    name: str
    kind: str
    table: str
    column: str
    parent_table: str | None = None
    parent_column: str | None = None

    def __post_init__(self):
        if self.kind not in ("not_null", "unique", "relationship"):
            raise ValueError(f"check {self.name} is of the unknown kind {self.kind!r}")
        if (self.kind == "relationship") != bool(
            self.parent_table and self.parent_column
        ):
            raise ValueError(
                f"check {self.name}: a relationship, and nothing else, has a parent"
            )

    def violations(self, load_table: Callable[[str], DataFrame]) -> DataFrame:
        """Return ``failures`` counts: one per duplicated value, or else one per violating row.

        Inferred schemas can drift between runs, so missing columns do not raise: every row fails
        if the checked column is missing, and a missing parent column is treated as empty.
        """
        table_df = load_table(self.table)
        df = _select_column_or_null(table_df, self.column)
        if self.kind == "not_null" or self.column not in table_df.columns:
            return null_rows(df, "value").agg(row_count(df).alias("failures"))
        if self.kind == "unique":
            return find_duplicate_values(df, "value").select(lit(1).alias("failures"))
        parent_df = _select_column_or_null(
            load_table(self.parent_table), self.parent_column
        )
        return find_orphan_values(df, "value", parent_df, "value").selectExpr(
            "n_records as failures"
        )


@dataclass(frozen=True)
class CheckResults:
    """The number of violations that each check found."""

    failures: dict[str, int]

    @property
    def passed(self) -> bool:
        return not any(self.failures.values())


def run_checks(violations: Mapping[str, DataFrame]) -> CheckResults:
    """Sum each check's ``failures`` column in one query, without stopping at the first failure."""
    counts = (
        df.agg(lit(name), sum_or_zero("failures")) for name, df in violations.items()
    )
    failures = dict(reduce(DataFrame.union, counts).collect()) if violations else {}
    return CheckResults({name: failures[name] for name in violations})

"""Helpers for building column expressions."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, get, grouping_id, lit

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, passing expressions through unchanged."""
    return col(column) if isinstance(column, str) else column


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def present(*columns: ColumnOrName) -> Column:
    """Check whether all the given columns are non-null."""
    return reduce(and_, (as_column(column).isNotNull() for column in columns))


def label_grouping_level(both: str, first: str, second: str, neither: str) -> Column:
    """Label each row of a two-column cube according to the columns it is grouped by."""
    return get(lit([both, first, second, neither]), grouping_id().cast("int"))

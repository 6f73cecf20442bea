"""Per-row group totals and proportional allocation of amounts by weight."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, struct, when

from perkmart.functions.columns import ColumnOrName, as_column, named
from perkmart.functions.money import net_sum, round_money, safe_divide, zero_if_null
from perkmart.operators.joins import KeyCounts, salted_lookup_join
from perkmart.sources.scratch import materialize, create_scratch_folder


def _with_group_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Structs with null fields compare equal, which makes the join key null-safe.
    return rows.withColumn("_group", struct(*keys))


def with_group_total(
    rows: DataFrame,
    keys: Sequence[str],
    amount: ColumnOrName,
    name: str,
    spread_by: Sequence[str],
    known: KeyCounts | None = None,
) -> DataFrame:
    """Add column ``name`` with the sum of ``amount`` by ``keys``, treating null keys as equal.

    A window would shuffle a whole group into one task. This uses partial aggregation instead and
    joins the totals back, salting only skewed groups by ``spread_by``. ``rows`` is scanned several
    times, so materialize it first. If ``known`` supplies precomputed totals, it is scanned once,
    and a row whose group is missing from ``known`` uses its own amount as the total.
    """
    grouped = _with_group_key(rows, keys)
    if known is None:
        totals = grouped.groupBy("_group").agg(net_sum(amount).alias(name))
        return salted_lookup_join(grouped, totals, "_group", spread_by).drop("_group")
    totals = known.table.select("_group", name)
    with_totals = salted_lookup_join(grouped, totals, "_group", spread_by, known).drop(
        "_group"
    )
    return with_totals.withColumn(name, coalesce(name, amount))


def _materialize_group_totals(
    rows: DataFrame, keys: Sequence[str], amount: str, name: str, is_null_key: Column
) -> tuple[KeyCounts, float | None]:
    """Compute each group's row count and total, and the null-key total, in one scan of ``rows``.

    Single-row groups are omitted when the row's amount equals the group total.
    """
    groups = rows.groupBy(*keys).agg(
        net_sum(amount).alias(name),
        F.sum(amount).alias("_sum"),
        count("*").alias("_rows"),
    )
    observation = Observation()
    groups = groups.observe(
        observation,
        F.max(when(is_null_key, F.col(name))).alias("keyless_total"),
        F.max(when(~is_null_key, F.col("_rows"))).alias("most_rows"),
    )
    is_trivial_group = (F.col("_rows") == 1) & F.col(name).eqNullSafe(F.col("_sum"))
    totals = groups.filter(~is_null_key & ~is_trivial_group).drop("_sum")
    materialized = materialize(
        totals, create_scratch_folder(rows.sparkSession, "totals")
    )
    key_counts = KeyCounts(
        _with_group_key(materialized, keys), observation.get["most_rows"] or 0
    )
    return key_counts, observation.get["keyless_total"]


def sorted_with_group_total(
    rows: DataFrame,
    keys: Sequence[str],
    amount: ColumnOrName,
    name: str,
    order: Sequence[str],
) -> DataFrame:
    """Like :func:`with_group_total`, sorted by ascending ``order`` with one full-row shuffle and sort.

    Totals are joined to a narrow projection, then unioned and sorted with the matching full rows.
    ``order`` should be close to unique, since it alone distributes a skewed group over partitions.
    """
    sort_keys = list(dict.fromkeys([*order, *keys]))
    is_null_key = coalesce(
        *(when(named(key).isNotNull(), False) for key in keys), lit(True)
    )
    amounts = rows.select(*sort_keys, as_column(amount).alias("_amount"))

    # Avoid shuffling totals for the many null-key rows and for rows whose amount equals the total.
    key_counts, null_key_total = _materialize_group_totals(
        amounts, keys, "_amount", "_total", is_null_key
    )
    totals = with_group_total(
        amounts.filter(~is_null_key), keys, "_amount", "_total", order, key_counts
    )
    totals = totals.filter(~F.col("_total").eqNullSafe(F.col("_amount"))).select(
        *sort_keys, "_total"
    )

    # Pack the remaining columns into one struct so that the total rows stay narrow in the sort.
    payload = struct(
        *(named(column) for column in rows.columns if column not in sort_keys)
    )
    unioned = rows.select(*sort_keys, payload.alias("_row")).unionByName(
        totals, allowMissingColumns=True
    )
    window_total = F.max("_total").over(Window.partitionBy(*sort_keys))
    with_totals = (
        unioned.repartitionByRange(*sort_keys)
        .withColumn("_total", window_total)
        .filter("_row is not null")
    )
    total = when(is_null_key, lit(null_key_total)).otherwise(coalesce("_total", amount))
    unpacked = with_totals.select(*sort_keys, "_row.*", "_total").sortWithinPartitions(
        *sort_keys
    )
    return unpacked.select(*map(named, rows.columns), total.alias(name))


def with_share(
    rows: DataFrame,
    keys: Sequence[str],
    weight: str,
    spread_by: Sequence[str],
    copies: str | None = None,
    sort: bool = False,
) -> DataFrame:
    """Add ``share``: the row's weight divided by its group's total, or null if that total is 0.

    For rows that represent several, column ``copies`` holds the count and the share is per copy.
    With ``sort``, the result is sorted by ``spread_by`` in ascending order, nulls first.
    """
    effective_weight = F.col(weight) * F.col(copies) if copies else weight
    add_total = sorted_with_group_total if sort else with_group_total
    with_totals = add_total(rows, keys, effective_weight, "_group_weight", spread_by)
    return with_totals.withColumn("share", safe_divide(weight, "_group_weight")).drop(
        "_group_weight"
    )


def allocate(
    rows: DataFrame,
    keys: Sequence[str],
    weight: str,
    amounts: Mapping[str, str],
    spread_by: Sequence[str],
    places: int | None = 2,
    copies: str | None = None,
    sort: bool = False,
) -> DataFrame:
    """Add ``share`` and, for each ``{output: amount}``, the row's share of that amount.

    Null amounts count as 0. Allocations are rounded independently, so their sum can be off by a
    cent; ``places=None`` disables rounding. See :func:`with_share` for ``copies`` and ``sort``.
    """
    allocations = {
        name: F.col("share") * zero_if_null(amount) for name, amount in amounts.items()
    }
    if places is not None:
        allocations = {
            name: round_money(col, places) for name, col in allocations.items()
        }
    return with_share(rows, keys, weight, spread_by, copies, sort).withColumns(
        allocations
    )

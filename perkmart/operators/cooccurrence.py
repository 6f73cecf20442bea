"""Item co-occurrence counts, computed without exploding each group into item pairs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from perkmart.functions.columns import present

# Maximum number of matrix cells a task holds at once (64 MB of float32).
_MAX_CELLS = 2**24
# The matrix product is quadratic in a block's distinct items, so larger blocks are split in half.
_MAX_BLOCK_ITEMS = 1024


def collect_item_sets(df: DataFrame, group_col: str, item_col: str) -> DataFrame:
    """Collect each group's distinct ``items``. Set size is bounded by the item cardinality."""
    return (
        df.filter(present(group_col, item_col))
        .groupBy(group_col)
        .agg(collect_set(item_col).alias("items"))
    )


def count_cooccurrences(item_sets: DataFrame, max_cells: int = _MAX_CELLS) -> DataFrame:
    """For each integer pair ``item_a <= item_b``, count the rows whose ``items`` contain both.

    Each task multiplies blocks of its group-by-item incidence matrix by their transpose and emits
    partial counts per item pair, so the shuffle does not grow with the number of pair occurrences.
    A block has columns only for the items it contains, so rare items add no cost to other blocks.
    """

    # Nested functions are pickled by value, so executors do not need this package installed.
    def split_blocks(item_lists):
        n_items = len(item_lists.flatten().unique())
        if len(item_lists) > 1 and (
            n_items > _MAX_BLOCK_ITEMS or n_items * len(item_lists) > max_cells
        ):
            yield from split_blocks(item_lists[: len(item_lists) // 2])
            yield from split_blocks(item_lists[len(item_lists) // 2 :])
        elif n_items:
            yield item_lists

    def compute_partial_counts(batches):
        for batch in batches:
            for block in split_blocks(batch.column("items")):
                items, col_indices = np.unique(
                    block.flatten().to_numpy(), return_inverse=True
                )
                step = max(1, max_cells // len(items))
                row_indices = np.repeat(
                    np.arange(len(block)), block.value_lengths().to_numpy()
                )
                incidence = np.zeros((len(block), len(items)), np.float32)
                incidence[row_indices, col_indices] = 1
                for start in range(0, len(items), step):
                    counts = np.triu(
                        incidence[:, start : start + step].T @ incidence[:, start:]
                    )
                    a, b = counts.nonzero()
                    arrays = [
                        items[start + a],
                        items[start + b],
                        counts[a, b].astype(np.int64),
                    ]
                    yield pa.record_batch(arrays, ["item_a", "item_b", "holders"])

    partial_counts = item_sets.select(col("items").cast("array<bigint>")).mapInArrow(
        compute_partial_counts, "item_a bigint, item_b bigint, holders bigint"
    )
    return partial_counts.groupBy("item_a", "item_b").agg(
        F.sum("holders").alias("holders")
    )

"""Shared corpus utilities: table loading, key deduplication, sampling and intermediate storage."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from perkmart.sources.raw import export_path
from perkmart.sources.scratch import materialize, temporarily_stored

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_RANDOM_RANGE = 1 << 53
_ROW_BYTES = 32


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(export_path(data_dir, table))


def quoted(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def deduplicate_by_key(
    df: DataFrame, key_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key_col`` and keep one row per key.

    Among duplicates, a row with the greatest ``content_col`` is kept. Key uniqueness is checked
    first to avoid shuffling full rows when there are no duplicates.
    """
    df = df.filter(col(key_col).isNotNull())
    if (
        df.groupBy(key_col)
        .agg(count("*").alias("copies"))
        .filter("copies > 1")
        .isEmpty()
    ):
        return df
    row_struct = struct(*map(quoted, df.columns))
    selected_row = max_by(row_struct, struct(content_col)).alias("row")
    return df.groupBy(key_col).agg(selected_row).select("row.*")


def select_unique_documents(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicated by ``doc_id``."""
    return deduplicate_by_key(
        docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    )


def text_bytes(docs: DataFrame) -> int:
    """Return the total text bytes plus per-row overhead, for splitting work into bounded parts."""
    sizes = coalesce(octet_length("text"), lit(0)).cast("long") + _ROW_BYTES
    return docs.agg(F.sum(sizes)).first()[0] or 0


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def draw(*columns: str) -> Column:
    """Hash ``columns`` to a pseudorandom value in [0, 1) that is stable across task retries."""
    return pmod(xxhash64(*columns), lit(_RANDOM_RANGE)) / _RANDOM_RANGE


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


class Workspace(ExitStack):
    """A context manager that keeps an operator's intermediate tables on shared storage until exit.

    Materialized tables survive executor loss, so their shuffle files are cleaned up immediately.
    """

    def store(self, df: DataFrame) -> DataFrame:
        with _enable_shuffle_cleanup(df.sparkSession):
            return self.enter_context(temporarily_stored(df))

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize a result that stays available after exit, until the application ends."""
        with _enable_shuffle_cleanup(df.sparkSession):
            return materialize(df)

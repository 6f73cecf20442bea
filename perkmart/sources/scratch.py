"""Scratch folders on the cluster's shared storage, for results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from perkmart.sources.files import OwnedFolder


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> OwnedFolder:
    """Create an empty folder that is deleted when the application exits."""
    folder = OwnedFolder(
        spark, f"{get_scratch_root(spark)}/perkmart-{purpose}-{uuid.uuid4().hex}"
    )
    folder.remove_at_exit()
    return folder


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, purpose: str
) -> str:
    """Return ``output_dir`` if set, otherwise a new scratch folder for a one-off run."""
    return output_dir or create_scratch_folder(spark, purpose).path


def materialize(rows: DataFrame, folder: OwnedFolder | None = None) -> DataFrame:
    """Write ``rows`` to Parquet once and return a DataFrame backed by those files.

    This truncates the lineage like a checkpoint, but also preserves column pruning and gives
    the planner accurate size statistics.
    """
    spark = rows.sparkSession
    folder = folder or create_scratch_folder(spark, "rows")
    rows.write.mode("append").parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def temporarily_stored(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files when the context exits."""
    folder = create_scratch_folder(rows.sparkSession, "rows")
    try:
        yield materialize(rows, folder)
    finally:
        folder.remove()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a run summary, without Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)

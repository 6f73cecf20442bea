"""Locate and read raw tables by logical name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from perkmart.schemas import RAW_SCHEMAS, SIDE_SCHEMAS
from perkmart.sources import files
from perkmart.sources.stored import StoredTable


def export_path(data_dir: str, table: str) -> str:
    """Return the path of a table's Parquet export, which may be a single file or a folder."""
    return f"{data_dir}/{table}.parquet"


def raw_path(warehouse_dir: str, table: str) -> str:
    """Return the warehouse folder that stores a raw table's versions."""
    return f"{warehouse_dir}/raw/{table}"


def _is_in_warehouse(spark: SparkSession, data_dir: str, table: str) -> bool:
    has_export = files.exists(spark, export_path(data_dir, table))
    return not has_export and files.exists(spark, f"{data_dir}/raw")


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table from Parquet exports, or from a warehouse populated by the refresh."""
    if _is_in_warehouse(spark, data_dir, table):
        return StoredTable(spark, raw_path(data_dir, table), RAW_SCHEMAS[table]).read()
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(export_path(data_dir, table))


def raw_table_fingerprint(spark: SparkSession, data_dir: str, table: str) -> int:
    """Hash a raw table's file metadata for change detection, without reading file contents."""
    resolve_path = raw_path if _is_in_warehouse(spark, data_dir, table) else export_path
    files_df = spark.read.load(
        resolve_path(data_dir, table), "binaryFile", recursiveFileLookup=True
    )
    return (
        files_df.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
        or 0
    )


def read_side_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet export that is not part of the daily delivery."""
    return spark.read.schema(SIDE_SCHEMAS[table]).parquet(export_path(data_dir, table))

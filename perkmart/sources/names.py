"""Catalog registration for tables that store each version in a separate folder.

A registered table has a single partition, whose location is updated for each new version. Spark
fetches partitions from the catalog on every query, so even a session that has already read the
table sees the change immediately. Registered names are recorded alongside the versions, so every
writer updates them, whether or not it requested a catalog, and no writer cleans up a version that
a name may still reference.
"""

import json

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from perkmart.sources import files

PARTITION_SPEC = "edition = 'current'"
_ROOT_PROPERTY = "perkmart.root"


def sql_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class CatalogNames:
    """Manages the catalog names of the table stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def recorded(self) -> list[str]:
        return list(map(files.name_of, files.find(self.spark, self._note("*"))))

    def register(self, name: str, schema: StructType, version_path: str | None) -> None:
        """Register the table as ``name``. It reads as empty until a version exists."""
        spark = self.spark
        root = sql_string_literal(files.qualify_path(self.spark, self.root))
        if not self._leads_here(name):
            if spark.catalog.tableExists(name):
                if spark.catalog.getTable(name).tableType != "EXTERNAL":
                    raise ValueError(
                        f"{name} is taken by a view, or by a table that owns its rows"
                    )
                spark.sql(f"drop table {name}")
            spark.sql(
                f"""create table {name} ({schema.toDDL()}, edition string) using parquet
                partitioned by (edition) location {root}
                tblproperties ('{_ROOT_PROPERTY}' = {root})"""
            )
        if version_path:
            self._point(name, version_path)
        else:
            files.overwrite_text_file(spark, self._note(name), "[]")

    def switch(self, version_path: str) -> None:
        """Point all names at ``version_path``, skipping those registered in another catalog."""
        for name in self.recorded():
            if self._targets(name) != [
                files.name_of(version_path)
            ] and self._leads_here(name):
                self._point(name, version_path)

    def hold(self, version_path: str) -> bool:
        """Return whether any catalog name may still reference ``version_path``."""
        targets = map(self._targets, self.recorded())
        return any(
            folders is None or files.name_of(version_path) in folders
            for folders in targets
        )

    def _note(self, name: str) -> str:
        return f"{self.root}/_names/{name}"

    def _targets(self, name: str) -> list[str] | None:
        """Return the folders that ``name`` may reference, or None if a switch was interrupted."""
        return json.loads(files.read_text_file(self.spark, self._note(name)) or "null")

    def _leads_here(self, name: str) -> bool:
        if not self.spark.catalog.tableExists(name):
            return False
        properties = dict(self.spark.sql(f"show tblproperties {name}").collect())
        return properties.get(_ROOT_PROPERTY) == files.qualify_path(
            self.spark, self.root
        )

    def _point(self, name: str, version_path: str) -> None:
        spark = self.spark
        location = sql_string_literal(files.qualify_path(self.spark, version_path))
        # An empty metadata file protects every version from cleanup until the switch completes.
        files.overwrite_text_file(spark, self._note(name))
        if spark.sql(f"show partitions {name}").collect():
            spark.sql(
                f"alter table {name} partition ({PARTITION_SPEC}) set location {location}"
            )
        else:
            spark.sql(
                f"alter table {name} add partition ({PARTITION_SPEC}) location {location}"
            )
        files.overwrite_text_file(
            spark, self._note(name), json.dumps([files.name_of(version_path)])
        )

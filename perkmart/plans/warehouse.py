"""The warehouse directory maintained by the daily job."""

import copy
import datetime
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from perkmart.plans.fact import FACT_VIEW, build_fact
from perkmart.plans.staging import Staging
from perkmart.retry import Result, with_retry
from perkmart.schemas import RAW_SCHEMAS
from perkmart.sources import files
from perkmart.sources.csv_report import CsvReport
from perkmart.sources.lock import WriterLock
from perkmart.sources.raw import raw_path
from perkmart.sources.scratch import temporarily_stored
from perkmart.sources.stored import (
    Output,
    ReclaimResult,
    StoredTable,
    Version,
    VersionedFolder,
)

log = logging.getLogger(__name__)


class Warehouse:
    """Manages ``raw/<table>``, ``fact`` and ``report`` under one root, each replaced atomically."""

    def __init__(self, spark: SparkSession, root: str, retry_delay_seconds: float = 0):
        self.spark = spark
        self.root = root
        self.retry_delay_seconds = retry_delay_seconds
        self.fact = VersionedFolder(spark, f"{root}/fact")
        self.report = CsvReport(spark, f"{root}/report")
        self._lock: WriterLock | None = None

    @contextmanager
    def writing(self) -> Iterator["Warehouse"]:
        """Yield a copy of this warehouse that holds the writer lock, rejecting other writers.

        Superseded versions stay readable for in-flight queries until the run calls
        :meth:`reclaim`. If it fails before then, they are left for the next run to clean up.
        """
        with WriterLock(self.spark, self.root) as lock:
            locked = copy.copy(self)
            locked._lock, locked.fact, locked.report = (
                lock,
                self.fact.within(lock),
                self.report.within(lock),
            )
            yield locked

    def outputs(self) -> dict[str, Output]:
        """Return all output datasets, keyed by path relative to the root."""
        tables = map(files.name_of, files.find(self.spark, raw_path(self.root, "*")))
        raw_outputs = {f"raw/{table}": self.raw_folder(table) for table in tables}
        return raw_outputs | {"fact": self.fact, "report": self.report}

    def reclaim(self) -> dict[str, ReclaimResult]:
        """Clean up superseded and partially written versions of all :meth:`outputs`."""
        results = {name: output.reclaim() for name, output in self.outputs().items()}
        for path in (path for result in results.values() for path in result.left):
            log.warning("%s is superseded, and only its owner may remove it", path)
        return results

    def leftovers(self) -> list[str]:
        """List stale version paths. Takes the lock, as an active run could still be using some."""
        with self.writing():
            return [
                path
                for output in self.outputs().values()
                for path in output.superseded_paths()
            ]

    def raw_folder(self, table: str) -> VersionedFolder:
        return VersionedFolder(self.spark, raw_path(self.root, table)).within(
            self._lock
        )

    def read_raw(self, table: str) -> DataFrame:
        """Read a raw table. Until loaded it has no rows, and no columns unless in RAW_SCHEMAS."""
        schema = RAW_SCHEMAS.get(table)
        if schema is None:
            version = self.raw_folder(table).current()
            if version is None:
                return self.spark.range(0).select()
            schema = version.notes["schema"]
        return StoredTable(self.spark, raw_path(self.root, table), schema).read()

    def journal(self, run_date: datetime.date) -> VersionedFolder:
        """Return the run log folder that records the start and outcome of a date's runs."""
        return VersionedFolder(self.spark, f"{self.root}/_days/{run_date}")

    def days(self) -> list[datetime.date]:
        """Return the dates for which a run has started, in ascending order."""
        paths = files.find(self.spark, f"{self.root}/_days/*")
        return [datetime.date.fromisoformat(files.name_of(path)) for path in paths]

    def rebuild_fact(self, staging: Staging) -> Version:
        """Rebuild the fact table, recording ``rows`` and ``used`` counts in the version's notes."""

        def materialize_temp(df: DataFrame) -> DataFrame:
            return cleanup_stack.enter_context(temporarily_stored(df))

        def write_fact(path: str) -> dict:
            fact = build_fact(staging, materialize_temp)
            observation = Observation()
            used_count = count("used_transaction_id").alias("used")
            observed_fact = fact.observe(
                observation, count("*").alias("rows"), used_count
            )
            observed_fact.write.mode("append").parquet(path)
            return {
                **observation.get,
                "schema": fact.schema.toDDL(),
                "sale_date_formats": staging.sale_date_formats,
            }

        with ExitStack() as cleanup_stack:
            return self.fact.publish(write_fact)

    def staging(self, sale_date_formats: Sequence[str] = ()) -> Staging:
        return Staging(self.read_raw, sale_date_formats)

    def publish_views(self, staging: Staging | None = None) -> DataFrame:
        """Register the staging models and stored fact table as temp views and return the fact.

        Without ``staging``, sale dates are parsed with the formats used to build the fact table.
        """
        version = self.fact.current()
        if version is None:
            raise FileNotFoundError(f"no refresh has built a fact in {self.root} yet")
        (staging or self.staging(version.notes["sale_date_formats"])).publish()
        fact = self.spark.read.schema(version.notes["schema"]).parquet(version.path)
        fact.createOrReplaceTempView(FACT_VIEW)
        return fact

    def attempt(self, name: str, step: Callable[[], Result]) -> Result:
        """Run a step, retrying once on failure. A failed step publishes nothing."""
        return with_retry(name, step, self.retry_delay_seconds)

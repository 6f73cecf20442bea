"""Current customer profiles, upserted from versions that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from perkmart.functions.columns import present
from perkmart.functions.money import zero_if_null
from perkmart.operators.latest import latest_per_key
from perkmart.plans.links import PROFILE_ORDER
from perkmart.sources.stored import StoredTable


class CurrentProfiles:
    """The latest profile version per customer. ``writes`` counts how often the row was written."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = StoredTable(
            spark,
            root,
            "customer_id bigint, customer_history_id bigint, account_status string, "
            "consent string, consent_date date, writes int",
            keys=["customer_id"],
            found_by="customer_id",
        )

    def changes(self, versions: DataFrame) -> DataFrame:
        """Return the inserts and updates in staged ``versions`` as ``new`` and ``old`` profiles."""
        profile = struct(*PROFILE_ORDER)
        versions = versions.filter(present("customer_id"))
        incoming = latest_per_key(versions, ["customer_id"], PROFILE_ORDER)
        existing = self.table.read(keys=versions.select("customer_id"))
        joined = incoming.select("customer_id", profile.alias("new")).join(
            existing.select("customer_id", profile.alias("old"), "writes"),
            "customer_id",
            "left",
        )
        return joined.filter(~present("old") | (col("new") > col("old")))

    def apply(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Store the result of :meth:`changes`."""
        write_count = (zero_if_null("writes") + 1).alias("writes")
        self.table.add(changes.select("customer_id", "new.*", write_count), batch_id)

    def upsert(self, versions: DataFrame) -> None:
        """Upsert a batch. Only newer versions are applied, so a replayed batch writes no rows."""
        self.apply(self.changes(versions))

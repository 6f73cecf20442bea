"""Graph analysis of customers linked by voucher transfers or shared loyalty cards."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    least,
)

from perkmart.functions.columns import present
from perkmart.operators.graph import connected_components, page_rank
from perkmart.operators.joins import lookup_join
from perkmart.plans.journeys import analysis_staging, transfers
from perkmart.plans.staging import Staging
from perkmart.sources.scratch import materialize

PAIR_KEY = ["redeemer_id", "spender_id"]


def voucher_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate voucher transfers by redeemer and spender, and flag mutual pairs."""
    pairs = (
        transfers(analysis_staging(spark, data_dir))
        .groupBy(*PAIR_KEY)
        .agg(
            count_distinct("voucher_code").alias("vouchers"),
            count_distinct("transaction_id").alias("transactions"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
    )
    unordered_pair_window = Window.partitionBy(least(*PAIR_KEY), greatest(*PAIR_KEY))
    return pairs.withColumn("mutual", count("*").over(unordered_pair_window) == 2)


def voucher_sharing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of the transfer graph, such as households, resellers and rings."""
    endpoints = [least(*PAIR_KEY).alias("src"), greatest(*PAIR_KEY).alias("dst")]
    edges = materialize(
        transfers(Staging.read(spark, data_dir)).select(endpoints).distinct()
    )
    customer_id = explode(array("src", "dst")).alias("customer_id")
    degrees = (
        edges.select(customer_id)
        .groupBy("customer_id")
        .agg(count("*").alias("contacts"))
    )

    members = connected_components(edges).toDF("customer_id", "group_id")
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    groups = lookup_join(members.join(degrees, "customer_id"), group_sizes, "group_id")
    return groups.select("customer_id", "group_id", "group_size", "contacts")


def customer_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one person id to accounts that are transitively linked by shared loyalty cards."""
    redemptions = Staging.read(spark, data_dir).redemptions.filter(
        present("customer_id")
    )
    account_cards = materialize(
        redemptions.select("customer_id", "customer_number").distinct()
    )

    # Treat a card's smallest account id as its owner. Linking accounts to the owner avoids
    # generating all pairs, and counting a card only for its owner counts it once per person.
    owners = account_cards.groupBy("customer_number").agg(
        F.min("customer_id").alias("owner")
    )
    with_owners = lookup_join(account_cards, owners, "customer_number")
    owns_card = col("owner") == col("customer_id")
    card_counts = with_owners.groupBy("customer_id").agg(
        count_if(owns_card).alias("owned")
    )

    components = connected_components(
        with_owners.select("customer_id", "owner").toDF("src", "dst")
    )
    with_person_ids = card_counts.join(
        components.toDF("customer_id", "person_id"), "customer_id", "left"
    )
    accounts = materialize(
        with_person_ids.withColumn("person_id", coalesce("person_id", "customer_id"))
    )
    person_stats = accounts.groupBy("person_id").agg(
        count("*").alias("accounts"), F.sum("owned").alias("cards")
    )
    resolved = lookup_join(accounts, person_stats, "person_id")
    return resolved.select("customer_id", "person_id", "accounts", "cards")


def voucher_transfer_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Run PageRank on the transfer graph to find customers who collect others' vouchers."""
    transfer_records = transfers(Staging.read(spark, data_dir))
    transfer_counts = transfer_records.groupBy(*PAIR_KEY).agg(
        count_distinct("voucher_code")
    )
    edges = materialize(transfer_counts.toDF("src", "dst", "weight"))
    received_counts = (
        edges.groupBy("dst").sum("weight").toDF("customer_id", "vouchers_received")
    )
    scores = page_rank(edges, iterations).toDF("customer_id", "score")
    return scores.join(received_counts, "customer_id", "left").fillna(
        {"vouchers_received": 0}
    )

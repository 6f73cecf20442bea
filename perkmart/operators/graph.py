"""Graph algorithms on edge tables with integer ``src`` and ``dst`` columns.

Every iteration is checkpointed to shared storage, so losing an executor recomputes only one step.
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    when,
)

from perkmart.functions.money import sum_or_zero, zero_if_null
from perkmart.operators.joins import lookup_join
from perkmart.sources.scratch import materialize, create_scratch_folder


class _IterationCheckpointer:
    """Checkpoints each iteration, deleting the previous checkpoint once the new one is written."""

    def __init__(self):
        self._folder = None

    def store(self, df: DataFrame, metric: Column) -> tuple[DataFrame, float]:
        """Checkpoint ``df`` and return it with the aggregate ``metric`` from the same pass."""
        observation = Observation()
        previous_folder = self._folder
        self._folder = create_scratch_folder(df.sparkSession, "iteration")
        checkpoint = materialize(
            df.observe(observation, metric.alias("measure")), self._folder
        )
        if previous_folder:
            previous_folder.remove()
        return checkpoint, observation.get["measure"]


def _min_neighbours(links: DataFrame, key_alias: str) -> DataFrame:
    return links.groupBy(col("high").alias(key_alias)).agg(F.min("low").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    return lookup_join(links, _min_neighbours(links, "low"), "low").select(
        "high",
        coalesce("lowest", "low").alias("low"),
        col("lowest").isNotNull().alias("moved"),
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to the node's minimum neighbour."""
    is_changed = col("low") != col("lowest")
    return lookup_join(links, _min_neighbours(links, "high"), "high", "inner").select(
        when(is_changed, col("low")).otherwise(col("high")).alias("high"),
        col("lowest").alias("low"),
        is_changed.alias("moved"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, the smallest reachable node id.

    This is the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The edge count never grows, and it converges quickly even on long chains.
    """
    links = edges.filter(col("src") != col("dst")).select(
        greatest("src", "dst").alias("high"), least("src", "dst").alias("low")
    )
    links = materialize(links.distinct())
    checkpointer = _IterationCheckpointer()
    unchanged_steps = 0
    for step in cycle((_small_star, _large_star)):
        new_links = (
            step(links).groupBy("high", "low").agg(bool_or("moved").alias("moved"))
        )
        links, changed_count = checkpointer.store(new_links, count_if("moved"))
        unchanged_steps = 0 if changed_count else unchanged_steps + 1
        if unchanged_steps == 2:
            break
    members = links.select(col("high").alias("node"), col("low").alias("component"))
    return members.union(links.select("low", "low").distinct())


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Return each ``node`` and its PageRank ``score`` after exactly ``iterations`` iterations.

    ``edges`` needs a positive ``weight`` and is read several times, so materialize it first. Scores
    start uniform, and dangling nodes distribute theirs evenly across all nodes. A score is thus the
    sum of incoming contributions plus a shared base score, and only the former needs a table.
    """
    nodes = materialize(
        edges.select(explode(array("src", "dst")).alias("node")).distinct()
    )
    node_count = max(nodes.count(), 1)
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outgoing"))
    fraction = (damping * col("weight") / col("outgoing")).alias("fraction")
    transitions = materialize(
        lookup_join(edges, out_weights, "src").select("src", "dst", fraction)
    )

    checkpointer = _IterationCheckpointer()
    base_score = 1 / node_count
    incoming = nodes.select(col("node").alias("src"), lit(0.0).alias("received")).limit(
        0
    )
    for _ in range(iterations):
        contribution = col("fraction") * (zero_if_null("received") + base_score)
        updated = (
            transitions.join(incoming, "src", "left")
            .groupBy(col("dst").alias("src"))
            .agg(F.sum(contribution).alias("received"))
        )
        incoming, total = checkpointer.store(updated, sum_or_zero("received"))
        base_score = (1 - total) / node_count
    scores = nodes.join(incoming.withColumnRenamed("src", "node"), "node", "left")
    return scores.select("node", (zero_if_null("received") + base_score).alias("score"))

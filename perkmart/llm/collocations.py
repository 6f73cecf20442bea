"""Collocation extraction: find phrases whose parts occur together far more often than apart."""

from math import ceil, log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from perkmart.llm.corpus import Workspace, get_shuffle_partitions
from perkmart.llm.phrase_counts import count_phrases
from perkmart.operators.joins import lookup_join

_PHRASE_KEY = ["lang", "phrase"]
_MERGE_FAN_IN = 16
# Use decimal(38) because products of counts can overflow 64-bit integers.
_SCORE_EXPR = "1000000 * cast(a as decimal(38)) * a div (cast(l as decimal(38)) * r)"


def _drop_nested_phrases(candidates: DataFrame, nested_percent: int) -> DataFrame:
    """Drop candidates with at least ``nested_percent`` of their occurrences in one longer phrase.

    A phrase is at least as frequent as its extensions, so checking one-word extensions is enough.
    """
    subphrase_exprs = (
        expr(f"substring_index(phrase, ' ', {sign}(n_words - 1))") for sign in "+-"
    )
    subphrases = candidates.select(
        "lang", explode(array(*subphrase_exprs)).alias("phrase"), "a"
    )
    max_counts = (
        subphrases.filter("contains(phrase, ' ')")
        .groupBy(_PHRASE_KEY)
        .agg(F.max("a").alias("longer"))
    )
    not_nested = f"longer is null or 100 * longer < {nested_percent} * a"
    return (
        candidates.join(max_counts, _PHRASE_KEY, "left")
        .filter(not_nested)
        .drop("longer")
    )


def _scored(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Score each candidate by its lowest-scoring split, with the part counts ``l`` and ``r``."""
    splits = candidates.selectExpr("*", "explode(sequence(1, n_words - 1)) as k")
    for count_col, index_expr in (("l", "k"), ("r", "k - n_words")):
        splits = splits.withColumn(
            "part", expr(f"substring_index(phrase, ' ', {index_expr})")
        )
        part_counts = counts.selectExpr(
            "lang", "phrase as part", f"count as {count_col}"
        )
        splits = lookup_join(splits, part_counts, ["lang", "part"], "inner")
    min_split = F.min(struct(expr(_SCORE_EXPR).alias("score"), "k", "l", "r")).alias(
        "cut"
    )
    return (
        splits.groupBy(*_PHRASE_KEY, "a")
        .agg(min_split)
        .select(*_PHRASE_KEY, "a", "cut.*")
    )


def _rank_per_language(scored: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` phrases per language by ranking hash buckets and merging them in stages."""
    ranked = scored
    for level in range(
        max(ceil(log(get_shuffle_partitions(scored), _MERGE_FAN_IN)), 1), -1, -1
    ):
        partition_cols = "lang", pmod(xxhash64("phrase"), lit(_MERGE_FAN_IN**level))
        window = Window.partitionBy(*partition_cols).orderBy(
            desc("score"), desc("a"), "phrase"
        )
        ranked = ranked.withColumn("rank", row_number().over(window)).filter(
            col("rank") <= top
        )
    return ranked


def rank_collocations(
    counts: DataFrame, top: int = 2000, nested_percent: int = 50
) -> DataFrame:
    """Rank phrases by collocation score and return the ``top`` per language.

    The output columns are ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``,
    where ``n`` is the language's total word count.

    ``counts`` is a materialized result of :func:`count_phrases`; its multi-word phrases are the
    candidates. A phrase that occurs ``a`` times, split into parts that occur ``l`` and ``r`` times,
    scores ``floor(1000000 * a * a / (l * r))``. The lowest-scoring split is used, or the earliest
    on a tie. A candidate is dropped if a longer phrase containing it accounts for at least
    ``nested_percent`` of its occurrences. Score ties are broken by descending frequency, then by
    UTF-8 byte order.
    """
    candidates = counts.filter("n_words > 1").withColumnRenamed("count", "a")
    ranked = _rank_per_language(
        _scored(_drop_nested_phrases(candidates, nested_percent), counts), top
    )
    totals = counts.filter("n_words = 0").selectExpr("lang", "count as n")
    return ranked.join(totals, "lang").select(
        "lang", col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def find_collocations(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    top: int = 2000,
    nested_percent: int = 50,
) -> DataFrame:
    """Return the ``top`` collocations per language.

    Candidates have at most ``max_words`` words and occur at least ``min_count`` times. See
    :func:`rank_collocations` for the output columns and tie-breaking.

    A null ``lang`` is treated as ``und``, and null or empty texts have no words. Texts are never
    truncated and rows are not deduplicated. Other columns are ignored. An empty table, or a
    language without candidates, produces no rows.
    """
    with Workspace() as workspace:
        counts = workspace.store(count_phrases(docs, max_words, min_count))
        return workspace.result(rank_collocations(counts, top, nested_percent))

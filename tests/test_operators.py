"""Test the generic operators against brute-force results across many small range partitions."""

import datetime
import random
from collections import Counter, defaultdict
from itertools import combinations_with_replacement, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from perkmart.operators import ordering
from perkmart.operators.allocation import (
    allocate,
    sorted_with_group_total,
    with_group_total,
)
from perkmart.operators.checks import (
    null_rows,
    find_orphan_values,
    find_duplicate_values,
    run_checks,
)
from perkmart.operators.cooccurrence import count_cooccurrences, collect_item_sets
from perkmart.operators.graph import connected_components, page_rank
from perkmart.operators.joins import (
    HOT_KEY_SETTING,
    POSITION_COLUMN,
    find_hot_keys,
    join_one_to_many,
    lookup_join,
    salted_lookup_join,
)
from perkmart.operators.latest import latest_per_key
from perkmart.operators.ordering import cumulative_counts, exact_percentile, number_rows
from perkmart.operators.sequences import collapse_runs, with_nearest_days, with_streak
from perkmart.sources.scratch import create_small_df
from tests.support import assert_same_rows, get_physical_plan, collect_rows


@pytest.fixture
def fine(session):
    """Use 13 shuffle partitions without AQE coalescing so small inputs span many partitions."""
    session.conf.set("spark.sql.shuffle.partitions", "13")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def nulls_first(row):
    return [(value is not None, value or 0) for value in row]


def generate_random_pairs(count, keys, values, seed=3):
    rng = random.Random(seed)
    return [(rng.choice(keys), rng.choice(values)) for _ in range(count)]


def test_latest_per_key_takes_all_columns_from_same_row(spark):
    rows = [
        (1, 9, "old"),
        (1, 10, None),
        (2, None, "a"),
        (2, None, "b"),
        (None, 1, "x"),
        (None, 2, "y"),
    ]
    latest = latest_per_key(
        create_small_df(spark, rows, "k int, v int, s string"),
        ["k"],
        ["v"],
        F.count("*"),
    )
    assert_same_rows(latest, [(1, 10, None, 2), (2, None, "b", 2), (None, 2, "y", 2)])


def test_joins_keep_unmatched_rows_and_never_match_nulls(session):
    session.conf.set(HOT_KEY_SETTING, "20")
    left = generate_random_pairs(40, [1, 2, 3, 4, None], range(100))
    right = generate_random_pairs(90, [1, 1, 1, 1, 2, 5, None], range(3), seed=4)
    left_df = create_small_df(session, left, "k int, a int")
    right_df = create_small_df(session, right, "k int, b int")
    expected = [
        (k, a, b)
        for k, a in left
        for b in [b for j, b in right if k is not None and j == k] or [None]
    ]
    hot_keys = find_hot_keys(right_df, "k")
    assert_same_rows(hot_keys, [(1,)])
    assert_same_rows(
        join_one_to_many(left_df, right_df, "k", hot_keys).drop(POSITION_COLUMN),
        expected,
    )
    assert_same_rows(
        join_one_to_many(left_df, right_df, "k", None).drop(POSITION_COLUMN), expected
    )
    session.conf.set(HOT_KEY_SETTING, "5")
    assert_same_rows(salted_lookup_join(left_df, right_df, "k", ["a"]), expected)
    assert_same_rows(lookup_join(left_df, right_df, "k"), expected)


def test_finds_all_hot_keys_regardless_of_file_size(session, tmp_path):
    skewed_df = session.range(1_000_000).selectExpr("if(id < 900000, 7, id % 3) as k")
    skewed_df.write.parquet(str(tmp_path / "copies"))
    assert sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 100_000
    assert_same_rows(
        find_hot_keys(session.read.parquet(str(tmp_path / "copies")), "k"), [(7,)]
    )

    session.conf.set(HOT_KEY_SETTING, "3")
    assert (
        find_hot_keys(session.range(6_000).selectExpr("id % 2000 as k"), "k").count()
        == 2_000
    )


def test_group_totals_treat_null_keys_as_one_group(fine):
    rows = generate_random_pairs(200, [1, 1, 2, None], [None, *range(50)])
    totals = Counter()
    for key, amount in rows:
        totals[key] += amount or 0
    result = with_group_total(
        create_small_df(fine, rows, "k int, x int"), ["k"], "x", "total", ["x"]
    )
    assert_same_rows(result, [(key, amount, totals[key]) for key, amount in rows])


@pytest.mark.parametrize("crowded_rows", [20, 1000])
def test_sorted_group_totals_populate_all_rows_with_tied_sort_keys(fine, crowded_rows):
    fine.conf.set(HOT_KEY_SETTING, str(crowded_rows))
    keys = [(1, "a"), (1, "a"), (1, None), (None, "a"), (None, None)]
    pairs = generate_random_pairs(200, keys, [None, *range(50)])
    rows = [(*key, amount, n % 7 or None) for n, (key, amount) in enumerate(pairs)]
    rows += [
        (2, "alone", 5, 1),
        (3, "whole", 5, 1),
        (3, "whole", 0, 2),
        (4, "missing", None, 1),
    ]
    rows += [(5, "twice", 5, 1)] * 2 + [(6, "cancelled", 5, 1), (6, "cancelled", -5, 2)]
    totals = {}
    for k, j, amount, _ in rows:
        if amount is not None:
            totals[k, j] = totals.get((k, j), 0) + amount
    df = create_small_df(fine, rows, "k int, j string, x int, day int")
    result = sorted_with_group_total(df, ["k", "j"], "x", "total", ["day"]).collect()
    assert_same_rows(map(tuple, result), [(*row, totals.get(row[:2])) for row in rows])
    days = [row.day or 0 for row in result]
    assert days == sorted(days)


@pytest.mark.parametrize("crowded_rows", [20, 1000])
def test_sorted_group_totals_compute_group_stats_in_one_pass(session, crowded_rows):
    session.conf.set(HOT_KEY_SETTING, str(crowded_rows))
    rows_read = session.sparkContext.accumulator(0)

    def read_row(n):
        rows_read.add(1)
        return n % 3 or None, 1, n

    df = session.createDataFrame(
        session.sparkContext.range(90, numSlices=2).map(read_row),
        "k int, x int, day int",
    )
    result = sorted_with_group_total(df, ["k"], "x", "total", ["day"]).collect()
    assert [row.total for row in result] == [30] * 90
    # The other three passes attach the totals, sample the range partition bounds and sort the rows.
    assert rows_read.value == 4 * 90


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(None, 2.0), (None, 2.0), (None, None)],
        [
            (None, None),
            (1, None),
            (1, None),
            (2, None),
            (2, 3.0),
            (3, 0.0),
            (4, 0.1),
            (4, -0.1),
        ]
        + [(5, float("inf")), (6, float("nan")), (7, 1.5), (7, 1.5), (8, -4.0)],
    ],
)
def test_sorted_and_unsorted_group_totals_match_on_edge_cases(session, rows):
    numbered = [(n, *row) for n, row in enumerate(rows)]
    df = create_small_df(session, numbered, "n int, k int, x double")
    sorted_rows, unsorted_rows = (
        collect_rows(add_total(df, ["k"], "x", "total", ["n"]).select("n", "total"))
        for add_total in (sorted_with_group_total, with_group_total)
    )
    assert sorted_rows == sorted(unsorted_rows)


def test_allocation_rounds_each_share_independently(spark):
    rows = [("even", 1.0, 100.0)] * 3 + [
        ("zero", 5.0, 9.0),
        ("zero", -5.0, 9.0),
        ("missing", 2.0, None),
    ]
    df = create_small_df(spark, rows, "k string, w double, x double")
    shares = allocate(df, ["k"], "w", {"part": "x"}, ["w"]).select("k", "part")
    assert_same_rows(
        shares, [("even", 33.33)] * 3 + [("zero", None)] * 2 + [("missing", 0.0)]
    )


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("crowded_rows", [1, 100, 1000])
def test_rows_are_numbered_per_key_across_partitions_and_blocks(
    fine, monkeypatch, descending, crowded_rows
):
    fine.conf.set(HOT_KEY_SETTING, str(crowded_rows))
    monkeypatch.setattr(ordering, "_COPIES_PER_BLOCK", 7)
    rows = (
        generate_random_pairs(300, [1, 1, 1, 2, None], [None, *range(60)])
        + [(1, 30)] * 50
    )
    expected = [
        (row_number, *row)
        for _, group in groupby(
            sorted(rows, key=nulls_first, reverse=descending), lambda row: row[0]
        )
        for row_number, row in enumerate(group, 1)
    ]
    assert_same_rows(
        number_rows(
            create_small_df(fine, rows, "k int, v int"), "n", ["k"], descending
        ),
        expected,
    )


def test_unskewed_keys_are_numbered_with_one_window_and_one_shuffle(session):
    plan = get_physical_plan(
        number_rows(session.range(900).selectExpr("id % 70 as k", "id"), "n", ["k"])
    )
    assert (plan.count("Exchange"), plan.count("Window ")) == (
        1,
        1,
    ) and "parquet" not in plan


def test_percentiles_are_exact(fine):
    rows = generate_random_pairs(330, "aab", range(200))
    counts = cumulative_counts(
        create_small_df(fine, rows, "k string, v int"), ["v"], ["k"]
    )
    values = {key: sorted(v for k, v in rows if k == key) for key in "ab"}
    assert_same_rows(
        counts.groupBy("k").agg(exact_percentile("v", 50), exact_percentile("v", 90)),
        [
            (k, v[-(-len(v) * 50 // 100) - 1], v[-(-len(v) * 90 // 100) - 1])
            for k, v in values.items()
        ],
    )


def test_runs_are_merged_across_partitions(fine):
    rng = random.Random(5)
    states = {
        "steady": ["a"] * 150,
        "restless": [rng.choice(["a", "b", None]) for _ in range(150)],
        "phases": [
            s for s in ("a", None, "a", "b") for _ in range(rng.randrange(20, 60))
        ],
        "single": [None],
    }
    rows = [
        (key, 3 * n - 50, state)
        for key, values in states.items()
        for n, state in enumerate(values)
    ]
    expected = []
    for key in states:
        runs = [
            list(run)
            for _, run in groupby((r for r in rows if r[0] == key), lambda r: r[2])
        ]
        next_starts = [run[0][1] for run in runs[1:]] + [None]
        expected += [
            (key, run[0][1], end, len(run), run[0][2])
            for run, end in zip(runs, next_starts)
        ]
    df = create_small_df(fine, rows, "k string, position bigint, s string")
    assert_same_rows(collapse_runs(df, "k", "position", ["s"]), expected)


def test_nearest_days_and_streaks(spark):
    day = {n: datetime.date(2025, 1, n) for n in range(1, 32)} | {None: None}
    rows = [(1, day[n]) for n in (1, 5, 5, 12, 20, None)] + [
        (None, day[5]),
        (2, day[5]),
    ]
    events = [(1, day[5]), (1, day[15]), (1, None), (None, day[1])]
    df, events_df = (create_small_df(spark, r, "k int, d date") for r in (rows, events))
    nearest = [
        (None, 5),
        (5, 15),
        (5, 15),
        (5, 15),
        (15, None),
        (None, None),
        (None, None),
        (None, None),
    ]
    assert_same_rows(
        with_nearest_days(df, events_df, "k", "d", "prior", "following"),
        [
            (*row, day[prior], day[following])
            for row, (prior, following) in zip(rows, nearest)
        ],
    )
    assert_same_rows(
        with_streak(df.dropna(), "k", "d", 7, "streak").select("k", "streak"),
        [(1, 1)] * 4 + [(1, 2), (2, 1)],
    )


@pytest.mark.parametrize("max_cells", [50, 2**24])
def test_cooccurrences_match_brute_force_pair_counts(spark, max_cells):
    rows = generate_random_pairs(
        400, [None, 0, 0, 0, *range(40)], [None, 2**62, *range(-2, 20)]
    )
    item_sets = defaultdict(set)
    for holder, item in rows:
        if holder is not None and item is not None:
            item_sets[holder].add(item)
    pair_counts = Counter(
        p
        for items in item_sets.values()
        for p in combinations_with_replacement(sorted(items), 2)
    )
    df = collect_item_sets(
        create_small_df(spark, rows, "holder int, item bigint"), "holder", "item"
    )
    assert_same_rows(
        count_cooccurrences(df, max_cells),
        [(*pair, count) for pair, count in pair_counts.items()],
    )


def test_cooccurrences_handle_sparse_high_cardinality_items(spark):
    num_sets = 50_000
    df = spark.range(num_sets, numPartitions=2).selectExpr(
        "array(-1, 2 * id, 2 * id + 1) as items"
    )
    counts = count_cooccurrences(df).groupBy("holders").count()
    assert_same_rows(counts, [(num_sets, 1), (1, 5 * num_sets)])


def test_connected_components_on_chain_star_and_ring_graphs(spark):
    nodes = random.Random(7).sample(range(-500, 500), 130)
    chain = nodes[:80]
    star = nodes[80:120]
    ring = nodes[120:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), n) for n in star),
        *zip(ring, ring[1:] + ring[:1]),
    ]
    edges += [(900, 900), (901, None), edges[0], edges[0][::-1]]
    assert_same_rows(
        connected_components(create_small_df(spark, edges, "src bigint, dst bigint")),
        [
            (node, min(component))
            for component in (chain, star, ring)
            for node in component
        ],
    )


def test_page_rank_matches_reference_power_iteration(spark):
    edges = [(1, 2, 3), (1, 3, 1), (2, 3, 1), (3, 1, 2), (3, 5, 2), (4, 3, 7)]
    out_weight = Counter()
    for src, _, weight in edges:
        out_weight[src] += weight
    scores = dict.fromkeys(range(1, 6), 0.2)
    for _ in range(3):
        base = (0.15 + 0.85 * scores[5]) / 5
        scores = {
            node: base
            + 0.85
            * sum(scores[s] * w / out_weight[s] for s, d, w in edges if d == node)
            for node in scores
        }
    assert_same_rows(
        page_rank(create_small_df(spark, edges, "src int, dst int, weight int"), 3),
        scores.items(),
    )


def test_all_checks_run_even_when_one_fails(spark):
    child_df = create_small_df(
        spark, [(1,), (1,), (1,), (2,), (None,), (None,)], "k int"
    )
    parent_df = create_small_df(spark, [(2,), (2,), (None,)], "id int")
    once, per_row = lit(1), col("n_records")
    result = run_checks(
        {
            "filled": null_rows(child_df, "k").withColumn("failures", once),
            "unique": find_duplicate_values(child_df, "k").withColumn("failures", once),
            "known": find_orphan_values(child_df, "k", parent_df, "id").withColumn(
                "failures", per_row
            ),
            "fine": find_orphan_values(parent_df, "id", child_df, "k").withColumn(
                "failures", per_row
            ),
        }
    )
    assert result.failures == {"filled": 2, "unique": 1, "known": 3, "fine": 0}
    assert not result.passed


def test_lookup_join_shuffles_only_input_columns(session):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = create_small_df(session, [(10, "a"), (20, "b"), (30, None)], "x int, k string")
    lookup_df = create_small_df(
        session, [("a", 1), ("a", 2), (None, 3)], "k string, v int"
    )
    joined = lookup_join(df, lookup_df.groupBy("k").agg(F.sum("v").alias("v")), "k")
    plan_lines = get_physical_plan(joined).splitlines()
    assert sum("Exchange hashpartitioning(xxhash64" in line for line in plan_lines) == 2
    assert not any("Project" in line and "xxhash64" in line for line in plan_lines)
    assert_same_rows(joined, [("a", 10, 3), ("b", 20, None), (None, 30, None)])
    assert_same_rows(
        lookup_join(df, lookup_df, "k", "semi", nulls_match=True),
        [("a", 10), (None, 30)],
    )

import zlib
from collections import defaultdict
from random import Random

import pytest

from perkmart.llm import jobs
from perkmart.llm.sharding import assign_shards, write_shards
from perkmart.sources.scratch import create_small_df
from tests.llm.support import with_clashing_columns
from tests.support import assert_same_rows, collect_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def group_by_shard(assignment_df) -> dict[int, list]:
    shards = defaultdict(list)
    for row in assignment_df.orderBy("doc_id").collect():
        shards[row.shard].append(row)
    assert all(
        [row.slot for row in rows] == list(range(len(rows))) for rows in shards.values()
    )
    return shards


def test_shard_sizes_are_balanced_despite_source_skew(session):
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = Random(1)
    rows = [
        (n, "é" * rng.randrange(200), "en", "hot" if n % 2 else f"s{n % 30}", None)
        for n in range(1500)
    ]
    total_bytes = sum(len(row[1].encode()) + 16 for row in rows)
    shards = group_by_shard(
        assign_shards(
            create_small_df(session, rows, SCHEMA), target_bytes=total_bytes // 7 + 1
        )
    )
    assert sorted(shards) == list(range(7))
    assert all(
        abs(sum(row.size for row in shard) - total_bytes / 7) <= 414
        for shard in shards.values()
    )


def test_splits_on_widest_dimension(spark):
    grid = [(10 * x + y, "same", x, y) for x in range(8) for y in range(8)]
    docs_df = create_small_df(spark, grid, "doc_id long, text string, x int, y int")
    assignment_df = assign_shards(docs_df, ["x", "y"], shards=4).select(
        "doc_id", "shard"
    )
    assert_same_rows(
        assignment_df, [(doc_id, x // 4 * 2 + y // 4) for doc_id, _, x, y in grid]
    )


def test_shards_match_reference_kd_tree_leaves(spark):
    rng, num_shards = Random(2), 11
    rows = [
        (n, "x" * rng.randrange(300), rng.randrange(40), rng.random() ** 3)
        for n in range(400)
    ]
    leaf_bytes = sum(len(row[1]) + 16 for row in rows) / num_shards

    def get_range(node_rows: list[tuple], axis: int) -> float:
        return max(row[axis] for row in node_rows) - min(row[axis] for row in node_rows)

    def assign_leaves(
        node_rows: list[tuple], first_shard: int, num_leaves: int, start_offset: int
    ) -> list[tuple]:
        if num_leaves == 1:
            return [(row[0], first_shard) for row in node_rows]
        axis = max((2, 3), key=lambda n: get_range(node_rows, n) / get_range(rows, n))
        num_left = (num_leaves + 1) // 2
        right = sorted(node_rows, key=lambda row: (row[axis], row[0]))
        left = []
        offset = start_offset
        while (
            offset + (len(right[0][1]) + 16) / 2 < (first_shard + num_left) * leaf_bytes
        ):
            left.append(right.pop(0))
            offset += len(left[-1][1]) + 16
        return assign_leaves(left, first_shard, num_left, start_offset) + assign_leaves(
            right, first_shard + num_left, num_leaves - num_left, offset
        )

    docs_df = create_small_df(spark, rows, "doc_id long, text string, x int, y double")
    assignment_df = assign_shards(docs_df, ["x", "y"], num_shards).select(
        "doc_id", "shard"
    )
    assert_same_rows(assignment_df, assign_leaves(rows, 0, num_shards, 0))


def test_assigns_and_writes_edge_case_rows(spark, tmp_path):
    long_text = "x" * 2_000_000
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "s", 0),
        (None, "lost", "en", "s", 4),
    ]
    rows += [(3, long_text, "en", "s", len(long_text))] * 2
    docs_df = with_clashing_columns(create_small_df(spark, rows, SCHEMA))
    assignment_df = assign_shards(docs_df, shards=2)
    assert_same_rows(
        assignment_df.select("doc_id", "size", "text_crc32"),
        [
            (1, 16, 0),
            (2, 16, 0),
            (3, len(long_text) + 16, zlib.crc32(long_text.encode())),
        ],
    )
    write_shards(docs_df, assignment_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(
        "doc_id", "shard", "slot"
    )
    assert_same_rows(
        written_df, collect_rows(assignment_df.select("doc_id", "shard", "slot"))
    )

    assert (
        collect_rows(assign_shards(create_small_df(spark, [], SCHEMA), shards=40)) == []
    )
    with pytest.raises(ValueError):
        assign_shards(docs_df, shards=0)


def test_job_produces_forty_balanced_shards(spark, sample):
    shards = group_by_shard(jobs.document_shards(spark, sample))
    sizes = [[row.size for row in rows] for rows in shards.values()]
    mean_shard_bytes = sum(map(sum, sizes)) / 40
    max_doc_bytes = max(map(max, sizes))
    assert sorted(shards) == list(range(40)) and sum(map(len, sizes)) == 1000
    assert all(
        abs(sum(doc_sizes) - mean_shard_bytes) <= max_doc_bytes for doc_sizes in sizes
    )

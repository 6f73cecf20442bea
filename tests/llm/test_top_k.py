import math
from random import Random

import pytest
from pyspark.errors import PySparkException

from perkmart.llm import jobs, top_k
from perkmart.llm.top_k import quantize, search
from perkmart.sources.scratch import create_small_df
from tests.llm.support import assert_matches_sql, with_clashing_columns
from tests.support import assert_same_rows, collect_rows

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(
    embeddings: dict[int, list], query_ids: list[int], k: int
) -> list[tuple]:
    vectors = {
        vec_id: [math.floor(64 * x) for x in row] for vec_id, row in embeddings.items()
    }
    expected = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(map(int.__mul__, vectors[query_id], row))
            for vec_id, row in vectors.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return expected


@pytest.mark.parametrize("slices", [1, 3])
def test_tiled_search_matches_brute_force_with_duplicates_and_negative_scores(
    spark, slices
):
    rng = Random(slices)
    embeddings = {n: [rng.gauss(0.3, 0.2) for _ in range(7)] for n in range(-20, 280)}
    embeddings |= dict.fromkeys(range(0, 280, 3), [0.5] * 7) | {
        10: [-1.0] * 7,
        20: [0.0] * 7,
    }
    vectors_df = quantize(create_small_df(spark, embeddings.items(), SCHEMA))
    neighbors_df = search(
        vectors_df.filter("vec_id % 10 = 0"),
        vectors_df,
        5,
        slices,
        tile_queries=8,
        tile_rows=64,
    )
    assert_same_rows(
        neighbors_df, brute_force_top_k(embeddings, list(range(-20, 280, 10)), 5)
    )


def test_handles_edge_case_vectors(spark):
    valid = {
        1: [1.0, 2.0],
        2: [0.5],
        3: [],
        4: [3e6 + 0.02, -3e6],
        5: [3e6 + 0.05, 1.0],
    }
    invalid = {6: None, 7: [None, 1.0], 8: [math.nan], 9: [-math.inf], None: [1.0]}
    rows = [*valid.items(), *invalid.items(), (1, [1.0, 2.0]), (2, [0.25])]
    vectors_df = quantize(with_clashing_columns(create_small_df(spark, rows, SCHEMA)))
    assert_same_rows(
        search(vectors_df, vectors_df), brute_force_top_k(valid, list(valid), 20)
    )
    empty_df = quantize(create_small_df(spark, [], SCHEMA))
    assert (
        collect_rows(search(vectors_df, empty_df))
        == collect_rows(search(empty_df, empty_df))
        == []
    )


def test_large_magnitude_vectors_fail_only_when_a_top_k_score_overflows(spark):
    def find_neighbors(embeddings: dict, k: int):
        vectors_df = quantize(create_small_df(spark, embeddings.items(), SCHEMA))
        return search(vectors_df.filter("vec_id < 2"), vectors_df, k)

    # For query 0, vector 3's partial products overflow but cancel out, and vector 4's score
    # overflows but ranks last.
    embeddings = {
        0: [1e9, 1e9],
        1: [1.0, 1.0],
        2: [2e5, 0.0],
        3: [1e15, 7 - 1e15],
        4: [-1e15, 0.0],
    }
    assert_same_rows(
        find_neighbors(embeddings, 3), brute_force_top_k(embeddings, [0, 1], 3)
    )
    assert collect_rows(
        find_neighbors({1: [1.0, 1.0], 2: [2e7, 0.0], 3: [5.0]}, 1)
    ) == [(1, 1, 2, 81_920_000_000)]
    for overflow_case in (embeddings, {1: [1.0], 2: [1e30]}):
        with pytest.raises(PySparkException, match="does not fit 64 bits"):
            find_neighbors(overflow_case, 4)


def test_second_phase_rescans_few_tiles(spark, monkeypatch):
    original_scored = top_k._scored
    request_counts = []
    rng = Random(1)

    def count_and_score(requests_df, *args):
        request_counts.append(requests_df.count())
        return original_scored(requests_df, *args)

    monkeypatch.setattr(top_k, "_scored", count_and_score)
    embeddings = {n: [rng.gauss(0, 1) for _ in range(16)] for n in range(4000)}
    vectors_df = quantize(create_small_df(spark, embeddings.items(), SCHEMA))
    neighbors_df = search(
        vectors_df.filter("vec_id < 30"), vectors_df, k=3, tile_rows=200
    )
    assert_same_rows(neighbors_df, brute_force_top_k(embeddings, list(range(30)), 3))
    assert (
        request_counts[0] == 30 * 21 and 0 < request_counts[1] < request_counts[0] / 10
    )


def test_job_matches_reference_sql(spark, sample):
    result_df = jobs.nearest_vectors(spark, sample)
    assert_matches_sql(result_df, jobs.NEAREST_VECTORS_SQL, sample, "embeddings")

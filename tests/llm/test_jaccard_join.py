from collections import defaultdict
from itertools import combinations, product
from random import Random

import pyarrow as pa
import pytest

from perkmart.llm import jobs, set_products
from perkmart.llm.corpus import Workspace
from perkmart.llm.jaccard_join import find_similarity_components, find_similar_pairs
from perkmart.sources.scratch import create_small_df
from tests.llm.support import (
    brute_force_components,
    brute_force_similar_pairs,
    assert_matches_sql,
    documents,
    make_near_duplicate_chain,
    replace_words,
    random_text,
    shingles,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def tangled(monkeypatch) -> dict[int, str]:
    """Return chained near-duplicates, shared-prefix texts and excerpts, and force many tiles."""
    monkeypatch.setattr(set_products, "_ENTRIES_PER_SLICE", 600)
    texts = make_near_duplicate_chain(1, 120)
    texts += [
        f"{random_text(2, 60)} {random_text(1000 + n % 70, n % 23)}" for n in range(100)
    ]
    texts += [" ".join(words(3, 200)[n * 3 : n * 3 + 40 + n % 9]) for n in range(50)]
    Random(5).shuffle(texts)
    return dict(enumerate(texts))


def test_computes_overlaps_across_sparse_and_dense_columns(monkeypatch):
    monkeypatch.setattr(set_products, "_PANEL_CELLS", 500)
    rng = Random(1)
    left, right = (
        [
            {int(rng.paretovariate(0.4)) % 5000 for _ in range(n % 50)}
            for n in range(n_rows)
        ]
        for n_rows in (70, 90)
    )
    overlaps = set_products.compute_overlaps(
        *(pa.array(map(list, side), pa.list_(pa.int64())) for side in (left, right))
    )
    assert overlaps.tolist() == [
        [len(left_set & right_set) for right_set in right] for left_set in left
    ]


@pytest.mark.parametrize("percent", [60, 80])
def test_components_match_brute_force(spark, tangled, percent):
    components = find_similarity_components(documents(spark, tangled), percent)
    assert_same_rows(components, brute_force_components(tangled, percent))


def test_expanded_classes_and_pairs_match_brute_force_edges(spark, tangled):
    members, pairs = find_similar_pairs(documents(spark, tangled))
    expected = brute_force_similar_pairs(tangled, 80)
    classes = defaultdict(list)
    for doc_id, _, class_id in sorted(collect_rows(members)):
        classes[class_id].append(doc_id)
    edges = [pair for doc_ids in classes.values() for pair in combinations(doc_ids, 2)]
    for class_id, other_id, overlap, similarity in collect_rows(pairs):
        cross_edges = [
            tuple(sorted(pair))
            for pair in product(classes[class_id], classes[other_id])
        ]
        assert {expected[pair] for pair in cross_edges} == {
            overlap
        } and similarity >= 0.8
        edges += cross_edges
    assert sorted(edges) == sorted(expected) and len(classes) < len(tangled)


@pytest.fixture
def shipped(spark, monkeypatch):
    """Reduce the tile size and return an accumulator that counts the rows sent to tiles."""
    monkeypatch.setattr(set_products, "_ENTRIES_PER_SLICE", 6000)
    row_count = spark.sparkContext.accumulator(0)
    original_forest = set_products._forest

    def count_rows_and_build_forest(tile: pa.Table, percent: int) -> pa.Table:
        row_count.add(len(tile))
        return original_forest(tile, percent)

    monkeypatch.setattr(set_products, "_forest", count_rows_and_build_forest)
    return row_count


def test_work_scales_linearly_with_near_duplicate_cluster_size(spark, shipped):
    rng, original = Random(2), words(1, 150)
    copies = [
        replace_words(original, rng.sample(range(150), n % 6), n) for n in range(1500)
    ]
    components = find_similarity_components(
        documents(spark, enumerate(map(" ".join, copies)))
    )
    assert components.filter("component_id = 0").count() >= 1000
    assert 0 < shipped.value < 2 * len(copies)


def test_non_core_row_is_pruned_after_first_edge(spark, shipped):
    """Every third copy drops three words, putting its similarity to the original just too low."""
    rng = Random(2)
    original = words(1, 120)
    row_counts = []
    for size in (2000, 8000):
        sampled_indices = (
            sorted(rng.sample(range(120), 119 - n % 3)) for n in range(size)
        )
        texts = (" ".join(original[i] for i in indices) for indices in sampled_indices)
        rows = [
            (n, len(shingle_set), list(map(hash, shingle_set)))
            for n, shingle_set in enumerate(map(shingles, texts))
        ]
        sets = create_small_df(spark, rows, "node long, size long, columns array<long>")
        component_expr = "if(node % 3 < 2, 0, node) as component"
        with Workspace() as workspace:
            members = sets.selectExpr(
                "0L as block", "node", component_expr, "size as entries"
            )
            edges = set_products.find_spanning_edges(members, sets, 80, workspace)
            assert edges.filter("dst = 0").distinct().count() == size // 3
        row_counts.append(shipped.value - sum(row_counts))
    assert row_counts[1] < 5 * row_counts[0]


def test_inclusive_threshold_and_edge_case_rows(spark):
    long_doc_words = words(3, 200_000)
    rows = [
        (1, "a b c d e f g h"),
        (2, "A  b\tc d e f g h i"),
        (3, "a b c d e f g"),
        (4, "few Words"),
        *[(5, " few\nwords ")] * 2,
        (6, None),
        (7, " "),
        (8, ""),
        (None, "few words"),
        (10, " ".join(long_doc_words)),
        (-9, " ".join(replace_words(long_doc_words, range(0, 200_000, 100), 1))),
    ]
    assert_same_rows(
        find_similarity_components(with_clashing_columns(documents(spark, rows))),
        [
            (1, 4, 1),
            (2, 5, 1),
            (3, 3, 3),
            (4, 1, 4),
            (5, 1, 4),
            *((doc_id, 0, doc_id) for doc_id in (6, 7, 8)),
            (10, 199_996, -9),
            (-9, 199_996, -9),
        ],
    )


def test_handles_empty_input(spark):
    assert collect_rows(find_similarity_components(documents(spark, []))) == []
    assert [collect_rows(df) for df in find_similar_pairs(documents(spark, []))] == [
        [],
        [],
    ]


def test_job_matches_reference_sql(spark, sample):
    result = jobs.jaccard_components(spark, sample)
    assert_matches_sql(result, jobs.JACCARD_COMPONENTS_SQL, sample, "documents")

from random import Random

import numpy as np

from perkmart.llm import jobs, set_products
from perkmart.llm.near_duplicates import CirculantMinHash, find_near_duplicates
from tests.llm.support import (
    brute_force_components,
    assert_matches_sql,
    documents,
    replace_words,
    random_text,
    with_clashing_columns,
    words,
    write_documents,
)
from tests.support import assert_same_rows, collect_rows


def test_signatures_use_circular_shifts_and_estimate_jaccard_similarity():
    minhash = CirculantMinHash(bands=100, rows_per_band=5, seed=3)
    elements = np.random.default_rng(1).integers(1 << 64, size=1000, dtype=np.uint64)
    left_sig, right_sig = minhash.signatures([elements[:800], elements[200:]])
    positions = minhash.scatter[elements[:800] >> np.uint64(43)]
    permutation = minhash.circle[: 1 << 21]
    assert [np.roll(permutation, -shift)[positions].min() for shift in (0, 7)] == [
        left_sig[0],
        left_sig[7],
    ]
    assert abs((left_sig == right_sig).mean() - 0.6) < 0.08


def test_finds_edges_between_non_hub_documents(spark, tmp_path, monkeypatch):
    """Cover successively mutated near-duplicates and short texts that share a prefix."""
    monkeypatch.setattr(set_products, "_ENTRIES_PER_SLICE", 1500)
    monkeypatch.setattr(set_products, "_PANEL_CELLS", 500)
    rng, variants = Random(5), [words(1, 100)]
    for seed in range(120):
        variants.append(
            replace_words(rng.choice(variants), rng.sample(range(100), seed % 4), seed)
        )
    texts = [" ".join(variant) for variant in variants]
    suffixes = [random_text(1000 + n % 40, 3 + n % 29) for n in range(100)]
    texts += [f"{random_text(2, 60)} {suffix}" for suffix in suffixes]
    rng.shuffle(texts)
    data_dir = write_documents(tmp_path, dict(enumerate(texts)))
    result = jobs.near_duplicate_groups(spark, data_dir)
    assert_matches_sql(result, jobs.NEAR_DUPLICATE_GROUPS_SQL, data_dir, "documents")
    assert_same_rows(
        result.drop("kept"), brute_force_components(dict(enumerate(texts)), 75)
    )
    assert 10 < result.filter("kept").count() < 200


def test_inclusive_threshold_and_edge_case_rows(spark):
    long_doc_words = words(3, 200_000)
    rows = [
        (1, "a b c d e f g"),
        (2, "A  b\tc d e f g h"),
        (3, "a b c d e f x"),
        (4, "few Words"),
        (5, " few\nwords "),
        (5, " few\nwords "),
        (6, None),
        (7, " "),
        (8, ""),
        (None, "few words"),
        (10, " ".join(long_doc_words)),
        (-9, " ".join(replace_words(long_doc_words, range(0, 200_000, 100), 1))),
    ]
    assert_same_rows(
        find_near_duplicates(with_clashing_columns(documents(spark, rows))),
        [
            (1, 3, 1, True),
            (2, 4, 1, False),
            (3, 3, 3, True),
            (4, 1, 4, True),
            (5, 1, 4, False),
            *((doc_id, 0, doc_id, True) for doc_id in (6, 7, 8)),
            (10, 199_996, -9, False),
            (-9, 199_996, -9, True),
        ],
    )


def test_handles_empty_input(spark):
    assert collect_rows(find_near_duplicates(documents(spark, []))) == []


def test_job_matches_reference_sql(spark, sample):
    result = jobs.near_duplicate_groups(spark, sample)
    assert_matches_sql(result, jobs.NEAR_DUPLICATE_GROUPS_SQL, sample, "documents")

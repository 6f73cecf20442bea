import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from perkmart.llm import batches, jobs, phrase_counts
from perkmart.llm.collocations import find_collocations, rank_collocations
from perkmart.llm.hat_trie import HatTrie
from perkmart.llm.phrase_counts import count_phrases
from perkmart.sources.scratch import create_small_df
from tests.llm.support import assert_matches_sql, random_text, with_clashing_columns
from tests.support import assert_same_rows, collect_rows

TEXTS_SCHEMA = "lang string, text string"


def reference_ngram_counts(rows: list[tuple], max_words: int) -> list[tuple]:
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(rb"[.,;:!?\n-\r]", (text or "").encode().lower()):
            words = re.findall("[^ \t]+", segment.decode())
            for start in range(len(words)):
                for size in range(min(max_words, len(words) - start) + 1):
                    phrase = " ".join(words[start : start + size])
                    counts["und" if lang is None else lang, phrase, size] += 1
    return [(*key, count) for key, count in counts.items()]


def test_trie_bursts_on_frequent_prefixes_and_preserves_counts():
    rng = np.random.default_rng(1)
    trie = HatTrie(3, slot_bits=4)
    expected = Counter()
    for _ in range(8):
        keys = (rng.zipf(1.5, (500, 3)) % 1000).astype(np.int32)
        trie.add(keys, np.full(len(keys), 2))
        expected.update(2 * list(map(tuple, keys.tolist())))
    keys, counts = trie.entries()
    assert sorted(zip(map(tuple, keys.tolist()), counts.tolist())) == sorted(
        expected.items()
    )
    burst_keys = {
        low
        for low, child in zip(trie.lows, trie.children)
        if isinstance(child, HatTrie)
    }
    assert 1 in burst_keys and len(burst_keys) < len({key[0] for key in expected}) / 3


@pytest.mark.parametrize("max_words", [1, 3, 4])
def test_counts_are_exact_with_spills_split_prefixes_and_early_merges(
    spark, monkeypatch, max_words
):
    limits = {"_TRIE_BYTES": 1, "_MERGE_BYTES": 500, "_CROWDED_COUNT": 60}
    for name, limit in limits.items():
        monkeypatch.setattr(phrase_counts, name, limit)
    monkeypatch.setattr(batches, "_CHUNK_BYTES", 4000)
    session = spark.newSession()
    rng = Random(max_words)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    fragments = ["of the "] * 9 + [
        "a ",
        "A\t",
        "É ",
        "é ",
        "\0",
        "\x1f ",
        ". ",
        "\r\n",
        "b",
        "#656E ",
    ]
    fragments += [f"{word} " for word in random_text(1, 8).split()]
    langs = ["en", "en", None, "und", "", "two words"]
    rows = [
        (rng.choice(langs), "".join(rng.choices(fragments, k=n % 70)))
        for n in range(300)
    ]
    counts = count_phrases(create_small_df(session, rows, TEXTS_SCHEMA), max_words)
    assert_same_rows(counts, reference_ngram_counts(rows, max_words))


def test_hot_prefix_is_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(phrase_counts, "_CROWDED_COUNT", 200)
    texts = spark.range(3000).selectExpr(
        "binary('#') as label", "binary('order no ' || id) as text"
    )
    runs = phrase_counts._build_runs(
        texts, 3, phrase_counts._find_hot_prefixes(texts, 3), partitions=10
    )
    partition_sizes = collect_rows(
        runs.selectExpr("partition", "length(depths) as n")
        .groupBy("partition")
        .sum("n")
    )
    assert max(size for _, size in partition_sizes) < 0.15 * sum(
        size for _, size in partition_sizes
    )


def test_collocations_match_hand_computed_example(spark):
    rows = [
        *[("en", "New York City. ice cream")] * 2,
        ("en", "new york, NEW\tyork; new york! hot dog? hot dog: new"),
        ("en", "los angeles times\nlos angeles times\nlos angeles\nlos angeles"),
        (None, "ha ha ha"),
        ("de", "nur einmal"),
        ("de", None),
        ("de", ""),
    ]
    result = find_collocations(
        with_clashing_columns(create_small_df(spark, rows, TEXTS_SCHEMA)),
        min_count=2,
        top=4,
    )
    # "los angeles" is dropped because exactly half of its occurrences are part of a longer phrase.
    # "new york city" ranks fifth, outside the top 4.
    assert_same_rows(
        result,
        [
            ("en", 1, "hot dog", 2, 2, 2, 31, 1_000_000),
            ("en", 2, "ice cream", 2, 2, 2, 31, 1_000_000),
            ("en", 3, "new york", 5, 6, 5, 31, 833_333),
            ("en", 4, "los angeles times", 2, 4, 2, 31, 500_000),
            ("und", 1, "ha ha", 2, 3, 3, 3, 444_444),
        ],
    )


def test_scores_are_exact_beyond_64_bits(spark):
    a, n = 10**15, 5 * 10**15
    rows = [
        ("en", "", 0, n),
        ("en", "x", 1, a),
        ("en", "y", 1, a + 1),
        ("en", "x y", 2, a),
    ]
    counts = create_small_df(
        spark, rows, "lang string, phrase string, n_words int, count long"
    )
    assert collect_rows(rank_collocations(counts)) == [
        ("en", 1, "x y", a, a, a + 1, n, 999_999)
    ]


def test_handles_long_text_and_empty_input(spark):
    long_text = f"{random_text(2, 400_000)} {'salt lake. ' * 10}"
    result = find_collocations(
        create_small_df(spark, [("en", long_text)], TEXTS_SCHEMA)
    )
    assert collect_rows(result.select("phrase", "a", "n")) == [
        ("salt lake", 10, 400_020)
    ]
    assert (
        collect_rows(find_collocations(create_small_df(spark, [], TEXTS_SCHEMA))) == []
    )


def test_job_matches_reference_sql(spark, sample):
    result = jobs.top_collocations(spark, sample)
    assert_matches_sql(result, jobs.TOP_COLLOCATIONS_SQL, sample, "documents")

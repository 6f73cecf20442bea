from collections import defaultdict
from itertools import pairwise

import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from perkmart.llm import jobs, packing, tokenization
from tests.llm.support import documents, random_text, with_clashing_columns
from tests.support import collect_rows


@given(st.lists(st.integers(1, 16), max_size=60))
def test_best_fit_decreasing_matches_linear_search(lengths):
    capacities = []
    for length in sorted(lengths, reverse=True):
        if max(capacities, default=0) < length:
            capacities.append(16)
        capacities[
            capacities.index(min(free for free in capacities if free >= length))
        ] -= length
    sequences = packing.best_fit_decreasing(lengths, 16)
    assert sorted(sum(sequences, [])) == list(range(len(lengths)))
    assert sorted(16 - sum(lengths[n] for n in seq) for seq in sequences) == sorted(
        capacities
    )


def test_sort_is_stable_and_capacity_ties_prefer_latest_sequence():
    assert packing.best_fit_decreasing([2, 5, 2, 5, 5], 8) == [[1], [3, 2], [4, 0]]


def segments_by_document(table, length: int) -> dict:
    ids, positions = (
        packing.as_matrix(table[n], length) for n in ("input_ids", "position_ids")
    )
    segments = defaultdict(list)
    for row, input_ids, position_ids in zip(
        table.to_pylist(), ids.tolist(), positions.tolist()
    ):
        bounds, n_tokens = list(pairwise(row["cu_seqlens"])), row["n_tokens"]
        assert position_ids[:n_tokens] == [
            n for start, stop in bounds for n in range(stop - start)
        ]
        assert set(input_ids[n_tokens:]) <= {2} and not any(position_ids[n_tokens:])
        for doc_id, offset, (start, stop) in zip(
            row["doc_ids"], row["doc_offsets"], bounds
        ):
            segments[doc_id].append((offset, input_ids[start:stop]))
    return {
        doc_id: [tokens for _, tokens in sorted(doc_segments)]
        for doc_id, doc_segments in segments.items()
    }


def test_documents_can_be_reconstructed_from_packed_sequences(
    spark, transducer, tmp_path
):
    rows = [(n, random_text(n, n)) for n in range(40)] + [
        (50, random_text(1, 400_000)),
        (None, "no id"),
    ]
    docs = with_clashing_columns(
        documents(spark, [*rows, (60, None), (61, "twice"), (61, "twice")])
    )
    sequences = packing.pack_sequences(docs, transducer, length=64, pool_tokens=500)
    packing.write_sequences(sequences, str(tmp_path / "packed"))
    table = pq.read_table(tmp_path / "packed")
    assert len(set(table["sequence_id"].to_pylist())) == len(table)

    tokens_by_doc = dict(
        collect_rows(
            tokenization.encode(docs, transducer).select("doc_id", "token_ids")
        )
    )
    tokens_with_eos = {
        doc_id: [*ids, 2] for doc_id, ids in tokens_by_doc.items() if ids is not None
    }
    expected = {
        n: [ids[i : i + 64] for i in range(0, len(ids), 64)]
        for n, ids in tokens_with_eos.items()
    }
    assert segments_by_document(table, 64) == expected | {61: expected[61] * 2}


def test_handles_empty_input(spark, transducer, tmp_path):
    sequences = packing.pack_sequences(documents(spark, []), transducer)
    assert (
        collect_rows(packing.write_sequences(sequences, str(tmp_path / "packed"))) == []
    )


def test_job_packs_all_tokens_with_under_one_percent_padding(spark, sample):
    table = jobs.packed_sequences(spark, sample).toArrow()
    n_tokens = sum(table["n_tokens"].to_pylist())
    assert n_tokens == sum(
        row[1] + 1 for row in collect_rows(jobs.tokenized_documents(spark, sample))
    )
    assert len(
        segments_by_document(table, 2048)
    ) == 1000 and n_tokens > 0.99 * 2048 * len(table)

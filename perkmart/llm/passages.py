"""Find and remove long duplicate and near-duplicate passages across documents.

:mod:`perkmart.llm.seeds` joins documents on shared k-mers. For document pairs with enough matches,
:mod:`perkmart.llm.chaining` chains the matches and aligns the words along each chain.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, desc, sort_array, struct

from perkmart.llm import batches, chaining, seeds
from perkmart.llm.corpus import Workspace, select_unique_documents

_PASSAGE_COLUMNS = (
    "doc_id",
    "source_id",
    "start",
    "end",
    "source_start",
    "source_end",
    "edits",
)


def _align_regions(regions: DataFrame, min_words: int, identity: float) -> DataFrame:
    def align_region(region: dict) -> Iterator[tuple]:
        columns = ("ours", "theirs", "xs", "ys")
        x = region["start"]
        y = region["source_start"]
        words, source_words, xs, ys = (
            np.frombuffer(region[c], np.int32).tolist() for c in columns
        )
        # In repetitive text, many seeds match one source position. Keep the first in each window.
        matches = sorted(zip(xs, ys), reverse=True)
        anchors = {
            (2 * pos // min_words, src_pos): (pos, src_pos) for pos, src_pos in matches
        }
        for match in chaining.align(
            words, source_words, anchors.values(), identity, min_words
        ):
            spans = (
                match.start + x,
                match.end + x,
                match.source_start + y,
                match.source_end + y,
            )
            yield region["doc_id"], region["source_id"], *spans, match.edits

    def align_partition(
        record_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batches.iter_chunks(record_batches, "ours"):
            passages = [
                passage
                for region in chunk.to_pylist()
                for passage in align_region(region)
            ]
            matrix = np.array(passages, np.int64).reshape(-1, len(_PASSAGE_COLUMNS))
            yield pa.record_batch(list(matrix.T), _PASSAGE_COLUMNS)

    return batches.map_batches(
        regions, align_partition, ", ".join(f"{c} long" for c in _PASSAGE_COLUMNS)
    )


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    window = Window.partitionBy("doc_id").orderBy(
        "start", desc("end"), *_PASSAGE_COLUMNS
    )
    max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        passages.withColumn("reached", max_end)
        .filter("end > ifnull(reached, 0)")
        .drop("reached")
    )


def find_repeated_passages(
    docs: DataFrame, min_words: int = 50, identity: float = 0.8
) -> DataFrame:
    """Find passages of at least ``min_words`` that also occur in a document with a smaller id.

    Returns one row per passage. Words are split on ASCII whitespace, with A-Z lowercased. ``start``
    and ``end`` are word offsets in ``doc_id``, and ``source_start`` and ``source_end`` are word
    offsets in ``source_id``; ends are exclusive. The two spans have matching first and last words.
    They differ by at most ``edits`` word substitutions, insertions or deletions, leaving at least
    an ``identity`` fraction of the longer span unchanged. Passages may overlap but are never
    nested. If several sources are found for the same span, the smallest id is reported. Repeats
    within a document are ignored.

    A passage is detected if its seeds do not occur before its source. If excerpts of it appear
    earlier, an exact copy is still detected, as is an edited copy that shares a seed class with
    its source.

    Null, empty and short texts have no passages, and long texts are never truncated. Rows with a
    null id are dropped, and rows with the same id count as one document. Other columns are ignored,
    and an empty input produces no passages.
    """
    if min_words < 1 or not 0.5 < identity <= 1:
        raise ValueError(
            "a passage needs a word, and an identity above 0.5 and up to 1"
        )
    with Workspace() as workspace:
        regions = seeds.find_regions(
            select_unique_documents(docs), min_words, identity, workspace
        )
        return workspace.result(
            _drop_nested_passages(_align_regions(regions, min_words, identity))
        )


def _remove_spans(text: bytes, spans: Iterable[tuple[int, int]]) -> bytes:
    parts, cursor = [], 0
    for start, end in spans:
        parts.append(text[cursor:start])
        cursor = max(cursor, end)
    return b"".join([*parts, text[cursor:]])


def _remove_chunk_passages(chunk: pa.RecordBatch) -> list[pa.Array]:
    has_passages = chunk["passages"].is_valid()
    texts = chunk["text"].filter(has_passages)
    passages = chunk["passages"].filter(has_passages)
    if not len(texts):
        return [chunk["text"]]
    data, offsets = batches.flatten_bytes(texts)
    (starts, ends), cleaned_texts = (
        batches.find_word_boundaries(offsets, batches.non_whitespace_mask(data)),
        [],
    )
    for index, doc_passages in enumerate(passages.to_pylist()):
        first_word, base = starts.searchsorted(offsets[index]), offsets[index]
        spans = (
            (
                starts[first_word + p["start"]] - base,
                ends[first_word + p["end"] - 1] - base,
            )
            for p in doc_passages
        )
        cleaned = _remove_spans(data[base : offsets[index + 1]].tobytes(), spans)
        cleaned_texts.append(cleaned.decode(errors="replace"))
    return [
        pc.replace_with_mask(
            chunk["text"], has_passages, pa.array(cleaned_texts, texts.type)
        )
    ]


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return ``doc_id``, its sorted ``passages`` (null if none), and ``text`` with them removed.

    Each passage is removed from the start of its first word to the end of its last word. Sources
    have smaller ids, so the earliest occurrence is always kept.
    """
    passage = struct("start", "end", "source_id", "source_start", "source_end", "edits")
    by_doc = passages.groupBy("doc_id").agg(
        sort_array(collect_list(passage)).alias("passages")
    )
    joined = select_unique_documents(docs).join(
        by_doc.hint("shuffle_hash"), "doc_id", "left"
    )
    return batches.add_columns(
        joined, "text string", _remove_chunk_passages, also_reads=["passages"]
    )

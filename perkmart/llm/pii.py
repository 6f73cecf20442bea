"""Detect and redact personally identifiable information (PII).

Patterns detect fixed-format entities. A skip-chain conditional random field (CRF) adds names,
secrets and account numbers. Its skip edges link mentions of the same word within a document, so a
name introduced once ("Dr. Okafor") is also detected where it has no contextual cue.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    concat,
    greatest,
    length,
    lit,
    struct,
    substr,
    substring,
    upper,
    when,
)

from perkmart.llm import batches, crf, pii_examples, pii_patterns
from perkmart.llm.corpus import draw
from perkmart.llm.pii_features import Text, Tokens, describe
from perkmart.llm.pii_patterns import Span

LABELS = ("other", "name", "secret", "account")
KINDS = (*pii_patterns.KINDS, *LABELS[1:])

_SPANS_SCHEMA = "spans array<struct<kind: string, start: int, end: int>>"
_SPANS = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


class Tagger(NamedTuple):
    """A trained CRF, the context cues that make plain words candidates, and its common words."""

    keys: np.ndarray
    weights: np.ndarray
    potentials: np.ndarray
    cues: np.ndarray
    ordinary_words: frozenset[str]

    def labels(self, graph: crf.Graph) -> np.ndarray:
        return crf.SkipChainCrf(self.keys, self.weights, self.potentials).labels(graph)


def fit_tagger(
    examples: Sequence[tuple[str, Sequence[Span]]], ordinary_words: Iterable[str] = ()
) -> Tagger:
    """Train a tagger on texts labelled with name, secret and account spans, ignoring other kinds.

    ``ordinary_words`` are lowercase common words that help distinguish "Dear Customer" from
    "Dear Ngozi".
    """
    common_words = frozenset(ordinary_words)
    texts = pa.array([text for text, _ in examples], pa.string())
    text = Text(texts, partial(describe, ordinary_words=common_words))
    starts = text.characters(text.starts, text.owners)
    labels = np.zeros(len(text.starts), int)
    for (_, spans), lo, hi in zip(examples, text.bounds, text.bounds[1:]):
        for kind, *span_bounds in spans:
            if kind in LABELS:
                labels[slice(*lo + starts[lo:hi].searchsorted(span_bounds))] = (
                    LABELS.index(kind)
                )
    cues = text.telling_contexts(labels)
    tokens = Tokens(text, cues)
    return Tagger(
        *crf.fit(tokens.graph, labels[tokens.places], len(LABELS)), cues, common_words
    )


def fit_default_tagger(
    docs: DataFrame,
    ordinary_words: Iterable[str] = (),
    sample_rows: int = 1000,
    excerpt_length: int = 1500,
) -> Tagger:
    """Train on synthetic entities inserted into excerpts of at most ``sample_rows`` documents.

    Each excerpt starts at a random offset, so texts of any length can be used. The excerpts provide
    examples of the corpus's non-PII capitalised words, and any word that appears in lowercase in at
    least two of them is added to ``ordinary_words``. Lines containing digits are dropped, since
    real secrets and numbers would otherwise be labelled as non-PII.
    """
    fraction = 2 * sample_rows / max(docs.count(), 1)
    start = draw("text") * greatest(length("text") - excerpt_length, lit(0)) + 1
    excerpt = substring("text", start.cast("int"), excerpt_length).alias("text")
    sample = (
        docs.filter(draw("doc_id") < fraction)
        .select(draw("doc_id").alias("draw"), excerpt)
        .dropna()
    )
    excerpts = [
        row.text for row in sample.orderBy("draw", "text").limit(sample_rows).collect()
    ]
    base_texts = [re.sub(r"(?m)^.*\d.*$", "", text) for text in excerpts]
    doc_freq = Counter(
        word for text in base_texts for word in set(re.findall(r"\w+", text))
    )
    frequent_words = (
        word for word, count in doc_freq.items() if count > 1 and word.islower()
    )
    common_words = sorted({*ordinary_words, *frequent_words})
    return fit_tagger(
        pii_examples.generate_examples(
            base_texts, sample_rows, ordinary_words=common_words
        ),
        common_words,
    )


def _sort_and_filter_spans(spans: list[Span]) -> Iterator[Span]:
    """Yield spans in sorted order, dropping tagger spans contained in an earlier span."""
    max_end = 0
    for kind, start, end in sorted(
        spans, key=lambda span: (span[1], KINDS.index(span[0]))
    ):
        if kind in pii_patterns.KINDS or end > max_end:
            yield kind, start, end
        max_end = max(max_end, end)


def _detect_spans(
    texts: pa.Array, tagger: Tagger, cache: batches.BoundedCache
) -> list[list[Span]]:
    text = Text(texts, cache.__getitem__)
    doc_spans: list[list[Span]] = [[] for _ in range(len(texts))]
    candidate_offsets = np.flatnonzero(
        batches.digit_mask(text.data) | (text.data == ord("@"))
    )
    for doc_idx in np.flatnonzero(
        np.diff(np.searchsorted(candidate_offsets, text.offsets))
    ).tolist():
        doc_bytes = text.data[
            text.offsets[doc_idx] : text.offsets[doc_idx + 1]
        ].tobytes()
        doc_spans[doc_idx].extend(
            pii_patterns.find_pattern_spans(doc_bytes.decode(errors="replace"))
        )
    tokens = Tokens(text, tagger.cues)
    for doc_idx, label, start, end in tokens.spans(tagger.labels(tokens.graph)):
        doc_spans[doc_idx].append((LABELS[label], start, end))
    return [list(_sort_and_filter_spans(spans)) for spans in doc_spans]


def find_personal_data(
    docs: DataFrame, tagger: Tagger, keep_text: bool = True
) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start`` and ``end`` of all PII found in ``text``.

    Offsets are in code points, and ends are exclusive. Spans are sorted by start, then in
    :data:`KINDS` order; spans of different kinds may overlap. The tagger only adds to the pattern
    matches. Each row is processed independently and in full. Null and empty texts have no spans.

    Duplicate rows get identical spans, and an empty input stays empty. Other columns pass through
    unchanged, including nulls, except that an existing ``spans`` column is replaced.
    """
    cache = batches.BoundedCache(
        partial(describe, ordinary_words=tagger.ordinary_words)
    )
    shared_state = batches.share(docs.sparkSession, (tagger, cache))

    def tag_chunk(chunk: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(_detect_spans(chunk["text"], *shared_state.value), _SPANS)]

    return batches.add_columns(docs, _SPANS_SCHEMA, tag_chunk, keep_source=keep_text)


def redacted(text_col: str = "text", spans_col: str = "spans") -> Column:
    """Replace each span with a placeholder such as ``[EMAIL]``, merging overlapping spans."""

    def redact_span(acc: Column, span: Column) -> Column:
        gap = substring(text_col, acc["end"] + 1, span["start"] - acc["end"])
        updated = concat(acc["text"], gap, lit("["), upper(span["kind"]), lit("]"))
        return struct(
            when(span["start"] >= acc["end"], updated)
            .otherwise(acc["text"])
            .alias("text"),
            greatest(acc["end"], span["end"]).alias("end"),
        )

    initial = struct(lit("").alias("text"), lit(0).alias("end"))
    return aggregate(
        spans_col,
        initial,
        redact_span,
        lambda acc: concat(acc["text"], substr(text_col, acc["end"] + 1)),
    )

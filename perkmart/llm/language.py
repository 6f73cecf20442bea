"""Language identification by kernel ridge regression on character n-grams.

Uses the blended spectrum presence kernel: the number of character 1- to 4-grams two texts share,
divided by the geometric mean of their distinct n-gram counts. The Nystrom approximation restricts
the solution to a few landmark texts, whose weights are then combined into one scoring matrix.
"""

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from perkmart.llm import batches
from perkmart.llm.corpus import Workspace, draw
from perkmart.sources.scratch import create_small_df

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
_TEXT_BATCH_SIZE = 32
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")


class LanguageModel(NamedTuple):
    """Language classifier with one column of n-gram ``weights`` per language."""

    languages: list[str]
    weights: np.ndarray


def _normalize_character(character: str) -> int:
    """Return the lowercase code point of a letter or mark; map anything else to a space."""
    is_letter_or_mark = unicodedata.category(character)[0] in "LM"
    return ord(character.lower()[0]) if is_letter_or_mark else _SPACE


def extract_ngram_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each batch's hashed n-gram presence matrix and a mask of texts containing a letter."""
    padding = " " * (_MAX_NGRAM_LENGTH - 1)
    for start in range(0, len(texts), _TEXT_BATCH_SIZE):
        batch = (
            texts.slice(start, _TEXT_BATCH_SIZE).cast(pa.large_binary()).fill_null(b"")
        )
        strings = [text.decode(errors="replace") for text in batch.to_pylist()]
        padded = [f"{padding}{text}{padding}" for text in strings]
        raw_codes = np.frombuffer(
            "".join([*padded, padding]).encode("utf-32-le"), np.uint32
        )
        normalization_table = np.bincount(raw_codes).astype(np.uint32)
        unique_codes = np.flatnonzero(normalization_table)
        normalization_table[unique_codes] = [
            _normalize_character(chr(code)) for code in unique_codes.tolist()
        ]
        codes = normalization_table[raw_codes]

        row_offsets = np.repeat(
            np.arange(len(padded)) * _NUM_FEATURES, list(map(len, padded))
        )
        features = np.zeros(len(padded) * _NUM_FEATURES, bool)
        hashes = np.zeros(len(row_offsets), np.uint32)
        for step in range(_MAX_NGRAM_LENGTH):
            hashes += codes[step : step + len(row_offsets)]
            hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint32(15)
            features[
                row_offsets
                + (hashes * _HASH_MULTIPLIER >> np.uint32(32 - _FEATURE_BITS))
            ] = True
        has_letter = np.array([any(map(str.isalpha, text)) for text in strings])
        yield features.reshape(-1, _NUM_FEATURES), has_letter


def kernel(texts: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Compute the kernel matrix between two sets of texts given as rows of packed presence bits."""
    overlaps = np.array(
        [np.bitwise_count(landmarks & bits).sum(axis=1) for bits in texts], float
    )
    ngram_counts = [
        np.bitwise_count(matrix).sum(axis=1) for matrix in (texts, landmarks)
    ]
    return overlaps / np.sqrt(np.outer(*ngram_counts))


def _pack_features(chunk: pa.RecordBatch) -> list[pa.Array]:
    bits = [
        np.packbits(row).tobytes()
        for features, _ in extract_ngram_features(chunk["text"])
        for row in features
    ]
    return [pa.array(bits, pa.binary())]


def _unpack_features(bits: pa.Array) -> np.ndarray:
    return batches.flatten_bytes(bits)[0].copy().view(np.uint64).reshape(len(bits), -1)


def _sample_by_language(docs: DataFrame, sample_rows: int) -> DataFrame:
    """Sample distinct texts about evenly across languages, targeting ``sample_rows`` in total."""
    labelled = docs.select("lang", "text").dropna()
    counts = labelled.groupBy("lang").count().collect()
    rates = [(lang, sample_rows / len(counts) / count) for lang, count in counts]
    with_rates = labelled.join(
        create_small_df(docs.sparkSession, rates, "lang string, rate double"), "lang"
    )
    sampled = with_rates.filter(draw("text") < col("rate")).filter(
        col("text").rlike(r"\p{L}")
    )
    deduplicated = sampled.select("lang", "text").distinct()
    packed = batches.add_columns(
        deduplicated, "bits binary", _pack_features, keep_source=False
    )
    return packed.withColumn("order", draw("bits", "lang"))


def fit_language_model(
    docs: DataFrame, sample_rows: int = 8_000, landmarks: int = 512, ridge: float = 0.1
) -> LanguageModel:
    """Fit a one-vs-rest regression for each ``lang`` on at most ``sample_rows`` texts.

    Rows with no language or no letters are ignored, and duplicates count once. Executors compute
    the kernel; only that bounded matrix is collected and solved on the driver. If there are no
    usable rows, the returned model has no languages.
    """
    with Workspace() as workspace:
        sample = workspace.store(_sample_by_language(docs, sample_rows))
        landmark_rows = sample.orderBy("order").limit(landmarks).toArrow()
        if not len(landmark_rows):
            return LanguageModel([], np.zeros((_NUM_FEATURES, 0), np.float32))
        landmark_bits = _unpack_features(landmark_rows["bits"].combine_chunks())

        def compute_landmark_kernel(chunk: pa.RecordBatch) -> list[pa.Array]:
            kernel_rows = kernel(_unpack_features(chunk["bits"]), landmark_bits).astype(
                np.float32
            )
            return [pa.array([row.tobytes() for row in kernel_rows], pa.binary())]

        rows = batches.add_columns(
            sample, "kernel binary", compute_landmark_kernel, "bits", False
        )
        rows = rows.orderBy("order").limit(sample_rows).toArrow()

    languages, labels = np.unique(rows["lang"].to_pylist(), return_inverse=True)
    cross_kernel = np.frombuffer(
        b"".join(rows["kernel"].to_pylist()), np.float32
    ).reshape(len(rows), -1)
    eigenvalues, eigenvectors = np.linalg.eigh(kernel(landmark_bits, landmark_bits))
    whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
        eigenvalues[eigenvalues > 1e-6]
    )
    features = cross_kernel @ whitening
    gram = features.T @ features + ridge * np.eye(features.shape[1])
    dual_coefs = whitening @ np.linalg.solve(
        gram, features.T @ np.eye(len(languages))[labels]
    )

    weights = np.zeros((_NUM_FEATURES, len(languages)))
    for bits, dual_coef in zip(landmark_bits, dual_coefs):
        ngrams = np.flatnonzero(np.unpackbits(bits.view(np.uint8)))
        weights[ngrams] += dual_coef / np.sqrt(len(ngrams))
    return LanguageModel(languages.tolist(), weights.astype(np.float32))


def predict_languages(
    docs: DataFrame, model: LanguageModel, keep_text: bool = True
) -> DataFrame:
    """Add the highest-scoring language as ``lang_pred``, along with its ``score``.

    Scores are clipped to [0, 1] and are low for text unlike the training data. Ties go to the
    language that sorts first. Null text, text with no letters, or a model with no languages yields
    ``und`` with score 0. Predictions depend only on the text, which is never truncated.

    Duplicate rows get identical results, and empty input returns no rows. Other columns pass
    through unchanged, including nulls, unless overwritten by an output column of the same name.
    """
    shared_model = batches.share(docs.sparkSession, model)

    def predict(chunk: pa.RecordBatch) -> list[pa.Array]:
        languages, weights = shared_model.value
        label_indices, scores = [], []
        for features, has_letter in extract_ngram_features(chunk["text"]):
            ngram_counts = np.array([np.count_nonzero(row) for row in features])
            raw_scores = (
                features.astype(np.float32) @ weights / np.sqrt(ngram_counts)[:, None]
            )
            undetermined_scores = np.where(has_letter, -np.inf, np.inf)
            label_indices.append(
                np.column_stack([raw_scores, undetermined_scores]).argmax(axis=1)
            )
            scores.append(
                raw_scores.max(axis=1, initial=0).clip(max=1).round(4) * has_letter
            )
        labels = pa.array([*languages, UNDETERMINED], pa.string())
        return [
            labels.take(np.concatenate(label_indices)),
            pa.array(np.concatenate(scores)),
        ]

    return batches.add_columns(
        docs, "lang_pred string, score double", predict, keep_source=keep_text
    )

import numpy as np
import pyarrow as pa
import pytest

from perkmart.llm import jobs, language
from perkmart.llm.corpus import read_table
from perkmart.sources.scratch import create_small_df
from tests.llm.support import documents, random_text, with_clashing_columns
from tests.support import assert_same_rows, collect_rows

ENGLISH = "the weather was fine and the children were playing in the garden"
RUSSIAN = "погода была хорошая и дети играли в саду"
SCHEMA = "doc_id long, text string, lang string"


def test_kernel_approximates_ngram_cosine_similarity():
    def extract_ngrams(text: str) -> set[str]:
        padded = f"   {text}      "
        return {
            padded[n : n + size] for size in range(1, 5) for n in range(len(padded) - 3)
        }

    texts = [ENGLISH, "the garden the garden", RUSSIAN]
    ((features, _),) = language.extract_ngram_features(pa.array(texts))
    bits = np.packbits(features, axis=1).view(np.uint64)
    ngram_sets = list(map(extract_ngrams, texts))
    expected = [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngram_sets] for a in ngram_sets
    ]
    assert language.kernel(bits, bits) == pytest.approx(np.array(expected), abs=0.02)


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    def generate_text(lang: str, seed: int) -> str:
        return random_text(seed, 12).translate(str.maketrans("aeiou", lang[0] * 5))

    langs = ["aa", "oo", "üü"] * 10
    train_texts, test_texts = (
        [generate_text(lang, base_seed + n) for n, lang in enumerate(langs)]
        for base_seed in (0, 50)
    )
    features = np.vstack(
        [
            block
            for block, _ in language.extract_ngram_features(
                pa.array(train_texts + test_texts)
            )
        ]
    )
    normalized = features / np.sqrt(features.sum(axis=1))[:, None]
    train_kernel, test_kernel = np.split(normalized @ normalized[:30].T, 2)
    scores = test_kernel @ np.linalg.solve(
        train_kernel + 0.1 * np.eye(30), np.tile(np.eye(3), (10, 1))
    )

    model = language.fit_language_model(
        create_small_df(spark, zip(range(30), train_texts, langs), SCHEMA)
    )
    rows = sorted(
        collect_rows(
            language.predict_languages(
                documents(spark, enumerate(test_texts)), model, False
            )
        )
    )
    assert [row[1] for row in rows] == [langs[best] for best in scores.argmax(axis=1)]
    assert [row[2] for row in rows] == pytest.approx(
        scores.max(axis=1).clip(0, 1), abs=2e-4
    )


def test_breaks_ties_alphabetically_by_language(spark):
    model = language.fit_language_model(
        create_small_df(spark, [(1, ENGLISH, "zz"), (2, ENGLISH, "en")], SCHEMA)
    )
    assert (
        language.predict_languages(documents(spark, {1: ENGLISH}), model)
        .first()
        .lang_pred
        == "en"
    )


def test_classifies_held_out_documents_accurately(spark, sample):
    labels = read_table(spark, sample, "documents").select("doc_id", "lang")
    rows = jobs.document_languages(spark, sample).join(labels, "doc_id").collect()
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert (
        len(rows) == 1000 and 200 < len(is_correct) < 300 and np.mean(is_correct) > 0.98
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_handles_edge_case_rows(spark):
    train_data = [(1, ENGLISH, "en")] * 3 + [
        (None, RUSSIAN, "ru"),
        (2, None, "xx"),
        (3, "12", "xx"),
    ]
    train_data = create_small_df(spark, [*train_data, (4, "unlabelled", None)], SCHEMA)
    model = language.fit_language_model(with_clashing_columns(train_data))
    assert model.languages == ["en", "ru"]

    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?"),
        (None, "ДЕТИ В САДУ"),
        *[(4, "they were")] * 2,
    ]
    rows += [(5, "1 " * 500_000 + RUSSIAN), (6, "天气很好")]
    docs = with_clashing_columns(documents(spark, rows))
    predictions = language.predict_languages(docs, model)
    assert_same_rows(
        predictions.filter("not doc_id <=> 6").selectExpr(
            "doc_id", "lang_pred", "score > 0"
        ),
        [(n, "und", False) for n in (1, 2, 3)]
        + [(None, "ru", True), (4, "en", True), (4, "en", True), (5, "ru", True)],
    )
    assert predictions.filter("doc_id = 6").first().score < 0.2


def test_predicts_undetermined_without_training_labels(spark):
    empty_df = create_small_df(spark, [], SCHEMA)
    model = language.fit_language_model(empty_df)
    assert collect_rows(language.predict_languages(empty_df, model)) == []
    predictions = language.predict_languages(
        documents(spark, {1: ENGLISH}), model, keep_text=False
    )
    assert collect_rows(predictions) == [(1, "und", 0.0)]

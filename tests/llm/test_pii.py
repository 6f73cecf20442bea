"""All names, addresses, numbers and credentials in these tests are synthetic."""

import hashlib
import re
from itertools import product
from random import Random
from string import ascii_letters, digits

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from perkmart.llm import crf, jobs, pii, pii_examples, tokenization
from perkmart.llm.corpus import read_table
from perkmart.llm.pii_patterns import KINDS, find_pattern_spans
from tests.llm.support import documents, random_text, with_clashing_columns
from tests.support import assert_same_rows, collect_rows


def reference_spans(text: str) -> list[tuple]:
    """Find PII spans with naive regexes, as a simple but slow reference implementation."""

    def passes_luhn(number: str) -> bool:
        doubled = "".join(
            str(int(d) * (1 + n % 2)) for n, d in enumerate(reversed(number))
        )
        return sum(map(int, doubled)) % 10 == 0

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match, _: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match, _: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, number: 12 <= len(number) <= 19 and passes_luhn(number),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, number: 9 <= len(number) <= 15),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@settings(max_examples=500)
@given(
    st.lists(
        st.sampled_from([*"1.@ -+_é(", "256", "a.b", "4242", "4242 4242 4242", "0.7.7"])
    )
)
def test_linear_time_patterns_match_reference(parts):
    assert list(find_pattern_spans("".join(parts))) == reference_spans("".join(parts))


def test_belief_propagation_is_exact_on_tree_and_approximate_on_loopy_graph():
    rng = np.random.default_rng(0)
    unary = rng.normal(size=(3, 4))
    potentials = rng.normal(size=(2, 3, 3)) / 2
    for skip_edges, tolerance in (([[0], [2]], 1e-9), ([[0, 1], [2, 3]], 0.02)):
        edges, exact = [np.array([[0, 2], [1, 3]]), np.array(skip_edges)], np.zeros(
            (3, 4)
        )
        for labels in map(np.array, product(range(3), repeat=4)):
            edge_scores = (
                table[labels[a], labels[b]].sum()
                for table, (a, b) in zip(potentials, edges)
            )
            exact[labels, range(4)] += np.exp(
                unary[labels, range(4)].sum() + sum(edge_scores)
            )
        marginals, _ = crf.propagate_beliefs(unary, edges, potentials)
        assert np.abs(marginals - exact / exact.sum(axis=0)).max() < tolerance


@pytest.fixture(scope="module")
def tagger(spark, sample):
    frequent_words = tokenization.read_model(spark).frequent_words()
    return pii.fit_default_tagger(
        read_table(spark, sample, "documents"), frequent_words
    )


def redact(docs_df, tagger):
    return pii.find_personal_data(docs_df, tagger).select("doc_id", pii.redacted())


def test_redacts_every_mention_of_an_introduced_entity(spark, tagger):
    later_mentions = "we walked for an hour. Okafor was late, and so OKAFOR paid"
    texts = {1: f"é then Dr. Ngozi Okafor came and {later_mentions}", 2: later_mentions}
    texts[3] = (
        'set token = "9f86d081884c7d659a2feaa0c55ad015" and mail x.y@example.org or 10.0.0.1'
    )
    texts[4] = (
        "the account number 55-1234-9876 is the same as 5512349876 but not 7712349876"
    )
    assert dict(collect_rows(redact(documents(spark, texts), tagger))) == {
        1: "é then Dr. [NAME] came and we walked for an hour. [NAME] was late, and so [NAME] paid",
        2: later_mentions,
        3: 'set token = "[SECRET]" and mail [EMAIL] or [IP]',
        4: "the account number [ACCOUNT] is the same as [ACCOUNT] but not 7712349876",
    }


def test_redacts_lowercase_words_after_a_cue_or_as_repeat_mentions(spark, tagger):
    texts = {1: "use the password: swordfish and then type swordfish again"}
    texts[2] = "then Dr. Okafor came and we walked with okafor at noon"
    texts[3] = "we saw a swordfish in the secret garden with okafor at noon"
    assert dict(collect_rows(redact(documents(spark, texts), tagger))) == {
        1: "use the password: [SECRET] and then type [SECRET] again",
        2: "then Dr. [NAME] came and we walked with [NAME] at noon",
        3: texts[3],
    }


def test_skip_edges_improve_recall_on_held_out_texts(spark, tagger):
    background_texts = [random_text(n, 150) for n in range(50)]
    examples = pii_examples.generate_examples(
        background_texts, 200, 99, sorted(tagger.ordinary_words)
    )
    docs_df = documents(spark, [(n, text) for n, (text, _) in enumerate(examples)])
    expected = {(n, *span) for n, (_, spans) in enumerate(examples) for span in spans}

    def predict_spans(model) -> set[tuple]:
        rows = pii.find_personal_data(docs_df, model).collect()
        return {
            (row.doc_id, *s) for row in rows for s in row.spans if s.kind not in KINDS
        }

    skip_chain_spans = predict_spans(tagger)
    linear_chain_spans = predict_spans(
        tagger._replace(potentials=tagger.potentials * [[[1]], [[0]]])
    )
    assert len(skip_chain_spans & expected) > 0.85 * max(
        len(expected), len(skip_chain_spans)
    )
    assert len(linear_chain_spans & expected) < 0.7 * len(expected)


def held_out_cases() -> list[tuple[str, str, str | None]]:
    """Return (template, value, kind) cases unseen in training; kind is None for non-PII values."""
    rng = Random(3)

    def generate_codes(alphabet: str, length: int, prefix: str = "") -> list[str]:
        return [prefix + "".join(rng.choices(alphabet, k=length)) for _ in range(4)]

    names = """Lena Fischer|Amara Nwosu|Kenji Watanabe|Priya Raman|Mateo Alvarez|Ingrid Solberg|
        Omar Haddad|Chloé Lefèvre|Piotr Adam Nowak|Grace Hill""".split(
        "|"
    )
    groups = {
        (
            "Author: {}|interviewed {} today|Attn: {}|we thank {}, who|a photo of {}.",
            "name",
        ): [name.strip() for name in names],
        (
            "AWS_SECRET_ACCESS_KEY={}|dbPassword: '{}'|export GITHUB_TOKEN={}",
            "secret",
        ): [
            *generate_codes("0123456789abcdef", 40),
            *generate_codes(ascii_letters + digits, 32),
            "hunter2x",
            "sunshine",
        ],
        ("credential: {}|sign in with {} today", "secret"): generate_codes(
            ascii_letters + digits, 36
        ),
        ("member number {}|policy no. {}", "account"): generate_codes(digits, 9),
        ("wire it to {} today", "account"): generate_codes(digits, 20, "DE"),
        ("Dear {},|please contact {}|Subject: {}|ask our {} today", None): [
            "Customer",
            "Support",
            "Human Resources",
            "Technical Services Team",
        ],
        ("fixed in commit {}|sha256: {}|etag = {}", None): generate_codes(
            "0123456789abcdef", 40
        ),
        ("it has {} inhabitants|total: {}", None): generate_codes(digits, 8),
        ("the key to {} is|color: {}|the passport {} was|written by {}", None): [
            "success",
            "purple",
        ],
    }
    return [
        (template, value, kind)
        for (templates, kind), values in groups.items()
        for template, value in product(templates.split("|"), values)
    ]


def test_detects_entities_in_held_out_templates(spark, tagger):
    texts, expected = {}, set()
    for doc_id, (template, value, kind) in enumerate(held_out_cases()):
        texts[doc_id] = f"as we said before, {template.format(value)} and that was all"
        start = texts[doc_id].index(value)
        expected |= {(doc_id, kind, start, start + len(value))} if kind else set()
    rows = pii.find_personal_data(documents(spark, texts), tagger).collect()
    predicted = {
        (row.doc_id, *span)
        for row in rows
        for span in row.spans
        if span.kind not in KINDS
    }
    assert len(predicted & expected) >= 0.9 * len(predicted) and len(
        predicted & expected
    ) >= 0.85 * len(expected)


def test_training_text_is_sampled_from_long_documents(spark):
    docs_df = documents(spark, dict.fromkeys(range(5), f"{random_text(1, 40)} " * 500))
    assert (
        set(random_text(1, 40).split())
        <= pii.fit_default_tagger(docs_df, sample_rows=10).ordinary_words
    )


def test_handles_edge_case_rows(spark, tagger):
    long_text = "a" * 300_000 + " " + "1" * 300_000 + " " + random_text(1, 100_000)
    rows = [
        (1, None),
        (None, ""),
        (2, "a@b.c"),
        (2, "a@b.c"),
        (3, f"{long_text} 😀 +1 234 567 890"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    assert_same_rows(
        redact(docs_df, tagger),
        [
            (1, None),
            (None, ""),
            (2, "[EMAIL]"),
            (2, "[EMAIL]"),
            (3, f"{long_text} 😀 [PHONE]"),
        ],
    )
    empty_df = documents(spark, [])
    assert (
        collect_rows(redact(empty_df, pii.fit_default_tagger(empty_df, sample_rows=20)))
        == []
    )


def test_job_preserves_pattern_spans_without_tagging_plain_text(spark, sample):
    texts = dict(
        collect_rows(read_table(spark, sample, "documents").select("doc_id", "text"))
    )
    for row in jobs.personal_data(spark, sample).collect():
        spans = sorted(
            reference_spans(texts[row.doc_id]), key=lambda s: (s[1], KINDS.index(s[0]))
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            [span[0] for span in spans].count(kind) for kind in KINDS
        ]
        tagger_spans = [
            span
            for span in row.spans.split(",")
            if span and span not in serialized_spans
        ]
        assert len(tagger_spans) == texts[row.doc_id].count('token = "')
        assert set(serialized_spans) <= set(row.spans.split(","))

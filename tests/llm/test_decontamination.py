import re
from random import Random

from perkmart.llm import jobs
from perkmart.llm.corpus import read_table
from perkmart.llm.decontamination import find_leaks
from perkmart.sources.scratch import create_small_df
from tests.llm.support import documents, random_text, with_clashing_columns, words
from tests.support import assert_same_rows, collect_rows

# Synthetic benchmark question.
TEMPLATE = (
    "{0} walks {2} {4} to the market and meets {1} there. Then {3} carries {5} baskets of pears "
    "back home. How far has {0} walked?"
)
QUESTION = TEMPLATE.format("Tom", "Ann", "3", "Tom", "miles", "five")


def benchmark(spark, rows):
    return create_small_df(spark, rows, "item_id long, text string")


def test_detects_only_consistent_slot_substitutions(spark):
    variants = {
        1: QUESTION,
        2: re.sub(r"[.?]", " ,\n", QUESTION.lower()),
        3: TEMPLATE.format("Émile", "Zoe", "1,200.5", "Émile", "km", "12"),
        4: TEMPLATE.format("Bob", "Zoe", "7", "Carl", "km", "12"),
        5: TEMPLATE.format("Bob", "Bob", "7", "Bob", "km", "12"),
        6: "Tom walks 3 miles to the market and buys bread.",
    }
    docs = {
        n: f"{random_text(n, 30)} {text} {random_text(-n - 9, 30)}"
        for n, text in variants.items()
    }
    leaks = find_leaks(documents(spark, docs), benchmark(spark, [(70, QUESTION)]))
    assert_same_rows(
        leaks, [(1, 70, 25, 25, 1.0), (2, 70, 25, 25, 1.0), (3, 70, 25, 8, 1.0)]
    )


def test_slot_values_can_differ_in_word_count(spark):
    # Synthetic question with multi-word slots.
    multiword_item = "If Mary Ann Lee saves twenty five dollars and spends twenty six, what has Mary left?"
    variants = {
        1: TEMPLATE.format(
            "Jean-Luc Roy", "Zoe Li", "two hundred", "Jean", "km", "twenty-one"
        ),
        2: TEMPLATE.format(
            "Jean-Luc Roy", "Zoe Li", "two hundred", "Carl", "km", "twenty-one"
        ),
        3: "If Bob saves 40 euros and spends 12, what has Bob left?",
        4: "If Bob saves 40 euros and spends 12, what has Carl left?",
        5: "Exercise " + TEMPLATE.format("Bob", "Zoe", "7", "Bob", "km", "12"),
    }
    docs = {
        n: f"{random_text(n, 30)} {text} {random_text(-n - 9, 30)}"
        for n, text in variants.items()
    }
    leaks = find_leaks(
        documents(spark, docs), benchmark(spark, [(70, QUESTION), (71, multiword_item)])
    )
    expected = [(1, 70, 25, 1.0), (3, 71, 16, 1.0), (5, 70, 25, 1.0)]
    assert_same_rows(leaks.drop("verbatim_words"), expected)


def test_detects_slot_heavy_items_but_ignores_number_lists(spark):
    # Synthetic questions.
    template = "{} drives {} km in {} hours and {} drives {} km in {} hours."
    original = template.format("Tom", 60, 2, "Ann", 90, 3)
    variant = template.format("Bob", 75, 4, "Eve", 80, 5)

    def format_numbers(start: int) -> str:
        return ", ".join(map(str, range(start, start + 20)))

    items = [
        (1, f"{original} Who is faster?"),
        (2, original),
        (3, f"What is the mean of {format_numbers(1)}?"),
    ]
    variants = {
        1: f"{variant} Who is faster?",
        2: f"What is the mean of {format_numbers(40)}?",
        3: format_numbers(70),
        4: f"a list of {format_numbers(70)}",
    }
    docs = {
        n: f"{random_text(n, 30)} {text} {random_text(-n - 9, 30)}"
        for n, text in variants.items()
    }
    leaks = find_leaks(documents(spark, docs), benchmark(spark, items))
    assert_same_rows(
        leaks, [(1, 1, 18, 0, 1.0), (1, 2, 15, 0, 1.0), (2, 3, 25, 0, 1.0)]
    )


def test_detects_items_in_scripts_without_spaces(spark):
    # Synthetic questions.
    chinese = "小明有3个苹果，他又买了5个。他现在有几个苹果？"
    japanese = "𠮷田さんは毎朝パンを何枚食べますか。"
    docs = {
        1: f"请看下面的题目{chinese}答案在后面",
        2: "练习：小明有１２个苹果 他又买了40个, 他现在有几个苹果",
        3: f"abc{japanese[:-1]}def",
        4: "小明有很多朋友，他们都喜欢苹果。",
    }
    leaks = find_leaks(
        documents(spark, docs), benchmark(spark, [(1, chinese), (2, japanese)])
    )
    assert_same_rows(
        leaks, [(1, 1, 21, 21, 1.0), (2, 1, 21, 9, 1.0), (3, 2, 17, 17, 1.0)]
    )


def test_slot_consistency_applies_across_insertions_but_not_across_copies(spark):
    def render_with_insertion(first_subject: str, second_subject: str) -> str:
        prefix, suffix = TEMPLATE.split(" Then ")
        slot_values = "Zoe", "7", second_subject, "km", "12"
        return f"{prefix.format(first_subject, *slot_values)} Oh dear. Then {suffix.format(second_subject, *slot_values)}"

    docs = {
        1: render_with_insertion("Bob", "Bob"),
        2: render_with_insertion("Bob", "Carl"),
    }
    docs[3] = (
        f"{render_with_insertion('Bob', 'Bob')} {render_with_insertion('Carl', 'Carl')}"
    )
    leaks = find_leaks(documents(spark, docs), benchmark(spark, [(70, QUESTION)]))
    assert_same_rows(leaks.select("doc_id", "coverage"), [(1, 1.0), (3, 1.0)])


def test_common_thai_phrase_is_not_flagged(spark):
    # Synthetic question that starts with "which of the following".
    common_phrase = "ข้อใดต่อไปนี้"
    item = f"{common_phrase}เป็นสาเหตุสำคัญที่ทำให้ระดับน้ำทะเลสูงขึ้นในช่วงศตวรรษที่ผ่านมา"
    docs = {1: f"{common_phrase}คืออาหารที่คุณชอบมากที่สุด", 2: f"คำถาม{item}โปรดตอบ"}
    leaks = find_leaks(documents(spark, docs), benchmark(spark, [(1, item)]))
    assert_same_rows(leaks.select("doc_id", "coverage"), [(2, 1.0)])


def test_short_and_slot_heavy_items_match_only_when_standalone(spark):
    # Synthetic questions.
    items = [
        (1, "Who wrote Hamlet? Shakespeare"),
        (2, "Convert 12 km 300 m to miles"),
        (3, "Paris"),
    ]
    docs = {
        1: "Who wrote Hamlet? Shakespeare",
        2: "a quiz for you.\nWho wrote Ulysses? Joyce. Try another one",
        3: "the man who wrote Hamlet, Shakespeare, never saw Paris in his life",
        4: "Exercise: Convert 7 feet 4 inches to cm. Show your work",
        5: "we ran along Broadway 3 km 200 m to miles of beach",
        6: "the answer:\nparis\nLondon",
    }
    leaks = find_leaks(documents(spark, docs), benchmark(spark, items))
    assert_same_rows(
        leaks,
        [(1, 1, 4, 4, 1.0), (2, 1, 4, 0, 1.0), (4, 2, 7, 0, 1.0), (6, 3, 1, 1, 1.0)],
    )


def reference_matched_word_count(item_words: list[str], doc_words: list[str]) -> int:
    """Count item words covered by matching 8-grams at any offset with consistent slot bindings."""

    def mask_slot(word: str) -> str:
        return "number" if word.isdigit() else "name" if word.istitle() else word

    matched = set()
    for offset in range(-len(item_words), len(doc_words)):
        pairs = {
            n: (word, doc_words[n + offset])
            for n, word in enumerate(item_words)
            if 0 <= n + offset < len(doc_words)
        }
        for normalize in (str, mask_slot):
            equal_positions = {
                n for n, (old, new) in pairs.items() if normalize(old) == normalize(new)
            }
            windows = (set(range(start, start + 8)) for start in equal_positions)
            covered = set().union(*filter(equal_positions.issuperset, windows))
            bindings = {pairs[n] for n in covered}
            names = [new for old, new in bindings if old.istitle()]
            if len(dict(bindings)) == len(bindings) and len(set(names)) == len(names):
                matched |= covered
    return len(matched)


def test_leaks_match_reference_template_matcher(spark):
    rng = Random(1)
    names = ["Tom", "Ann", "Bob", "Zoe", "Eve"]
    numbers = list("23579")
    items, texts = {}, {}
    for item_id in range(15):
        items[item_id] = words(item_id, 12 + 2 * item_id)
        slots = items[item_id][1::3]
        items[item_id][1::3] = [rng.choice(names[:2] + numbers[:2]) for _ in slots]
    for doc_id in range(300):
        substitutions = dict(
            zip(names[:2] + numbers[:2], rng.choices(names, k=2) + numbers[2:])
        )
        variant = [substitutions.get(word, word) for word in items[doc_id % 15]]
        # Avoid adjacent slots: the reference matcher only supports single-word slots.
        if doc_id % 4 > 1:
            variant[rng.randrange(1, len(variant), 3)] = rng.choice([*names, *numbers])
        if doc_id % 2:
            variant[rng.randrange(len(variant))] = "changed"
        texts[doc_id] = [
            *words(100 + doc_id, 9),
            *variant[doc_id % 7 :],
            *words(900 + doc_id, 9),
        ]
    counts = (
        (d, i, reference_matched_word_count(items[i], texts[d]))
        for d in texts
        for i in {d % 15, 0}
    )
    expected = [(d, i, n) for d, i, n in counts if n >= 13 or n / len(items[i]) >= 0.6]

    doc_rows, item_rows = (
        [(key, " ".join(tokens)) for key, tokens in source.items()]
        for source in (texts, items)
    )
    leaks = find_leaks(documents(spark, doc_rows), benchmark(spark, item_rows))
    assert_same_rows(leaks.select("doc_id", "item_id", "matched_words"), expected)
    assert 100 < len(expected) < 250


def test_handles_edge_case_documents_and_items(spark):
    short_text = "name the seventh planet from here"
    long_text = random_text(1, 300_000)
    items = [
        (1, None),
        (2, ""),
        (3, "yes it is"),
        (4, short_text),
        (4, short_text),
        (None, QUESTION),
    ]
    rows = [
        (1, None),
        (2, ""),
        (None, short_text),
        (3, "yes it is"),
        (4, f"{long_text} {QUESTION}"),
    ]
    rows += [(5, short_text.upper())] * 2 + [
        (6, "name the seventh"),
        (7, "planet from here"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    leaks = find_leaks(docs, with_clashing_columns(benchmark(spark, items)))
    assert_same_rows(leaks.select("doc_id", "item_id"), [(3, 3), (4, None), (5, 4)])
    assert collect_rows(find_leaks(docs, benchmark(spark, []))) == []
    assert (
        collect_rows(find_leaks(documents(spark, rows[:2]), benchmark(spark, items)))
        == []
    )
    assert collect_rows(find_leaks(documents(spark, []), benchmark(spark, items))) == []


def test_job_flags_exactly_the_documents_containing_benchmark_items(spark, sample):
    def read_normalized_texts(table: str, id_column: str) -> dict[int, str]:
        rows = collect_rows(read_table(spark, sample, table).select(id_column, "text"))
        return {
            row_id: " ".join(re.findall(r"\w+", text.lower())) for row_id, text in rows
        }

    items = read_normalized_texts("benchmark", "item_id")
    item_ids_by_doc = {
        doc_id: [item_id for item_id in sorted(items) if items[item_id] in text]
        for doc_id, text in read_normalized_texts("documents", "doc_id").items()
    }
    result = jobs.benchmark_contamination(spark, sample).select(
        "doc_id", "contaminated", "item_ids"
    )
    assert_same_rows(
        result, [(doc_id, bool(ids), ids) for doc_id, ids in item_ids_by_doc.items()]
    )
    assert any(item_ids_by_doc.values())

from random import Random

from perkmart.llm import jobs
from perkmart.llm.lines import drop_repeated_lines
from tests.llm.support import (
    assert_matches_sql,
    documents,
    with_clashing_columns,
    write_documents,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows

FOOTER = "All rights reserved"


def deduplicate_lines(docs, **options):
    return drop_repeated_lines(docs, **options).select(
        "doc_id", "text", "n_lines", "n_dropped"
    )


def test_keeps_duplicate_line_only_in_first_document(spark):
    docs = documents(
        spark,
        {
            7: f"seven\n \t{FOOTER.upper()}\r\nshort\n{FOOTER}",
            3: f"{FOOTER}\nshort\n{FOOTER}\nÉcole normale",
            9: "twice in one text\ntwice in one text\nécole normale",
            10: FOOTER,
        },
    )
    assert_same_rows(
        deduplicate_lines(docs),
        [
            (7, "seven\nshort", 4, 2),
            (3, f"{FOOTER}\nshort\n{FOOTER}\nÉcole normale", 4, 0),
            (9, "twice in one text\ntwice in one text\nécole normale", 3, 0),
            (10, "", 1, 1),
        ],
    )
    assert [
        row[3] for row in collect_rows(deduplicate_lines(docs, min_documents=4))
    ] == [0] * 4


def test_matches_sequential_deduplication_in_doc_id_order(spark):
    rng = Random(1)
    fragments = ["Line one", "LINE ONE", " two", "é", "É", " ", "\t", "\r", "\n", "\n"]
    texts = {3 * n - 50: "".join(rng.choices(fragments, k=n % 40)) for n in range(200)}
    first_doc_by_key, expected = {}, []
    for doc_id, text in texts.items():
        keyed_lines = [
            (line, line.encode().strip().lower().decode()) for line in text.split("\n")
        ]
        first_doc_by_key = {key: doc_id for _, key in keyed_lines} | first_doc_by_key
        retained_lines = [
            line
            for line, key in keyed_lines
            if len(key) < 10 or first_doc_by_key[key] == doc_id
        ]
        expected.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(keyed_lines),
                len(keyed_lines) - len(retained_lines),
            )
        )
    assert_same_rows(deduplicate_lines(documents(spark, texts)), expected)
    assert sum(row[3] for row in expected) > 20


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, FOOTER),
        (3, FOOTER),
        (3, FOOTER),
        (3, None),
        (4, "\n\n"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    assert_same_rows(
        deduplicate_lines(docs),
        [(1, None, 1, 0), (2, "", 1, 0), (3, FOOTER, 1, 0), (4, "\n\n", 3, 0)],
    )
    result = drop_repeated_lines(docs)
    assert (
        result.columns == [*docs.columns, "n_dropped"]
        and result.first()["a.b"] == "extra"
    )
    assert "Python" not in get_physical_plan(
        result
    ) and "Arrow" not in get_physical_plan(result)
    assert collect_rows(deduplicate_lines(documents(spark, []))) == []


def test_job_matches_reference_sql(spark, sample, tmp_path):
    long_text = "\n".join(f"numbered line {n}" for n in range(60_000))
    edge_cases = {
        1: long_text,
        2: f"own line of two\n{long_text}\n",
        3: None,
        4: "",
        5: "\x0bnumbered LINE 7\x0c",
    }
    for data_dir in (sample, write_documents(tmp_path, edge_cases)):
        result = jobs.deduplicated_lines(spark, data_dir)
        assert_matches_sql(result, jobs.DEDUPLICATED_LINES_SQL, data_dir, "documents")

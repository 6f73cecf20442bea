import csv
import datetime
import gzip
import random
import re
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Observation
from pyspark.sql.functions import col, raise_error, when

from perkmart.schemas import RAW_SCHEMAS
from perkmart.sources.csv_lines import InvalidFileError, open_csv
from perkmart.sources.csv_report import CsvReport, format_cells
from perkmart.sources.files import OwnedFolder
from perkmart.sources.scratch import (
    materialize,
    get_scratch_root,
    create_small_df,
    temporarily_stored,
)
from perkmart.sources.stored import StoredTable
from tests.messy import NAMES
from tests.support import assert_same_rows, get_physical_plan, collect_rows

KEY_VALUE_SCHEMA = "k int, v string"


def test_failed_write_preserves_existing_table(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert collect_rows(table.read()) == []
    table.replace(create_small_df(spark, [(1, "old")], KEY_VALUE_SCHEMA))
    failing_df = spark.range(4, numPartitions=4).select(
        col("id").cast("int").alias("k"),
        when(col("id") < 3, "new").otherwise(raise_error("made-up failure")).alias("v"),
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert collect_rows(table.read()) == [(1, "old")]


def test_read_ignores_uncommitted_files(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.replace(create_small_df(spark, [(1, "first")], KEY_VALUE_SCHEMA))
    create_small_df(spark, [(2, "unpublished")], KEY_VALUE_SCHEMA).write.parquet(
        str(tmp_path / "version=000000002")
    )
    assert collect_rows(table.read()) == [(1, "first")]

    table.add(create_small_df(spark, [(3, "added")], KEY_VALUE_SCHEMA))
    assert_same_rows(table.read(), [(1, "first"), (3, "added")])
    assert [Path(path).name for path in table.superseded_paths()] == [
        "version=000000002"
    ]


def test_direct_read_after_replace_has_no_duplicates(spark, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/t", KEY_VALUE_SCHEMA)
    report = CsvReport(spark, f"{tmp_path}/r")
    for value in ("old", "new"):
        table.replace(create_small_df(spark, [(1, value)], KEY_VALUE_SCHEMA))
        assert (
            report.replace(create_small_df(spark, [(1, value)], KEY_VALUE_SCHEMA)).path
            == f"{tmp_path}/r/current"
        )
    with pytest.raises(PySparkException):
        report.replace(
            spark.range(1).select(raise_error("made-up failure").cast("string"))
        )
    assert collect_rows(spark.read.parquet(table.root).select("k", "v")) == [(1, "new")]
    assert collect_rows(spark.read.csv(report.path, header=True)) == [("1", "new")]
    assert [path.name for path in (tmp_path / "r").iterdir()] == ["current"]
    assert len(list((tmp_path / "t").iterdir())) == 1


def test_output_from_another_run_is_archived_not_deleted(spark, tmp_path):
    for folder in ("t/version=000000001", "r/current"):
        create_small_df(spark, [(1, "earlier")], KEY_VALUE_SCHEMA).write.parquet(
            str(tmp_path / folder)
        )
        (tmp_path / folder / "_PUBLISHED").write_text("{}")
    table = StoredTable(spark, f"{tmp_path}/t", KEY_VALUE_SCHEMA)
    report = CsvReport(spark, f"{tmp_path}/r")
    for output in (table, report):
        output.replace(create_small_df(spark, [(1, "new")], KEY_VALUE_SCHEMA))
        (archived_path,) = Path(output.root, "_superseded").iterdir()
        assert collect_rows(spark.read.parquet(str(archived_path))) == [(1, "earlier")]
    assert collect_rows(spark.read.parquet(table.root).select("v")) == [("new",)]


def test_key_lookup_pushes_down_bucket_filter(spark, tmp_path):
    table = StoredTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, keys=["k"], found_by="k"
    )
    table.add(
        spark.range(5_000).selectExpr("nullif(int(id), 0) as k", "string(id) as v")
    )
    result_df = table.read(keys=create_small_df(spark, [(7,), (None,)], "k int"))
    assert re.search(
        r"PushedFilters: \[Or\(IsNull\(_bucket\),In\(_bucket",
        get_physical_plan(result_df),
    )
    assert_same_rows(result_df, [(7, "7"), (None, "0")])
    assert collect_rows(table.read(keys=create_small_df(spark, [], "k int"))) == []


def test_upserts_skip_replayed_batches_and_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(StoredTable, "MAX_PARTS", 2)
    table = StoredTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, keys=["k"])
    table.add(
        create_small_df(spark, [(1, "z"), (None, "z"), (2, "z")], KEY_VALUE_SCHEMA),
        batch_id=0,
    )
    table.add(
        create_small_df(spark, [(1, None), (None, "a")], KEY_VALUE_SCHEMA), batch_id=1
    )
    table.add(create_small_df(spark, [(1, "replayed")], KEY_VALUE_SCHEMA), batch_id=1)
    assert_same_rows(
        table.read(keys=create_small_df(spark, [(None,), (1,)], "k int")),
        [(1, None), (None, "a")],
    )

    table.add(create_small_df(spark, [(3, "b")], KEY_VALUE_SCHEMA), batch_id=2)
    assert len(table.live_paths()) == 1 and table.has_batch(2)
    assert_same_rows(table.read(), [(1, None), (None, "a"), (2, "z"), (3, "b")])


def test_compaction_skips_large_part_and_tolerates_crashes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(StoredTable, "MAX_PARTS", 3)
    table = StoredTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, keys=["k"])
    table.add(spark.range(20_000).selectExpr("int(id) as k", "sha(string(id)) as v"))
    large_part_paths = table.live_paths()
    # Simulate each writer crashing before it cleans up the parts it compacted.
    monkeypatch.setattr(table, "_retire", lambda _: [])
    for value in "abcde":
        table.add(
            create_small_df(spark, [(1, value), (-ord(value), value)], KEY_VALUE_SCHEMA)
        )
    assert (
        table.live_paths()[:-1] == large_part_paths
        and len(table.superseded_paths()) == 6
    )
    assert table.read().count() == 20_005 and collect_rows(
        table.read().filter("k = 1")
    ) == [(1, "e")]


def test_intermediate_files_use_shared_scratch_directory(spark):
    root = get_scratch_root(spark).removeprefix("file:")
    assert root == spark.conf.get("spark.checkpoint.dir", root)
    assert all(root in path for path in materialize(spark.range(3)).inputFiles())
    with temporarily_stored(spark.range(3)) as df:
        path = Path(df.inputFiles()[0].removeprefix("file://"))
        assert path.exists()
    assert not path.exists()


def test_owned_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, str(tmp_path))


def test_report_text_round_trips_through_spark_and_stdlib_csv(spark, tmp_path):
    texts = [*NAMES, "bare\rreturn", "\ttab", '\\"', "NULL"]
    report = CsvReport(spark, str(tmp_path))
    report.replace(create_small_df(spark, [("previous", 0)], "name string, n int"))
    version = report.replace(
        create_small_df(spark, zip(texts, range(99)), "name string, n int"),
        single_file=True,
    )

    assert version.notes["rows"] == len(texts)
    assert collect_rows(report.read()) == [
        (text or None, str(n)) for n, text in enumerate(texts)
    ]
    (csv_path,) = Path(version.path).glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as file:
        assert list(csv.reader(file)) == [
            ["name", "n"],
            *([t or "", str(n)] for n, t in enumerate(texts)),
        ]


def test_format_cells_avoids_exponents_nulls_and_nans(spark):
    expected_by_value = {
        12345678.9: "12345678.9",
        -1e10: "-10000000000.0",
        0.0001: "0.0001",
        0.1 + 0.2: "0.30000000000000004",
    }
    expected_by_value |= {float("nan"): "", None: "", 1e300: "1.0E300"}
    assert collect_rows(
        format_cells(create_small_df(spark, zip(expected_by_value), "x double"))
    ) == list(zip(expected_by_value.values()))
    date_rows = [
        (datetime.date(2025, 1, 2), datetime.datetime(2025, 1, 2, 3, 4, 5)),
        (None, None),
    ]
    formatted_df = format_cells(
        create_small_df(spark, date_rows, "d date, t timestamp_ntz")
    )
    assert collect_rows(formatted_df) == [
        ("2025-01-02", "2025-01-02 03:04:05"),
        ("", ""),
    ]


@pytest.mark.parametrize("multi_line", [False, True])
def test_csv_files_are_read_by_header_name(session, tmp_path, multi_line):
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    header = (
        '\N{BYTE ORDER MARK}product_cogs,note,"transaction_id",sales_before_discount'
    )
    lines = [f'{n}.5,"a, ""b""", T{n}\\,NA' for n in range(40)] + [
        "",
        "1",
        "#1,x",
        "1,2,3,4,5",
        '"1"x,2',
    ]
    (tmp_path / "baskets.csv").write_bytes("\r\n".join([header, *lines]).encode())
    file = open_csv(session, str(tmp_path / "baskets.csv"), multi_line)
    observation = Observation()
    assert_same_rows(
        file.records(RAW_SCHEMAS["bucket_sales"], observation),
        [(f" T{n}\\", None, n + 0.5) for n in range(40)]
        + [(None, None, 1.0), (None, None, None)],
    )
    assert (observation.get["lines"], observation.get["broken"]) == (44, 2)
    with pytest.raises(PySparkException, match="broken CSV line"):
        file.records(RAW_SCHEMAS["bucket_sales"]).collect()


@pytest.mark.parametrize("multi_line", [False, True])
def test_each_part_file_is_parsed_with_its_own_header(spark, tmp_path, multi_line):
    for name, text in {
        "1.csv": "a,b\n1,x",
        "2.txt": "b,a\ny,2\nw",
        "3 ü": "a,b\n3,z",
    }.items():
        (tmp_path / name).write_text(text)
    file = open_csv(spark, str(tmp_path), multi_line)
    assert file.infer_schema().toDDL() == "a DOUBLE,b STRING"
    assert_same_rows(
        file.records(file.infer_schema()), [(1, "x"), (2, "y"), (None, "w"), (3, "z")]
    )


@pytest.mark.parametrize(
    "name, block_bytes", [("a.csv", "128m"), ("a.dat", "61"), ("a.gz", "61")]
)
def test_records_are_independent_of_split_size_and_extension(
    session, tmp_path, name, block_bytes
):
    session.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    rng = random.Random(2)
    fragments = ["\n", "\r\n", '"', ",", '",', "x", "y\n" * 40]
    texts = [
        "".join(["t", *rng.choices(fragments, k=rng.randrange(7))]) for _ in range(60)
    ]
    escaped_texts = [text.replace('"', '""') for text in texts]
    lines = [f'{n},"{text}",size {n}"\r\n' for n, text in enumerate(escaped_texts)]
    content = "".join(
        ['"voucher_id",voucher_name,promotion_name_en\r\n', *lines]
    ).encode()
    (tmp_path / name).write_bytes(gzip.compress(content) if name == "a.gz" else content)

    file = open_csv(session, str(tmp_path / name), multi_line=True)
    expected = [(n, text, f'size {n}"') for n, text in enumerate(texts)]
    assert_same_rows(file.records(RAW_SCHEMAS["voucher_history"]), expected)
    with pytest.raises(PySparkException, match="broken CSV line"):
        open_csv(session, str(tmp_path / name)).records(
            RAW_SCHEMAS["voucher_history"]
        ).collect()


def test_rejects_file_with_unterminated_quoted_field(spark, tmp_path):
    (tmp_path / "cut.csv").write_text('a,b\n1,"open\n2,x\n')
    with pytest.raises(InvalidFileError, match="ends inside a quoted cell"):
        open_csv(spark, str(tmp_path / "cut.csv"), multi_line=True)


def test_quoted_fields_can_span_lines(spark, tmp_path):
    (tmp_path / "catalog.csv").write_text(
        'voucher_id,voucher_name,promotion_name_en\n1,"a\nb",5" wide\n2,c,"d"'
    )
    file = open_csv(spark, str(tmp_path / "catalog.csv"), multi_line=True)
    assert_same_rows(
        file.records(RAW_SCHEMAS["voucher_history"]),
        [(1, "a\nb", '5" wide'), (2, "c", "d")],
    )


def test_types_are_inferred_from_all_records(spark, tmp_path):
    lines = [
        "id,gap,rate,day,never",
        *(f"{n},{n},{n},2025-01-01" for n in range(500)),
        "7,,0.5,NA",
    ]
    (tmp_path / "extra.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    schema = open_csv(spark, str(tmp_path / "extra.csv.gz")).infer_schema()
    assert schema.toDDL() == "id BIGINT,gap DOUBLE,rate DOUBLE,day STRING,never DOUBLE"


@pytest.mark.parametrize(
    "text", ["", '"store_code,brand\nS1,b', "store_code,brand\nS1,b"]
)
def test_rejects_file_with_missing_or_invalid_header(spark, tmp_path, text):
    (tmp_path / "branch.csv").write_text(text)
    with pytest.raises(InvalidFileError):
        open_csv(spark, str(tmp_path / "branch.csv")).records(
            RAW_SCHEMAS["store_branch"]
        )

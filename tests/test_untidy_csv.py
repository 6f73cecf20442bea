"""Tests for parsing irregular CSV files from external systems and writing single-file reports."""

import bz2
import gzip
import random
import re
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark.sql.functions import col, get, lit, spark_partition_id

from perkmart.sources import csv_records, files
from perkmart.sources.csv_lines import InvalidFileError, open_csv
from perkmart.sources.csv_records import find_header
from perkmart.sources.csv_report import CsvReport, format_cells
from perkmart.sources.text_files import TextFiles
from tests.messy import NAMES
from tests.support import assert_same_rows, get_physical_plan, collect_rows

BOM = "\N{BYTE ORDER MARK}"
# Edge-case lines mapped to their expected records. Empty lines produce no record.
RECORDS = {
    "1,x": ("1", "x"),
    " \t": (" \t", None),
    "a,b": ("a", "b"),
    "\0lead,trail\0": ("\0lead", "trail\0"),
    "bare\rreturn,é": ("bare\rreturn", "é"),
    f'{BOM}marked,"q,""q"""': (f"{BOM}marked", 'q,"q"'),
    "#last,": ("#last", None),
}


def test_line_offsets_are_correct_across_splits(session, tmp_path):
    session.conf.set("spark.sql.files.maxPartitionBytes", "16")
    lines = ["é" * (n % 23) + "\r" * (n % 2) for n in range(60)]
    (tmp_path / "a [1], b.txt").write_bytes((BOM + "\n".join(lines)).encode())
    source = TextFiles(session, str(tmp_path))
    end_offsets = accumulate((len(line.encode()) + 1 for line in lines), initial=3)
    lines_df = source.lines(source.paths())
    assert_same_rows(
        lines_df.select("offset", "line"), zip([0, *list(end_offsets)[1:]], lines)
    )
    assert lines_df.select("block").distinct().count() > 30


@pytest.mark.parametrize("multi_line", [False, True])
@pytest.mark.parametrize("block_bytes", ["128m", "29"])
def test_handles_blank_lines_boms_and_line_endings(
    session, tmp_path, multi_line, block_bytes
):
    session.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    lines = ["a,b", "", *RECORDS]
    variants = {
        "plain.csv": "\n".join(lines) + "\n",
        "blank {lines}.csv": BOM + "\n".join(["", " \t", BOM, *[""] * 70, *lines]),
        "windows, 100%.csv": BOM + "\r\n".join(["", *lines]),
        "marked.csv": BOM + "\r\n".join(['"a",b', *lines[1:], ""]),
        "packed.csv.gz": "\r\n".join([" ", *lines]),
    }
    if block_bytes == "128m":
        variants["packed.csv.bz2"] = "\n".join(["", *lines])
    for name, text in (variants | {"empty.csv": "", "blank.csv": " \n\n"}).items():
        compress = {".gz": gzip.compress, ".bz2": bz2.compress}.get(
            Path(name).suffix, bytes
        )
        (tmp_path / name).write_bytes(compress(text.encode()))
    file = open_csv(session, str(tmp_path), multi_line)
    assert_same_rows(
        file.records(file.infer_schema()), list(RECORDS.values()) * len(variants)
    )


def test_reads_header_from_file_prefix_and_records_without_shuffle(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "large.csv").write_text("\n\na,b\n" + "1,2\n" * 500_000)
    original_read_start = files.read_start
    chunk_sizes = []

    def spy_read_start(*args):
        for chunk in original_read_start(*args):
            chunk_sizes.append(len(chunk))
            yield chunk

    monkeypatch.setattr(files, "read_start", spy_read_start)
    file = open_csv(spark, str(tmp_path / "large.csv"))
    assert file.headers == [["a", "b"]] and sum(chunk_sizes) < 20_000
    assert not any(
        node in get_physical_plan(file.lines)
        for node in ("Exchange", "Python", "Arrow")
    )
    assert file.lines.count() == 500_000


def test_header_can_span_lines_but_must_be_terminated(spark, tmp_path, monkeypatch):
    path = tmp_path / "a.csv"
    path.write_bytes(b'\n"two\r\n\n""lines",b\r\n1,2\n')
    assert find_header(spark, str(path), multi_line=True)[1:] == (
        '"two\r\n\n""lines",b',
        20,
    )
    assert open_csv(spark, str(path)).headers == [None]
    monkeypatch.setattr(csv_records, "MAX_HEADER_BYTES", 100)
    path.write_text('"never closed\n' + "1,2\n" * 1000)
    with pytest.raises(InvalidFileError, match="does not end"):
        open_csv(spark, str(path), multi_line=True)


def parse_records_reference(text: str) -> tuple[list[str], bool]:
    """Split ``text`` into CSV records using a character-level state machine.

    Return the records and whether the text ends inside a quoted field.
    """
    # Next state after a quote, a comma and any other character, respectively.
    transitions = {
        "start": ("quoted", "start", "plain"),
        "plain": ("plain", "start", "plain"),
        "quoted": ("closed", "quoted", "quoted"),
        "closed": ("quoted", "start", "broken"),
        "broken": ("broken", "broken", "broken"),
    }
    records, state = [""], "start"
    for char in text:
        if char == "\n" and state != "quoted":
            records.append("")
            state = "start"
        else:
            records[-1] += char
            state = transitions[state]['",'.find(char)]
    return [record.removesuffix("\r") for record in records], state == "quoted"


@pytest.mark.parametrize(
    ("piece_bytes", "piece_lines"), [(1, 1), (23, 5), (10**6, 10**6)]
)
def test_records_are_independent_of_chunk_boundaries(
    session, tmp_path, monkeypatch, piece_bytes, piece_lines
):
    session.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    monkeypatch.setattr(csv_records, "PIECE_BYTES", piece_bytes)
    monkeypatch.setattr(csv_records, "PIECE_LINES", piece_lines)
    monkeypatch.setattr(csv_records, "TASK_BYTES", 2000)
    # Generate deliberately malformed CSV: stray quotes, empty and duplicate lines, long fields.
    fragments = [
        '"',
        '"',
        '""',
        ',"',
        '",',
        ",",
        "\n",
        "\n",
        "\n\n",
        "\r\n",
        "x",
        "é😀",
        "y\n" * 15,
    ]
    rng, expected = random.Random(6), []
    for name in "abc":
        text = "".join(rng.choices(fragments, k=2000))
        text += '"' * parse_records_reference(text)[1]
        (tmp_path / f"{name}.csv").write_bytes(f"a,b\n{text}\n".encode())
        expected += parse_records_reference(text)[0]
    (tmp_path / "no records.csv").write_text("a,b\n")
    file = open_csv(session, str(tmp_path), multi_line=True)
    assert_same_rows(file.lines.select("line"), zip(expected))

    (tmp_path / "cut.csv").write_text('a,b\n1,"open\n' + "2,x\n" * 20)
    with pytest.raises(InvalidFileError, match="cut.csv ends inside a quoted cell"):
        open_csv(session, str(tmp_path), multi_line=True)


@pytest.mark.parametrize("text", ["", "a,b", "a,b\n"])
def test_empty_or_header_only_file_yields_no_lines(spark, tmp_path, text):
    (tmp_path / "a.csv").write_text(text)
    assert open_csv(spark, str(tmp_path), multi_line=True).lines.count() == 0


@pytest.mark.parametrize(
    ("name", "pack"), [("a.csv", bytes), ("a.csv.gz", gzip.compress)]
)
def test_multiline_parsing_scales_partitions_with_input_and_avoids_windowing_text(
    spark, tmp_path, written_plans, name, pack
):
    record = b'1,"%b\n"\n' % (b"x" * 2000)
    count = int(2.5 * csv_records.TASK_BYTES / len(record))
    (tmp_path / name).write_bytes(pack(b"a,b\n" + record * count))
    assert open_csv(spark, str(tmp_path), multi_line=True).lines.count() == count
    assert not re.search(r"(Window|Sort) .*\boffset#|Broadcast", "".join(written_plans))
    assert re.findall(r"hashpartitioning\(.*, (\d+)\)", written_plans[0]) == ["3"]


@pytest.mark.parametrize("count", [0, 500])
def test_single_file_report_is_byte_identical_to_coalesced_write(
    spark, tmp_path, count
):
    name_col = get(lit(NAMES), (col("id") % len(NAMES)).cast("int")).alias(
        'the "name", padded '
    )
    df = spark.range(count, numPartitions=12).select(
        "id", name_col, spark_partition_id().alias("task")
    )
    df = df.filter("task != 3")
    report = CsvReport(spark, str(tmp_path / "joined"))
    assert report.replace(df, single_file=True).notes["rows"] == df.count()

    coalesced_df = spark.createDataFrame(format_cells(df).toArrow()).coalesce(1)
    (expected,) = Path(
        CsvReport(spark, str(tmp_path / "whole")).replace(coalesced_df).path
    ).glob("*.csv")
    assert sorted(path.name for path in Path(report.path).glob("[!.]*")) == [
        "_PUBLISHED",
        "report.csv",
    ]
    assert Path(report.path, "report.csv").read_bytes() == expected.read_bytes()
    assert len(set(collect_rows(report.read().select("task")))) == (11 if count else 0)

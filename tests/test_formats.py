"""Tests for CSV parsing and JSON message encoding and decoding. Malformed inputs are synthetic."""

import gzip
import json
from collections import Counter
from csv import writer
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flightlake.errors import MissingSourceError
from flightlake.jobs.batch import BatchJob
from flightlake.jobs.loading import Loader
from flightlake.jobs.topics import load_by_header
from flightlake.queries.topics import encode_flight_messages
from flightlake.schemas import AIRLINES, DATASETS
from flightlake.session import setting
from flightlake.sources import csv, splits
from flightlake.sources.inputs import DataFolder
from flightlake.sources.messages import decode_text, encode_records, encode_rows
from flightlake.sources.workspace import materialize
from tests.rows import (
    collect_row_counts,
    make_flight,
    lines,
    create_messages_df,
    raw,
    write_sources,
)

HEADER = "IATA_CODE,AIRLINE"
TEXT_STRATEGY = st.text(
    st.sampled_from('", \\\t\n{}') | st.characters(codec="utf-8"), max_size=6
)
ROWS = st.lists(
    st.tuples(st.none() | TEXT_STRATEGY, st.none() | TEXT_STRATEGY),
    min_size=20,
    max_size=60,
)


def by_position(lines_df):
    return (
        csv.parse_by_position(lines_df, AIRLINES).filter("fault IS NULL").drop("fault")
    )


@settings(max_examples=10, deadline=None, database=None)
@given(rows=ROWS)
def test_csv_round_trip_preserves_text(spark, rows):
    def escape_field(text: str | None) -> str:
        if text == "" or set(text or "") & set('",'):
            return '"' + text.replace('"', '""') + '"'
        return text or ""

    lines_df = lines(
        spark, file=[HEADER, *(",".join(map(escape_field, row)) for row in rows)]
    )
    assert collect_row_counts(by_position(lines_df)) == Counter(rows)


@settings(max_examples=10, deadline=None, database=None)
@given(rows=ROWS)
def test_message_round_trip_preserves_text(spark, rows):
    raw_df = raw(
        spark, AIRLINES, [dict(zip(AIRLINES.columns, row, strict=True)) for row in rows]
    )
    decoded_df = decode_text(encode_rows(raw_df, AIRLINES), AIRLINES)
    assert collect_row_counts(decoded_df, *AIRLINES.columns) == Counter(
        (code or "", name or "") for code, name in rows
    )


def test_malformed_lines_are_tagged_with_reason(spark):
    expected_reasons = {
        "": "empty",
        'a"b,c': "bad_quote",
        '"a" ,b': "bad_quote",
        '"a,b"': "short",
    }
    expected_reasons["a,b,"] = "long"
    lines_df = lines(spark, file=[HEADER, "a,b", *expected_reasons])
    malformed_df = csv.parse_by_position(lines_df, AIRLINES).select("fault.*").dropna()
    assert (
        dict(malformed_df.select("line_text", "reason").collect()) == expected_reasons
    )
    assert by_position(lines_df).collect() == [("a", "b")]


def test_long_quoted_field_is_not_truncated(spark):
    text = 'a "b", ' * 100_000
    lines_df = lines(spark, file=[HEADER, 'AA,"' + text.replace('"', '""') + '"'])
    assert by_position(lines_df).collect() == [("AA", text)]


def test_each_file_is_parsed_with_its_own_header(spark):
    lines_df = lines(
        spark,
        swapped=["AIRLINE,IATA_CODE", "Alpha,AA", "Short", "", ",BB,surplus"],
        twice=["IATA_CODE,NOTE,IATA_CODE", "first,hello,last", 'bad"'],
        headless=['"', "CC,Gamma"],
    )
    reader = csv.HeaderReader(lines_df, AIRLINES)
    assert set(collect_row_counts(reader.rows())) == {
        ("AA", "Alpha"),
        (None, "Short"),
        ("BB", ""),
        ("last", None),
    }
    assert set(
        collect_row_counts(reader.unread_lines(), "file_name", "line_no", "reason")
    ) == {
        ("twice", 3, "bad_quote"),
        ("headless", 1, "bad_quote"),
        ("headless", 2, "no_header"),
    }
    messages = encode_records(reader.records(), AIRLINES).collect()
    assert {"IATA_CODE": "last", "NOTE": "hello"} in [
        json.loads(row.msg_value) for row in messages
    ]


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    csv_lines = [f"line {n}" if n % 50 else "" for n in range(1, 2000)]
    (tmp_path / "split.csv").write_bytes("\r\n".join(csv_lines).encode())
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress("\n".join(csv_lines).encode())
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1000"):
        lines_df = csv.read_lines(spark, str(tmp_path))
    assert (
        lines_df.filter(csv.is_header()).count() == 2
        and lines_df.filter("split > 0").count() > 1000
    )
    numbered_df = splits.renumber_lines_by_file(lines_df, splits.count_lines(lines_df))
    assert collect_row_counts(numbered_df, "line_no", "line_text") == dict.fromkeys(
        enumerate(csv_lines, 1), 2
    )


def load_with_both_readers(
    lake, folder, multiline: bool
) -> list[tuple[Counter, Counter]]:
    """Return each reader's loaded rows and quarantined lines, using many small input splits."""
    with setting(lake.spark, "spark.sql.files.maxPartitionBytes", "500"):
        lines_df = csv.read_lines(lake.spark, f"{folder}/*.csv", multiline)
    table = lake.table("raw", "airlines")
    dfs_by_reader = {
        "position": table.read(
            Loader(lake, "position").by_position(lines_df, AIRLINES, table)
        ),
        "header": Loader(lake, "header").by_header(lines_df, AIRLINES).rows(),
    }
    return [
        (
            collect_row_counts(dfs_by_reader[name]),
            collect_row_counts(lake.read("quarantine", name), "line_no", "reason"),
        )
        for name in dfs_by_reader
    ]


def test_malformed_line_reports_file_line_number(lake, tmp_path):
    csv_lines = [HEADER, *["AA,Alpha"] * 300, 'b"ad', *["AA,Alpha"] * 300]
    (tmp_path / "long.csv").write_text("\n".join(csv_lines))
    expected = ({("AA", "Alpha"): 600}, {(302, "bad_quote"): 1})
    assert load_with_both_readers(lake, tmp_path, multiline=False) == [expected] * 2


def test_quoted_newlines_and_unclosed_quotes_preserve_record_boundaries(lake, tmp_path):
    multiline_name = "First\nZZ,Ghost Air\r\n\nthird"
    csv_lines = [
        HEADER,
        'XX,"stray',
        "BB,Beta",
        f'AA,"{multiline_name}"',
        'YY,"never closed',
        "CC,Gamma",
    ]
    (tmp_path / "broken.csv").write_bytes("\r\n".join(csv_lines).encode())
    rows = Counter([("AA", multiline_name), ("BB", "Beta"), ("CC", "Gamma")])
    expected = (rows, {(2, "bad_quote"): 1, (8, "bad_quote"): 1})
    assert load_with_both_readers(lake, tmp_path, multiline=True) == [expected] * 2


def test_random_quotes_and_newlines_round_trip_across_blocks(
    lake, tmp_path, monkeypatch
):
    monkeypatch.setattr("flightlake.sources.records.LINES_PER_BLOCK", 7)
    rng = Random(0)
    values = (
        "".join(rng.choices('a,""\n\n\r', k=rng.randint(1, 5))) for _ in range(1000)
    )
    rows = list(zip(values, values))
    with open(tmp_path / "mixed.csv", "w", newline="") as file:
        writer(file).writerows([AIRLINES.field_names, *rows])
    assert (
        load_with_both_readers(lake, tmp_path, multiline=True)
        == [(Counter(rows), {})] * 2
    )


def test_empty_quoted_fields_and_interior_lines_are_not_materialized(
    lake, tmp_path, monkeypatch
):
    materialized_counts = []

    def count_and_materialize(df):
        materialized_counts.append(df.count())
        return materialize(df)

    monkeypatch.setattr("flightlake.sources.records.materialize", count_and_materialize)
    multiline_field = '"",\n' * 200
    csv_lines = [HEADER, *['AA,""'] * 100, f'BB,"{multiline_field}"', *['AA,""'] * 100]
    (tmp_path / "sparse.csv").write_text("\n".join(csv_lines))
    rows = {("AA", ""): 200, ("BB", '",\n' * 200): 1}
    assert load_with_both_readers(lake, tmp_path, multiline=True) == [(rows, {})] * 2
    assert max(materialized_counts) <= 4


def test_empty_fields_are_distinguished_from_escaped_quotes(lake, tmp_path):
    csv_lines = [HEADER, '"",', ',""', '"",""', '"""",', '"",""""""', 'a""b,', '",",""']
    (tmp_path / "empty.csv").write_text("\n".join(csv_lines))
    rows = [("", None), (None, ""), ("", ""), ('"', None), ("", '""'), (",", "")]
    filled_rows = [(code or "", name or "") for code, name in rows]
    expected = [
        (Counter(reader_rows), {(7, "bad_quote"): 1})
        for reader_rows in (rows, filled_rows)
    ]
    assert load_with_both_readers(lake, tmp_path, multiline=True) == expected


def test_loading_records_twice_scans_source_four_times(
    spark, lake, tmp_path, monkeypatch
):
    lines_read = spark.sparkContext.accumulator(0)
    original_read_splits = splits.read_splits

    def read_and_count(spark, path, line_end):
        lines_df = original_read_splits(spark, path, line_end)
        if not path.endswith("airlines.csv"):
            return lines_df
        return lines_df.rdd.map(lambda line: lines_read.add(1) or line).toDF(
            lines_df.schema
        )

    monkeypatch.setattr(splits, "read_splits", read_and_count)
    rows = [("AA", "Two\nlines"), ("AA", "Two\nlines"), (None, "No code")]
    airlines = [dict(zip(AIRLINES.columns, row, strict=True)) for row in rows]
    paths = write_sources(tmp_path, [make_flight()], airlines, airports=[])
    records = csv.read_sources(spark, paths, multiline=True, by_header=True)
    BatchJob(lake, multiline=True).load_raw(records)
    load_by_header(records, lake, "by_header", multiline=True)
    assert lines_read.value == 4 * (tmp_path / "airlines.csv").read_text().count("\n")
    assert collect_row_counts(lake.read("raw", "airlines")) == Counter(rows)
    assert collect_row_counts(lake.read("by_header", "airlines")) == Counter(
        (code or "", name) for code, name in rows
    )
    assert (
        lake.read("raw", "airports").isEmpty()
        and lake.read("by_header", "airports").isEmpty()
    )


@pytest.mark.parametrize("by_header", [False, True])
def test_malformed_files_load_identically_in_both_header_modes(
    spark, lake, tmp_path, by_header
):
    # Synthetic files with malformed headers, empty lines, duplicates and invalid quoting.
    files = {
        "broken": ['"AIR\nLINE",IATA_CODE', "x,AA"],
        "mixed": [
            HEADER,
            "",
            'a""b,',
            'a""b,',
            'BB,"1\r\na""b,\n\n2"',
            ',""',
            'CC,"x"\r',
            '"',
        ],
        "headless": ['a"b,c', "DD,Delta"],
        "blank": ["", "EE,Echo"],
        "empty": [],
    }
    for name, csv_lines in files.items():
        (tmp_path / f"{name}.csv").write_bytes(
            "".join(f"{line}\r\n" for line in csv_lines).encode()
        )
    lines_df = csv.read_lines(
        spark, f"{tmp_path}/*.csv", multiline=True, by_header=by_header
    )
    reader = csv.HeaderReader(lines_df, AIRLINES)
    multiline_row = ("BB", '1\r\na"b,\n\n2')
    assert collect_row_counts(reader.rows()) == Counter(
        [("AA", None), multiline_row, ("", "")]
    )
    expected_rejects = [(n, "bad_quote") for n in (1, 3, 4, 10, 11)] + [
        (2, "no_header")
    ] * 2
    assert collect_row_counts(reader.unread_lines(), "line_no", "reason") == Counter(
        expected_rejects
    )
    expected_rows = [
        ("x", "AA"),
        multiline_row,
        (None, ""),
        ("DD", "Delta"),
        ("EE", "Echo"),
    ]
    assert collect_row_counts(by_position(lines_df)) == Counter(expected_rows)


def test_missing_source_raises_error(spark, tmp_path):
    with pytest.raises(MissingSourceError):
        csv.read_lines(spark, f"{tmp_path}/*.csv")


@pytest.mark.parametrize("columns", [None, ["airline"]])
def test_decoder_accepts_only_a_single_valid_json_object(spark, columns):
    valid_payloads = {
        b' {"AIRLINE": "x"}\n': "x",
        b'{"AIRLINE": "first", "AIRLINE": "last"}': "last",
        b'{"AIRLINE": 2015}': "2015",
        b'{"AIRLINE": 7.0}': "7.0",
        b'{"AIRLINE":1.50}': "1.50",
        b'{"AIRLINE" : 1e2 ,"B":1}': "1e2",
        b'{"AIRLINE": -12345678.5E400}': "-12345678.5E400",
        b'{"AIRLINE": "\\"AIRLINE\\": 1.50}"}': '"AIRLINE": 1.50}',
        b'{"AIRLINE": true}': "true",
        b'{"AIRLINE": [1,{"a":null}]}': '[1,{"a":null}]',
        b'{"AIRLINE": null}': None,
        b'{"airline": "x"}': None,
    }
    invalid_payloads = [
        None,
        b"",
        b" ",
        b"oops",
        b"7",
        b'"x"',
        b"null",
        b"[]",
        b'[{"AIRLINE": "x"}]',
    ]
    suffixes = [
        b"",
        b"} x",
        b"}{}",
        b"},{}]",
        b"},null]",
        b",}",
        b',"B":NaN}',
        b',"B":"\xff"}',
    ]
    suffixes += [b',"IATA_CODE":"\\q"}', b',"IATA_CODE":"\n"}', b',"IATA_CODE":01}']
    invalid_payloads += [b'{"AIRLINE": "x"' + suffix for suffix in suffixes]
    decoded_df = decode_text(
        create_messages_df(spark, [*valid_payloads, *invalid_payloads]),
        AIRLINES,
        columns,
    )
    actual = decoded_df.orderBy("msg_offset").select("is_object", "airline").collect()
    assert actual == [(True, text) for text in valid_payloads.values()] + [
        (False, None)
    ] * len(invalid_payloads)


@pytest.mark.parametrize("dataset", DATASETS, ids=lambda dataset: dataset.name)
def test_encoded_messages_match_raw_rows(spark, odd_dir, dataset):
    messages = (
        encode_flight_messages(spark, odd_dir)
        .filter(F.col("topic") == dataset.name)
        .collect()
    )
    records = [json.loads(message.msg_value) for message in messages]
    assert all(list(record) == dataset.field_names for record in records)
    assert [message.msg_key for message in messages] == [
        r.get("FLIGHT_NUMBER") for r in records
    ]
    row_counts = Counter(tuple(record.values()) for record in records)
    assert row_counts == collect_row_counts(
        DataFolder(spark, odd_dir).raw(dataset).fillna("")
    )

"""Test reading and writing log and ratings files. The malformed lines are synthetic."""

import csv
import gzip
import pathlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.runtime import create_small_dataframe
from earshot.session import session_settings
from earshot.sources.lines import read_numbered_lines
from earshot.sources.play_log import read_play_log
from earshot.sources.ratings_file import (
    HEADER,
    to_csv_lines,
    parse_rating_lines,
    read_exported_ratings,
    read_ratings,
    write_ratings,
)
from earshot.sources.schemas import RATINGS_SCHEMA
from tests.support.frames import rows

LABELS = st.text(alphabet='a ,"\\\r\n\t#é🎵', min_size=1, max_size=8)


@settings(max_examples=8, deadline=None, database=None)
@given(labels=st.lists(LABELS, min_size=40, max_size=60))
def test_export_round_trips_arbitrary_labels(spark, tmp_path_factory, labels):
    records = [(i, label, None, 2**40, -i, 3) for i, label in enumerate(labels)]
    path = str(tmp_path_factory.mktemp("export"))
    output_dir = write_ratings(
        create_small_dataframe(spark, records, RATINGS_SCHEMA).coalesce(1), path
    )
    exported_df = read_exported_ratings(spark, path)
    assert rows(exported_df) == records

    (part_file,) = pathlib.Path(output_dir).glob("*.csv")
    lines = [HEADER, *(line for _, line in rows(to_csv_lines(exported_df)))]
    assert part_file.read_bytes().decode() == "".join(f"{line}\n" for line in lines)
    with part_file.open(newline="", encoding="utf-8") as csv_file:
        assert [record[1] for record in csv.reader(csv_file)] == ["song", *labels]


def test_export_replaces_previous_export(spark, tmp_path):
    for rating in (1, 2):
        records = [(i, "a", 1, i, i, rating) for i in range(6)]
        output_dir = write_ratings(
            create_small_dataframe(spark, records, RATINGS_SCHEMA).repartition(3),
            str(tmp_path),
        )
    assert rows(read_ratings(spark, str(tmp_path)).drop("line_no")) == records
    part_files = list(pathlib.Path(output_dir).glob("*.csv"))
    assert len(part_files) > 1 and all(
        part.read_text().startswith(HEADER) for part in part_files
    )


def test_rating_lines_are_parsed_and_validated(spark):
    long_label = '""x' * 50_000
    expected_by_line = {
        '0,"a ""b"", c",1,2,3,4': (0, 'a "b", c', 1, 2, 3, 4),
        "x, a\\ ,,+2, -3 ,10": (None, " a\\ ", None, 2, -3, 10),
        '0,"",1,"2",3,4': (0, None, 1, 2, 3, 4),
        '0,say "hi",1,2,3,4': (0, 'say "hi"', 1, 2, 3, 4),
        f'0,"{long_label}",1,2,3,4': (0, '"x' * 50_000, 1, 2, 3, 4),
        HEADER: None,
        "": None,
        '0,"open,1,2,3,4': None,
        "0,a,b,1,2,3,4": None,
        "0,a,1,2,3,4,": None,
        "0,a,1,2,3,4.0": None,
        "0,a,1,2,3,2147483648": None,
        "0,a,1,,3,4": None,
    }
    lines = create_small_dataframe(
        spark, [(line,) for line in expected_by_line], "line string"
    )
    parsed = parse_rating_lines(lines).collect()
    assert {
        row.line: row[1:-1] if row.valid else None for row in parsed
    } == expected_by_line


@pytest.mark.parametrize("gathered", [2, 1000], ids=["on the cluster", "gathered"])
def test_lines_are_numbered_across_splits_and_files(
    spark, tmp_path, monkeypatch, gathered
):
    monkeypatch.setattr("earshot.operators.numbering._GATHERED_RUNS", gathered)
    line_counts, offset = {"part-2": 700, "part-9": 30, "part-10": 1500}, 0
    for name, n_lines in line_counts.items():
        (tmp_path / name).write_text(
            "".join(f"{i}\n" for i in range(offset, offset + n_lines))
        )
        offset += n_lines
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "999",
        "spark.sql.files.openCostInBytes": "1",
    }
    with session_settings(spark, small_split_conf):
        numbered_df = read_numbered_lines(spark, str(tmp_path))
    assert rows(numbered_df) == [(i, str(i)) for i in range(offset)]


def test_log_fields_are_read_without_unquoting_or_trimming(spark, tmp_path):
    text = (
        'u\tNA\t\t"Ann\tt\tNa \r\n'
        "u\tt\ta\tA\rB\tt\tnull\n"
        "too\tfew\n"
        "\t\t\t\t\t\n"
    )
    (tmp_path / "log.tsv.gz").write_bytes(gzip.compress(text.encode()))
    assert rows(read_play_log(spark, str(tmp_path))) == [
        (None,) * 6,
        ("u", None, None, '"Ann', "t", "Na "),
        ("u", "t", "a", "A\rB", "t", None),
    ]
    assert ("null",) in rows(
        read_play_log(spark, str(tmp_path), markers=()), "track_name"
    )

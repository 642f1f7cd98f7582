"""Tests for reading CSV extracts. The malformed lines are synthetic."""

from itertools import product
from random import Random

import pytest

from caretally.model import RAW_FIELDS
from caretally.operators.continuation import merge_multiline_records
from caretally.sources import csv_extracts
from caretally.sources.csv_extracts import Dialect, ExtractFile
from tests import by_hand
from tests.builders import make_csv_line, make_record, settings, write_csv
from tests.comparison import assert_same_rows


def build_expected_row(file_id, line_number, line):
    fields = by_hand.split_line(line)
    values = [fields[name] if fields else None for name in RAW_FIELDS]
    return (file_id, line_number, *values, None if fields else line)


@pytest.mark.parametrize("split_bytes", ["997", "128m"])
def test_line_numbers_are_independent_of_split_size(spark, tmp_path, split_bytes):
    rng = Random(1)
    valid_fields = [
        "",
        '""',
        '""""',
        '"a,""b"""',
        " 007 ",
        "NA",
        '"N/A"',
        " NULL",
        '"nan "',
        "ç\x85\xff",
        "\\",
        '"\r"',
        "\x00",
    ]
    lines = [
        ",".join(
            rng.choices(
                valid_fields * 12 + ['"', 'a"b', '"a"b', ' "a"'],
                k=rng.choice([0, 1, 11, 13] + [12] * 9),
            )
        )
        for _ in range(600)
    ]
    path = write_csv(tmp_path / "a.csv", lines, line_end="\r\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        df = csv_extracts.read_files(spark, [ExtractFile(4, path)])
    assert_same_rows(
        df.collect(),
        [
            build_expected_row(4, line_number, line)
            for line_number, line in enumerate(lines, 2)
            if line
        ],
    )


def test_special_character_sequences_at_line_start_and_end(spark, tmp_path):
    sequences = [
        "".join(chars)
        for length in range(6)
        for chars in product('",a \\\r\x00#', repeat=length)
    ]
    sequences += ["".join(chars) for chars in product('",a', repeat=8)]
    lines = [
        *[sequence + ",x" * 11 for sequence in sequences],
        *["x," * 11 + sequence for sequence in sequences],
    ]
    path = write_csv(tmp_path / "a.csv", lines, line_end="\r\n")
    df = csv_extracts.read_files(spark, [ExtractFile(4, path)])
    assert_same_rows(
        df.collect(),
        [
            build_expected_row(4, line_number, line)
            for line_number, line in enumerate(lines, 2)
        ],
    )


def test_skips_first_non_empty_line_of_each_file_as_header(spark, tmp_path):
    line = make_csv_line(make_record())
    header = ",".join(RAW_FIELDS)
    (tmp_path / "late.csv").write_bytes(
        ("\n" * 3000 + f"{line}\n{line}\n{header}").encode("latin-1")
    )
    files = [
        ExtractFile(1, str(tmp_path / "late.csv")),
        ExtractFile(2, write_csv(tmp_path / "b.csv", [line])),
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "997"}):
        df = csv_extracts.read_files(spark, files)
    expected = [
        build_expected_row(1, 3002, line),
        build_expected_row(1, 3003, header),
        build_expected_row(2, 2, line),
    ]
    assert_same_rows(df.collect(), expected)


def test_long_field_is_not_truncated(spark, tmp_path):
    text = 'é",' * 200_000
    path = write_csv(tmp_path / "a.csv", [make_record(procedimento=text)])
    assert (
        csv_extracts.read_files(spark, [ExtractFile(1, path)]).first().procedimento
        == text
    )


@pytest.mark.parametrize(
    ("split_bytes", "line_end"), [("4001", "\r\n"), ("128m", "\n")]
)
def test_parses_multiline_records_mixed_with_malformed_lines(
    spark, tmp_path, split_bytes, line_end
):
    rng = Random(2)
    lines = []
    expected = []
    line_number = 2
    texts = ["a\nb", "\n", 'x"\r\n\r\n"y', "ç,\n\n,", "plain", "end\n"]
    for _ in range(700):
        overridden_fields = rng.sample(RAW_FIELDS, rng.randrange(3))
        fields = make_record(**{name: rng.choice(texts) for name in overridden_fields})
        line = rng.choice(
            [make_csv_line(fields)] * 8 + ['"202401","cut off', "short,line", ""]
        )
        if line == make_csv_line(fields):
            expected.append((4, line_number, *fields.values(), None))
        elif line:
            expected.append(build_expected_row(4, line_number, line))
        lines.append(line)
        line_number += line.count("\n") + 1
    path = write_csv(tmp_path / "a.csv", lines, line_end)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        df = csv_extracts.read_files(
            spark, [ExtractFile(4, path)], Dialect(multi_line=True)
        )
    assert_same_rows(df.collect(), expected)


def test_multiline_merge_uses_each_line_exactly_once(spark):
    texts = [
        '"a',
        "b",
        "c",
        'd"',
        '"e',
        '"',
        'f"',
        '"g',
        '"',
        '"',
        '"',
        '"',
        'h"',
        '"open',
        "i",
    ]
    lines_df = spark.createDataFrame(
        [(1, line_number, text) for line_number, text in enumerate(texts, 60)],
        "arquivo_id bigint, linha bigint, text string",
    )
    merged = [
        row.text for row in sorted(merge_multiline_records(lines_df, width=1).collect())
    ]
    assert merged == [
        '"a\nb\nc\nd"',
        '"e\n"',
        'f"',
        '"g\n"',
        '"\n"',
        '"\nh"',
        '"open',
        "i",
    ]


def test_quoted_field_can_span_many_lines_and_contain_record_like_text(spark, tmp_path):
    embedded_record = ",".join(make_record(quantidade="777").values())
    labels = ["linha\n" * 2500, f"antes\n{embedded_record}\ndepois", "curta"]
    path = write_csv(
        tmp_path / "a.csv", [make_record(carater_atendimento=label) for label in labels]
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2003"}):
        df = csv_extracts.read_files(
            spark, [ExtractFile(1, path)], Dialect(multi_line=True)
        )
    actual = df.select("linha", "carater_atendimento", "broken_line").collect()
    assert sorted(actual) == [
        (line_number, label, None)
        for line_number, label in zip((2, 2503, 2506), labels)
    ]


def test_carriage_return_line_endings_require_dialect_option(spark, tmp_path):
    files = [
        ExtractFile(
            1, write_csv(tmp_path / "a.csv", [make_record()] * 3, line_end="\r")
        )
    ]
    (malformed_row,) = csv_extracts.read_files(spark, files).collect()
    assert malformed_row.linha == 1 and malformed_row.broken_line
    df = csv_extracts.read_files(spark, files, Dialect(carriage_returns=True))
    assert sorted(df.collect()) == [
        build_expected_row(1, n, make_csv_line(make_record())) for n in (2, 3, 4)
    ]


def test_raises_if_file_gains_lines_between_read_passes(spark, tmp_path):
    path = write_csv(tmp_path / "a.csv", [make_record()] * 3)
    df = csv_extracts.read_files(spark, [ExtractFile(1, path)])
    write_csv(tmp_path / "a.csv", ["short"] * 50)
    with pytest.raises(Exception, match="changed while it was being read"):
        df.collect()


@pytest.mark.parametrize(
    ("tokens", "expected"), [(["-"], (None, "NA")), ([], ("-", "NA"))]
)
def test_null_tokens_are_configurable(spark, tmp_path, tokens, expected):
    write_csv(tmp_path / "a.csv", [make_record(grupo="-", procedimento="NA")])
    df = csv_extracts.read_folder(spark, str(tmp_path), Dialect(null_tokens=tokens))
    assert df.select("grupo", "procedimento").collect() == [expected]


def test_line_numbers_continue_across_part_files(spark, tmp_path):
    partition_dir = tmp_path / "arquivo_id=12"
    write_csv(partition_dir / "part-1.csv", [make_record(quantidade="3")])
    write_csv(
        partition_dir / "part-0.csv",
        [make_record(quantidade="1"), make_record(quantidade="2")],
    )
    listed_df = csv_extracts.read_files(spark, [ExtractFile.at(str(partition_dir))])
    for df in (listed_df, csv_extracts.read_folder(spark, str(tmp_path))):
        actual = df.select("arquivo_id", "linha", "quantidade").collect()
        assert_same_rows(actual, [(12, 2, "1"), (12, 3, "2"), (12, 5, "3")])


def test_read_files_and_read_folder_assign_same_file_ids(spark, tmp_path):
    names = ["plain.csv", "with space+plus 100%.csv", "[wild]*{card}.csv"]
    files = [
        ExtractFile.at(write_csv(tmp_path / name, [make_record(procedimento=name)]))
        for name in names
    ]
    expected = [(file.file_id, name) for file, name in zip(files, names)]
    for df in (
        csv_extracts.read_files(spark, files),
        csv_extracts.read_folder(spark, str(tmp_path)),
    ):
        assert_same_rows(df.select("arquivo_id", "procedimento").collect(), expected)


def test_raises_if_any_file_is_missing(spark, tmp_path):
    files = [
        ExtractFile(1, write_csv(tmp_path / "a.csv", [make_record()])),
        ExtractFile(2, str(tmp_path / "b.csv")),
    ]
    with pytest.raises(FileNotFoundError, match="b.csv"):
        csv_extracts.read_files(spark, files)

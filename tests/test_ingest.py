"""Test file ingestion. All inputs, including the deliberately corrupted files, are synthetic."""

import itertools
from datetime import date

import pytest
from rollcall.session import create_small_dataframe
from rollcall.sources.csv_files import CsvFile, open_csv
from rollcall.sources.text_lines import read_lines_with_position
from tests.support import to_multiset, settings


def write_files(folder, files):
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def reference_parse_line(line):
    """Parse a CSV line into fields, or return None if its quoting is malformed."""
    fields, state = [""], "start"
    for character in line:
        if character == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif character == '"':
            if state == "bare":
                return None
            fields[-1] += '"' * (state == "closed")
            state = "closed" if state == "quoted" else "quoted"
        elif state == "closed":
            return None
        else:
            fields[-1] += character
            state = "quoted" if state == "quoted" else "bare"
    return None if state == "quoted" else fields


def test_csv_parsing_matches_reference_parser(spark):
    lines = ["".join(s) for n in range(7) for s in itertools.product('a",\\', repeat=n)]
    lines += ['"' + 'long "" text, ' * 20_000 + '",b', "a," * 20_000]
    csv_file = CsvFile(
        "f.csv",
        "x,y,z",
        create_small_dataframe(spark, [(s,) for s in lines], "line_text string"),
    )
    loaded, rejected = [], []
    for line in filter(None, lines):
        fields = reference_parse_line(line)
        if fields is None or len(fields) > 3:
            rejected.append(
                ("f.csv", "too_many_fields" if fields else "broken_quoting", line)
            )
        else:
            loaded.append(tuple(field or None for field in [*fields, "", ""][:3]))
    assert to_multiset(csv_file.as_text()) == to_multiset(loaded)
    assert to_multiset(csv_file.rejected()) == to_multiset(rejected)


def test_header_is_skipped_only_in_first_split(spark, tmp_path):
    folder = write_files(tmp_path, {"same.csv": "n\n" * 1001})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        df = open_csv(spark, f"{folder}/same.csv").as_text()
        assert (df.count(), df.rdd.getNumPartitions()) == (1000, 7)


@pytest.mark.parametrize("separator", [None, "\n"])
@pytest.mark.parametrize("split_bytes", [1, 7, 1000])
def test_hidden_file_reader_matches_spark_for_any_split_size(
    spark, tmp_path, monkeypatch, separator, split_bytes
):
    monkeypatch.setattr("rollcall.sources.text_lines._SPLIT_BYTES", split_bytes)
    monkeypatch.setattr("rollcall.sources.text_lines._BATCH_BYTES", 4)

    def write_and_read_lines(name):
        (tmp_path / name).write_bytes(
            "\ufeffa\r\nÅ😀\r\r\n\nb\rc\n".encode() + b"\xff\r\nend"
        )
        lines = read_lines_with_position(spark, [str(tmp_path / name)], separator)
        indexed_lines = lines.selectExpr("split", "row", "hex(line_text)").collect()
        return [text for _, _, text in sorted(indexed_lines)]

    assert write_and_read_lines("_t.csv") == write_and_read_lines("t.csv")


def test_rejects_declared_column_missing_from_header(spark):
    csv_file = CsvFile(
        "f.csv", "a,b", create_small_dataframe(spark, [], "line_text string")
    )
    with pytest.raises(ValueError, match="no column 'c'"):
        csv_file.as_typed({"c": "double"})

"""Test CSV parsing, loading and type inference. The malformed lines are synthetic test data."""

import csv
import io
import re
from itertools import product

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from tabwright.functions.csv_fields import MISSING_TOKENS
from tabwright.session import fallback_settings
from tabwright.sources.csv import (
    import_csv,
    infer_line_types,
    load_lines,
    parse_lines,
    read_csv,
    read_lines,
    valid_records,
)
from tabwright.sources.tables import create_local_table
from tests.comparing import collect_sorted_rows


def lines(spark, *raw_lines):
    rows = [
        (line_id, "a.csv", line_id + 2, text) for line_id, text in enumerate(raw_lines)
    ]
    return create_local_table(
        spark, rows, "line_id long, file_name string, line_no int, raw_line string"
    )


def test_parse_lines_assigns_first_matching_status(spark):
    cases = {
        "": "blank",
        '"1,x': "bad_quotes",
        '1,x"y': "bad_quotes",
        '"1"2,x,too wide': "bad_quotes",
        "1": "bad_width",
        "one,x,": "bad_width",
        "1.0,x": "bad_type",
        "2147483648,x": "bad_type",
        " NA,x": "bad_type",
        " ,x": "bad_type",
        " -2147483648 ,?": "valid",
        '"NA",""': "valid",
        ",": "valid",
    }
    parsed_df = parse_lines(
        lines(spark, *cases), StructType.fromDDL("n int, text string")
    )
    assert dict(parsed_df.select("raw_line", "status").collect()) == cases


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(*[st.text('a, "\\é😀', max_size=6)] * 3), min_size=1, max_size=40
    )
)
def test_string_fields_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    schema = StructType.fromDDL("a string, b string, c string")
    actual = valid_records(lines(spark, *buffer.getvalue().splitlines()), schema)
    expected = [
        (i, *(text or None for text in record)) for i, record in enumerate(records)
    ]
    assert collect_sorted_rows(actual) == expected


def test_missing_value_tokens_parse_as_null_for_any_type(spark):
    raw_lines = [",".join([token, f'"{token}"', token]) for token in MISSING_TOKENS]
    actual = valid_records(
        lines(spark, *raw_lines), StructType.fromDDL("a double, b string, c boolean")
    )
    assert collect_sorted_rows(actual) == [
        (i, None, None, None) for i in range(len(raw_lines))
    ]


@pytest.mark.parametrize(
    ("data_type", "pattern"),
    [
        ("int", r"[+-]?\d+"),
        ("bigint", r"[+-]?\d+"),
        ("double", r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?"),
    ],
)
def test_accepts_only_documented_number_formats(spark, data_type, pattern):
    raw_lines = [
        "".join(chars) for n in range(1, 5) for chars in product("1.e+- d\t", repeat=n)
    ]
    actual = valid_records(
        lines(spark, *raw_lines), StructType.fromDDL(f"n {data_type}")
    )
    assert collect_sorted_rows(actual) == [
        (i, float(text))
        for i, text in enumerate(raw_lines)
        if re.fullmatch(f" *{pattern} *", text)
    ]


def test_line_numbers_are_independent_of_input_splits(spark, tmp_path):
    files = {"a.csv": ["n", "", *map(str, range(3000))], "b.csv": ["n", '"1']}
    for name, raw_lines in files.items():
        (tmp_path / name).write_text("\r\n".join(raw_lines))
    with fallback_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        actual = collect_sorted_rows(read_lines(spark, str(tmp_path)))
    assert [row[0] for row in actual] == list(range(1, 3005))
    assert [
        (path.rpartition("/")[2], line_no, text) for _, path, line_no, text in actual
    ] == [
        (name, line_no, text)
        for name in files
        for line_no, text in enumerate(files[name], 1)
    ]


def test_load_separates_valid_and_rejected_records(spark, tmp_path):
    schema = StructType.fromDDL("n int, flag boolean")
    result = load_lines(
        lines(spark, "1, True", "", "2,maybe"), schema, str(tmp_path / "load")
    )
    assert collect_sorted_rows(result.records) == [(0, "a.csv", 1, True)]
    assert collect_sorted_rows(result.rejected) == [
        (2, "a.csv", 4, "bad_type", "2,maybe")
    ]


def test_load_does_not_overwrite_existing_path(spark, tmp_path):
    (tmp_path / "kept.txt").write_text("kept")
    with pytest.raises(PySparkException, match="PATH_ALREADY_EXISTS"):
        load_lines(lines(spark, "1"), StructType.fromDDL("n int"), str(tmp_path))
    assert (tmp_path / "kept.txt").exists()


def test_types_are_inferred_from_all_values(spark):
    lines_df = lines(
        spark,
        "1,1,1,true,1,NA,1",
        '"2",2.5,9223372036854775808,FALSE,true,,?',
        "a line of the wrong width",
    )
    inferred = collect_sorted_rows(infer_line_types(lines_df, list("abcdefg")))
    assert [row[2] for row in inferred] == [
        *("bigint", "double", "double", "boolean", "string", "double", "string")
    ]
    assert inferred[5][3:] == (0, 2)


def test_files_are_read_with_inferred_types(spark, tmp_path):
    (tmp_path / "a.csv").write_text('n,x,note\n1,NA,"a, ""b"""\nN/A,2.5,?\n,3,None\n')
    actual = read_csv(spark, str(tmp_path))
    assert actual.dtypes == [("n", "bigint"), ("x", "double"), ("note", "string")]
    assert collect_sorted_rows(actual) == [
        (None, 2.5, "?"),
        (None, 3.0, None),
        (1, None, 'a, "b"'),
    ]


def test_read_csv_fails_on_schema_mismatch(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n\n1\n70 kg\n")
    with pytest.raises(PySparkException, match="not a valid int: 70 kg"):
        read_csv(spark, str(tmp_path), StructType.fromDDL("n int")).collect()


@pytest.mark.parametrize(
    "text",
    [
        'id,note\n1,"a\nb, c"\n2,d',
        'id,note,n\r\n1,"x ""y""",2\r\n\r\n2\r\n3,z\r\n',
        'id,note,n\n1,"\n\n2,b,3\n"\n2,5\'10",7\n3,"\\",\n',
        "id,note,n\n" + "".join(f'{n},"{"long\n" * 5000}"\n' for n in range(100)),
    ],
    ids=["line break", "short records", "records inside a field", "long fields"],
)
def test_read_csv_matches_pandas(spark, tmp_path, text):
    (tmp_path / "a.csv").write_bytes(text.encode())
    actual = read_csv(spark, str(tmp_path)).toPandas().fillna(-1)
    pd.testing.assert_frame_equal(actual, pd.read_csv(tmp_path / "a.csv").fillna(-1))


@pytest.mark.parametrize("multi_line", [True, False])
def test_read_csv_pads_missing_fields_and_rejects_extra_fields(
    spark, tmp_path, multi_line
):
    (tmp_path / "a.csv").write_text('a,b\n1\n2,5"\n')
    schema = StructType.fromDDL("a int, b string")
    assert collect_sorted_rows(read_csv(spark, str(tmp_path), schema, multi_line)) == [
        (1, None),
        (2, '5"'),
    ]
    (tmp_path / "b.csv").write_text("a,b\n1,2,3\n")
    with pytest.raises(PySparkException, match="too long"):
        read_csv(spark, str(tmp_path), schema, multi_line).select("a").collect()


def test_single_line_mode_rejects_multiline_records(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,note\n1,"a\nb, c"\n2,d')
    with pytest.raises(ValueError, match="ends inside quotes"):
        read_csv(spark, str(tmp_path), multi_line=False)


def test_import_assigns_sequential_ids_across_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text('n,note\n7,"x\ny"\n5\n')
    (tmp_path / "a.csv2").write_text("n,note\n6,z\n")
    actual = import_csv(spark, f"{tmp_path}/a.*", path=str(tmp_path / "table"))
    assert collect_sorted_rows(actual) == [(0, 7, "x\ny"), (1, 5, None), (2, 6, "z")]

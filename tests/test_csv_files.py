import csv
import datetime as dt
import io
import re

import pytest

from tablekit.operators.csv_files import column_types, csv_lines, open_csv_files
from tablekit.plans import rates


def listing(spark, contents):
    rows = [(path, dt.datetime(2021, 1, day), content) for path, (day, content) in contents.items()]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, content binary")


def test_fields_equal_those_of_the_csv_module(spark):
    csv.field_size_limit(2_000_000)
    # made-up lines
    lines = ["a,b,c", '"x, ""y""",,"é"', ',,', '"","""",a"b', " 1 ,' ,\t", '"' + 'long "" text, ' * 70_000 + '",1,2']
    files = listing(spark, {"a": (1, "\r\n".join(["p,q,r", *lines]).encode())})
    got = [r.fields for r in csv_lines(open_csv_files(files)).orderBy("line_no").collect()]
    assert got == list(csv.reader(io.StringIO("\n".join(lines)), strict=True))


def test_damaged_quotes_are_rejected(spark):
    # made-up lines, damaged on purpose
    content = b'Date,Country,Value\n2020-01-01,"abc,1\n2020-01-01,"a"b,1\n"2020-01-01",A,1\n2020-01-01,A,"1'
    lines, rejected = rates.parse_rate_files(listing(spark, {"a": (1, content), "b": (1, b'"Date,Country,Value\n2020-01-01,A,1')}))
    assert [(r.line_no, r.Country) for r in lines.collect()] == [(4, "A")]
    assert sorted((r.source_file, r.line_no, r.reason) for r in rejected.collect()) == [
        ("a", 2, "bad_quotes"), ("a", 3, "bad_quotes"), ("a", 5, "bad_quotes"), ("b", 0, "bad_quotes")]


def test_the_latest_file_wins_then_the_greatest_path_then_the_last_line(spark, tmp_path):
    files = listing(spark, {
        "a": (2, b"Date,Country,Value\n2020-01-01,A,1\n2020-01-02,A,2\n2020-01-03,A,3"),
        "b": (1, b"Date,Country,Value\n2020-01-01,A,4"),
        "c": (2, b"Value,Date,Country\n5,2020-01-02,A\n6,2020-01-04,A\n7,2020-01-04,A"),
    })
    lines, rejected = rates.parse_rate_files(files)
    stored = spark.createDataFrame([], "RateDate date, Country string, Value decimal(18,6)")
    loaded = rates.load_and_publish(stored, lines, str(tmp_path), rejected)
    assert sorted((r.RateDate.day, int(r.Value)) for r in loaded.collect()) == [(1, 1), (2, 5), (3, 3), (4, 7)]


def plain_type(values):
    tests = [
        ("BIGINT", lambda v: re.fullmatch("-?[0-9]+", v) and -2**63 <= int(v) < 2**63),
        ("DOUBLE", lambda v: re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v)),
        ("DATE", lambda v: re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", v) and is_day(v)),
    ]
    return "NULL" if not values else next((name for name, test in tests if all(map(test, values))), "STRING")


def is_day(text):
    try:
        return bool(dt.date.fromisoformat(text))
    except ValueError:
        return False


def plain_types(path, content):
    try:
        lines = [line for line in content.decode().removeprefix("\ufeff").replace("\r\n", "\n").split("\n") if line]
    except UnicodeDecodeError:
        return []
    names, *rows = csv.reader(io.StringIO("\n".join(lines))) if lines else [[]]
    rows = [row for row in rows if len(row) == len(names)]
    out = []
    for i, name in enumerate(names):
        values = [row[i] for row in rows if row[i] not in ("", "NA")]
        out.append((path, i + 1, name, plain_type(values), len(values), len(rows) - len(values)))
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_column_types_of_delivered_files(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    contents = [(r.path, bytes(r.content)) for r in spark.read.parquet(f"{data_dir}/rate_files.parquet").collect()]
    expected = sorted(row for path, content in contents for row in plain_types(path, content))
    assert sorted(map(tuple, rates.rate_file_column_types(spark, data_dir).collect())) == expected


def test_column_types_by_hand(spark):
    # made-up values, one column for each case
    columns = {"int": "1,-2,NA", "big": "1,9223372036854775808,", "real": "1,2.5,1e-3", "day": "2020-02-29,NA,", "noday": "2021-02-29,,",
               "stray": "1,#REF!,2", "blank": " 1,2,3", "none": ",NA,", '"quo,ted"': '"1","2",3'}
    rows = zip(*(csv_row.split(",") if '"' not in csv_row else ['"1"', '"2"', "3"] for csv_row in columns.values()))
    content = "\n".join([",".join(columns), *(",".join(row) for row in rows), "too,short"])
    files = listing(spark, {"a": (1, content.encode()), "only names": (1, b"x,"), "empty": (1, b""), "no text": (1, b"a\n\xff")})
    types = {(r.path, r.column_name): (r.type, r.n_values, r.n_missing) for r in column_types(files).collect()}
    assert types == {
        ("a", "int"): ("BIGINT", 2, 1), ("a", "big"): ("DOUBLE", 2, 1), ("a", "real"): ("DOUBLE", 3, 0), ("a", "day"): ("DATE", 1, 2),
        ("a", "noday"): ("STRING", 1, 2), ("a", "stray"): ("STRING", 3, 0), ("a", "blank"): ("STRING", 3, 0), ("a", "none"): ("NULL", 0, 3),
        ("a", "quo,ted"): ("BIGINT", 3, 0), ("only names", "x"): ("NULL", 0, 0), ("only names", ""): ("NULL", 0, 0)}

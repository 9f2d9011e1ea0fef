"""CSV files of unknown columns come back as they were, however they are cut into blocks."""

from __future__ import annotations

import csv
import io

import pytest

from ledgerlens.plans import adhoc, profiling
from ledgerlens.sources.uploads import MISSING, distinct_headers, import_csv_table, open_table, read_csv
from tests.conftest import data_dir

# Made-up rows with every kind of quoting.
TRICKY = ["plain", "a,b", 'say "hi"', "two\nlines", 'q"\n",\n"end', '"', '""', ",", "\n", "\n\n", 'x",\n"y', "  padded  ", "crlf\r\ninside", "漢字\n🙂", 'tail"', "5,\n" * 40, '"\n"', "=1+1"]


def rows(count: int) -> list[list[str]]:
    return [[str(i), TRICKY[i % len(TRICKY)], TRICKY[(i * 7 + i // 5) % len(TRICKY)], f"{i / 4}"] for i in range(count)]


def write(path, data: list[list[str]], end: str = "\n") -> str:
    text = io.StringIO(newline="")
    csv.writer(text, lineterminator=end).writerows(data)
    path.write_bytes(text.getvalue().encode())
    return str(path)


@pytest.mark.parametrize("block", ["97b", "1000b", "128m"])
@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_records_survive_any_split(spark, tmp_path, block, end):
    data = rows(150)
    path = write(tmp_path / "upload.csv", [[" id ", "text", "Text", "Avg. Amount"], *data], end)
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)
        spark.conf.set("spark.sql.files.openCostInBytes", "1b")
        found = read_csv(spark, path)
        assert found.columns == ["id", "text", "Text_2", "Avg. Amount"]
        assert sorted(map(tuple, found.collect()), key=lambda r: int(r[0])) == [tuple(r) for r in data]
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)


def test_quotes_inside_plain_fields_are_text(spark, tmp_path):
    (tmp_path / "pipes.csv").write_text('size,note\n5" pipe,x\n3,"6"" pipe,\nlong"\n7,y"z\n\n8\n9,a,b\n')
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "pipes.csv")).collect())) == [
        ("3", '6" pipe,\nlong'), ('5" pipe', "x"), ("7", 'y"z'), ("8", None), ("9", "a")
    ]


def test_types_and_missing_values(spark, tmp_path):
    header = ["whole", "large", "number", "mixed", "gone", "date", ""]
    values = [["1", "9223372036854775807", "1.5", "1", "", "2024-01-02", "a"], ["-2", "9223372036854775808", "2e3", "x", "NA", "2024-01-03", "b"], ["", "1", "", "007", "None", "NULL", "c"], list(MISSING[:7])]
    found = import_csv_table(spark, str(tmp_path), write(tmp_path / "t.csv", [header, *values, values[0]]), "upload")
    assert dict(found.dtypes) == {"whole": "bigint", "large": "double", "number": "double", "mixed": "string", "date": "string", "column_7": "string"}
    assert sorted(r["column_7"] for r in found.collect()) == ["a", "a", "b", "c"]
    with pytest.raises(ValueError):
        import_csv_table(spark, str(tmp_path), str(tmp_path / "t.csv"), "accounts")
    assert distinct_headers(["a", "A ", "a_2", "﻿b"]) == ["a", "A_2", "a_2_2", "b"]


def test_imported_and_other_tables_open_by_name(spark, tmp_path):
    path = write(tmp_path / "t.csv", [["Avg. Amount", "kind"], ["1.5", "a"], ["2", "a"], ["", "b"]])
    folder = data_dir("sf0.001")
    import_csv_table(spark, folder, path, "my upload")
    assert {tuple(r) for r in adhoc.adhoc_measure(spark, folder, "my upload", "kind", "Avg. Amount").collect()} == {("a", 2, 3.5), ("b", 0, 0.0)}
    assert {tuple(r) for r in adhoc.adhoc_frequency(spark, folder, "my upload", "Avg. Amount").collect()} == {("1.5", 1), ("2.0", 1)}
    assert {r["x_value"]: (r["rows"], r["y_sum"]) for r in adhoc.adhoc_series(spark, folder, "my upload", "kind", None).collect()} == {"a": (2, None), "b": (1, None)}
    assert profiling.table_overview(spark, folder, "orders").first()["row_count"] == open_table(spark, folder, "orders").count()
    assert profiling.profile_columns(spark, folder, "my upload").count() == 2

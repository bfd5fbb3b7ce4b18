"""Workbooks: names of files and columns, round trips, and exports that fail halfway."""

import io
import os

import pytest

from agrilens.session import read_table
from agrilens.sources.workbooks import WorkbookWriter, export_workbooks, file_stem, read_workbooks, sheet_header
from agrilens.sources.xlsx import first_sheet, write_workbook


def test_similar_groups_get_files_of_their_own():
    names = {file_stem(k) for k in ("Éa", "Èa", "a", "A b", "A-b", "", None)}
    assert len(names) == 7
    assert not any(n.startswith(("_", ".")) for n in names)


def test_blank_and_repeated_headers_keep_their_columns():
    assert sheet_header([["v", "v", None, " ", "v_2"], [1] * 6]) == ["v", "v_2", "column_3", "column_4", "v_2_2", "column_6"]
    assert sheet_header([]) == []


def test_groups_differing_in_accents_survive_a_round_trip(spark, sf0001, scratch):
    rows = read_table(spark, sf0001, "crop_data").limit(3).collect()
    states = ["Éa", "Èa", "Ea"]
    columns = read_table(spark, sf0001, "crop_data").schema
    records = spark.createDataFrame([{**r.asDict(), "state_name": s} for r, s in zip(rows, states)], columns)
    assert len({r.path for r in export_workbooks(records, scratch).collect()}) == 3
    assert {r["State"] for r in read_workbooks(spark, scratch).collect()} == set(states)


def test_cells_survive_a_round_trip():
    rows = [("a<b>&\"c\"", 1, 2.5), (None, None, None), ("two\nlines", 2**53 + 1, float("nan")), ("bell\x07", True, None)]
    out = io.BytesIO()
    assert write_workbook(out, 'R&D "x"', ["t", "n", "d"], [12] * 3, iter(rows)) == 4
    name, back = first_sheet(out.getvalue())
    assert name == 'R&D "x"'
    assert list(back) == [["t", "n", "d"], ["a<b>&\"c\"", "1", "2.5"], [], ["two\nlines", str(2**53 + 1)], ["bell", True]]


def test_only_finished_exports_leave_files(spark, scratch):
    writer = WorkbookWriter(scratch, "r1", ["n"])
    written = writer.write(iter([("a", 0, [12], 1), ("a", 0, [12], 2), ("a", 1, [12], 3), ("b", 0, [12], 4)]))
    repeated = writer.write(iter([("b", 0, [12], 4)]))  # a second attempt whose result is not used
    assert not [f for f in os.listdir(scratch) if f.endswith(".xlsx")] and repeated.files
    writer.commit([written, None])
    assert len(os.listdir(scratch)) == 4  # three workbooks and the report
    assert sorted(r.n for r in read_workbooks(spark, scratch).collect()) == ["1", "2", "3", "4"]

    failed = WorkbookWriter(scratch, "r2", ["n"])
    failed.write(iter([("c", 0, [12], 1)]))
    failed.abort([])
    assert len(os.listdir(scratch)) == 4


def test_sheets_are_ordered_and_sized(spark, sf0001, scratch):
    crops = read_table(spark, sf0001, "crop_data")
    report = export_workbooks(crops, scratch, "crop", rows_per_file=300).collect()
    assert sum(r.rows for r in report) == crops.count() and len(report) > crops.select("crop").distinct().count()
    for r in report[:3]:
        with open(r.path, "rb") as f:
            header, *rows = first_sheet(f.read())[1]
        order = [tuple((v is None, v or "") for v in row[:3]) for row in rows]
        assert header[0] == "Year" and order == sorted(order) and len(rows) == r.rows
        assert len(r.widths) == len(header) and all(12 <= w <= 30 for w in r.widths)


def test_broken_workbooks_are_refused(spark, scratch):
    with open(os.path.join(scratch, "bad.xlsx"), "wb") as f:
        f.write(b"no workbook")
    with pytest.raises(ValueError, match="bad.xlsx"):
        read_workbooks(spark, scratch)

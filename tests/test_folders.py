"""A folder of uploads with different columns and faults, profiled in one run. The files are made up for the test."""

import statistics

from agrilens.plans.folders import profile_folder
from agrilens.sources.xlsx import write_workbook

FILES = {
    "plots.csv": 'id,crop,note,unused\n1,teff,"two\nlines",\n2,teff,NA\n\n3, teff,x,null\n',
    "two words+.CSV": "when,size,size\n2024-01-05,1,2\n2024-01-03,2.5,2\n2024-01-03,4,\n",
    "head.csv": "a,b\n", "void.csv": "", "open.csv": 'a\n"x\n', "wide.csv": "a,b\n1,2,3\n", "old.xls": "x", "notes.txt": "x", "broken.xlsx": "x",
}


def test_every_file_gives_its_columns_or_its_error(spark, scratch):
    for name, text in FILES.items():
        with open(f"{scratch}/{name}", "w") as f:
            f.write(text)
    with open(f"{scratch}/sheet.xlsx", "wb") as f:
        write_workbook(f, "visits", ["kind", "n"], [12, 12], [("a", 1), ("b", None), ("a", 3)])
    found = profile_folder(spark, scratch)
    rows = {tuple(r) for r in found.columns.collect()}
    assert rows == {
        ("plots.csv", "id", None, 3, 0, 3), ("plots.csv", "crop", None, 3, 0, 2), ("plots.csv", "note", None, 3, 1, 2),
        ("two words+.CSV", "when", None, 3, 0, 2), ("two words+.CSV", "size", None, 3, 0, 3),
        ("two words+.CSV", "size_2", None, 3, 1, 1), ("sheet.xlsx", "kind", None, 3, 0, 2), ("sheet.xlsx", "n", None, 3, 1, 2),
        *[(name, None, error, None, None, None) for name, error in (
            ("head.csv", "empty"), ("void.csv", "empty"), ("open.csv", "unreadable"), ("wide.csv", "unreadable"),
            ("old.xls", "unreadable"), ("broken.xlsx", "unreadable"), ("notes.txt", "unsupported"))]}
    details = {tuple(r)[:4]: (r.number, r.text) for r in found.details.collect()}
    sizes = [1, 2.5, 4]
    assert details["two words+.CSV", "size", "numeric", "mean"][0] == statistics.mean(sizes)
    assert abs(details["two words+.CSV", "size", "numeric", "std"][0] - statistics.stdev(sizes)) < 1e-12
    assert details["two words+.CSV", "when", "datetime", "first"][1] == "2024-01-03 00:00:00"
    assert details["plots.csv", "crop", "top_values", "1"] == (2.0, "teff")

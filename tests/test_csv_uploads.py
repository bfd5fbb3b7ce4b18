"""Uploaded CSV files as people save them: line breaks in quotes, short rows, large files, broken files."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from agrilens.sources.csv_records import csv_records, ends_inside, read_text_table
from agrilens.sources.uploads import UploadError, read_uploaded_table


def test_quoted_line_breaks_and_short_rows(spark, scratch):
    path = f"{scratch}/survey.csv"
    with open(path, "w") as f:
        f.write('plot,note,area\n1,"two\nlines, ""quoted""",2.5\n2,short\n3,,4\n')
    rows = read_uploaded_table(spark, path).orderBy("plot").collect()
    assert [tuple(r) for r in rows] == [(1, 'two\nlines, "quoted"', 2.5), (2, "short", None), (3, None, 4.0)]


@pytest.mark.parametrize("line,inside,after", [
    ('a,b', False, False), ('a,b', True, True), ('5" pipe,x', False, False), ('"5"" pipe,x', False, True),
    ('x"', True, False), ('x","y', True, True), ('"a"b","c"', False, False), ('""', False, False), ('"""', False, True), ('""', True, True)])
def test_lines_within_quotes(line, inside, after):
    assert ends_inside(line, inside) is after


def made_table(rng, n):
    """Rows of made-up notes with quotes, commas and line breaks."""
    def text():
        return "".join(rng.choice(['a', 'b ', ',', '"', '\n', '\r\n', '""', 'é', ' ']) for _ in range(rng.randint(1, 60)))
    return [[str(i), "x" + text(), "y" + text()] for i in range(n)]


def test_one_file_is_read_by_many_tasks(spark, scratch):
    rows = made_table(random.Random(2), 3000)
    rows[1500][1] = "x" + "long, \n" * 3000  # reaches over several blocks
    buffer = io.StringIO()
    csv.writer(buffer).writerows([["id", "note", "note"], *rows])
    with open(f"{scratch}/notes.csv", "w", newline="") as f:
        f.write(buffer.getvalue())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
    try:
        records, _ = csv_records(spark, f"{scratch}/notes.csv")
        assert records.select("block").distinct().count() > 10
        table = read_text_table(spark, f"{scratch}/notes.csv")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert table.columns == ["id", "note", "note_2"]
    assert sorted(map(list, table.collect()), key=lambda r: int(r[0])) == rows


@pytest.mark.parametrize("text,reason", [
    ('a,b\n1,"open\n2,x\n', "never closes"), ("a,b\n1,2,3\n", "more than 2 fields"), ("a,b\n", "no rows"), ("", "no rows")])
def test_broken_files_are_refused(spark, scratch, text, reason):
    with open(f"{scratch}/broken.csv", "w") as f:
        f.write(text)
    with pytest.raises(UploadError, match=reason):
        read_uploaded_table(spark, f"{scratch}/broken.csv")


def test_part_files_share_a_header(spark, scratch):
    spark.range(50).select("id", F.concat(F.lit('say "'), "id").alias("t")).repartition(4).write.csv(
        f"{scratch}/parts.csv", header=True, escape='"')
    table = read_uploaded_table(spark, f"{scratch}/parts.csv")
    assert table.count() == 50 and dict(table.dtypes) == {"id": "bigint", "t": "string"}
    assert table.where("id = 7").first().t == 'say "7'

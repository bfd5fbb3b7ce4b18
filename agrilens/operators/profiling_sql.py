"""Reference SQL (DuckDB dialect) for the profiling operators.

Each function states, for one table and its column list, what the matching
operator in ``profiling`` returns. Tests compare the Spark result with it.
A column spec is ``(name, dtype)`` with the Spark simple type name, in
table order, for the columns left after empty ones are dropped.
"""

from __future__ import annotations

NUMERIC = {"tinyint", "smallint", "int", "bigint", "float", "double"}
FLOATING = {"float", "double"}
DATETIME = {"date", "timestamp", "timestamp_ntz"}


def kind(dtype: str) -> str:
    if dtype in NUMERIC:
        return "numeric"
    if dtype in DATETIME:
        return "datetime"
    return "categorical"


def _q(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _missing(name: str, dtype: str) -> str:
    c = _q(name)
    return f"({c} IS NULL OR isnan({c}))" if dtype in FLOATING else f"({c} IS NULL)"


def _finite(name: str, dtype: str) -> str:
    c = _q(name)
    return f"CASE WHEN isfinite(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END"


def drop_empty_columns_sql(table: str, columns: list[tuple[str, str]]) -> str:
    return f"SELECT {', '.join(_q(n) for n, _ in columns)} FROM {table}"


def column_profile_sql(table: str, columns: list[tuple[str, str]]) -> str:
    parts = []
    for i, (name, dtype) in enumerate(columns):
        miss = f"count(*) FILTER (WHERE {_missing(name, dtype)})"
        uniq = f"count(DISTINCT {_q(name)}) FILTER (WHERE NOT {_missing(name, dtype)})"
        parts.append(
            f"SELECT CAST({i + 1} AS INTEGER) AS position, '{name}' AS name, '{dtype}' AS dtype, "
            f"'{kind(dtype)}' AS kind, {miss} AS missing_count, "
            f"coalesce(round({miss} * 100.0 / count(*) * 10) / 10, 0.0) AS missing_pct, "
            f"{uniq} AS unique_count FROM {table}")
    return "\nUNION ALL\n".join(parts)


def table_summary_sql(table: str, columns: list[tuple[str, str]]) -> str:
    miss = " + ".join(f"count(*) FILTER (WHERE {_missing(n, d)})" for n, d in columns)
    ncols = len(columns)
    kinds = [kind(d) for _, d in columns]
    return (f"SELECT count(*) AS row_count, CAST({ncols} AS INTEGER) AS column_count, "
            f"CASE WHEN count(*) > 0 THEN round(({miss}) * 100.0 / (count(*) * {ncols}) * 10) / 10 "
            f"ELSE 0.0 END AS missing_pct, "
            f"CAST({kinds.count('numeric')} AS INTEGER) AS numeric_column_count, "
            f"CAST({kinds.count('categorical')} AS INTEGER) AS categorical_column_count FROM {table}")


def numeric_profile_sql(table: str, columns: list[tuple[str, str]]) -> str:
    parts = []
    for name, dtype in columns:
        if kind(dtype) != "numeric":
            continue
        v = _finite(name, dtype)
        parts.append(
            f"SELECT '{name}' AS name, min(v) AS min, max(v) AS max, round(avg(v) * 1000) / 1000 AS mean, "
            f"median(v) AS median, round(stddev_samp(v) * 1000) / 1000 AS std "
            f"FROM (SELECT {v} AS v FROM {table})")
    return "\nUNION ALL\n".join(parts)


def datetime_profile_sql(table: str, columns: list[tuple[str, str]]) -> str:
    parts = []
    for name, dtype in columns:
        if kind(dtype) != "datetime":
            continue
        fmt = "%Y-%m-%d" if dtype == "date" else "%Y-%m-%d %H:%M:%S.%f"
        c = _q(name)
        parts.append(f"SELECT '{name}' AS name, strftime(min({c}), '{fmt}') AS min_value, "
                     f"strftime(max({c}), '{fmt}') AS max_value FROM {table}")
    return "\nUNION ALL\n".join(parts)


def _categorical_long(table: str, columns: list[tuple[str, str]]) -> str:
    parts = [f"SELECT '{n}' AS name, CAST({_q(n)} AS VARCHAR) AS value FROM {table}"
             for n, d in columns if kind(d) == "categorical"]
    return "\nUNION ALL\n".join(parts)


def top_values_sql(table: str, columns: list[tuple[str, str]], k: int = 5) -> str:
    return f"""
SELECT name, rank, value, count FROM (
  SELECT name, value, count,
         CAST(row_number() OVER (PARTITION BY name ORDER BY count DESC, value ASC) AS INTEGER) AS rank
  FROM (SELECT name, value, count(*) AS count FROM ({_categorical_long(table, columns)})
        WHERE value IS NOT NULL GROUP BY name, value))
WHERE rank <= {k}
"""


def category_counts_sql(table: str, columns: list[tuple[str, str]], k: int = 10) -> str:
    cats = [(i, n) for i, (n, d) in enumerate(columns) if kind(d) == "categorical"]
    dist = "\nUNION ALL\n".join(
        f"SELECT '{n}' AS name, {i} AS pos, count(DISTINCT {_q(n)}) AS d FROM {table}" for i, n in cats)
    return f"""
WITH d AS ({dist}),
n AS (SELECT count(*) AS rows FROM {table}),
chosen AS (SELECT name FROM (SELECT name, row_number() OVER (ORDER BY pos) AS rn FROM d, n
                             WHERE rows > 0 AND d BETWEEN 2 AND 20 AND d / rows <= 0.8) WHERE rn <= 4),
tv AS ({top_values_sql(table, columns, k)})
SELECT tv.name, tv.rank, tv.value, tv.count FROM tv JOIN chosen ON tv.name = chosen.name
"""


def histograms_sql(table: str, columns: list[tuple[str, str]], bins: int = 10) -> str:
    nums = [(n, d) for n, d in columns if kind(d) == "numeric"][:6]
    long = "\nUNION ALL\n".join(
        f"SELECT '{n}' AS name, {_finite(n, d)} AS value FROM {table}" for n, d in nums)
    return f"""
WITH l AS (SELECT * FROM ({long}) WHERE value IS NOT NULL),
b AS (SELECT name, min(value) AS lo, max(value) AS hi, (max(value) - min(value)) / {bins} AS step
      FROM l GROUP BY name HAVING min(value) < max(value)),
g AS (SELECT l.name, l.value, b.lo, b.step,
             least(greatest(floor((l.value - b.lo) / b.step), 0), {bins - 1}) AS guess
      FROM l JOIN b ON l.name = b.name),
c AS (SELECT name, CAST(CASE WHEN lo + guess * step > value THEN guess - 1
                              WHEN guess < {bins - 1} AND lo + (guess + 1) * step <= value THEN guess + 1
                              ELSE guess END AS INTEGER) AS bin, count(*) AS n
      FROM g GROUP BY ALL)
SELECT b.name, CAST(r.i AS INTEGER) AS bin, b.lo + r.i * b.step AS bin_lo,
       b.lo + (r.i + 1) * b.step AS bin_hi, coalesce(c.n, 0) AS count
FROM b CROSS JOIN (SELECT range AS i FROM range({bins})) r
LEFT JOIN c ON c.name = b.name AND c.bin = r.i
"""


def correlation_matrix_sql(table: str, columns: list[tuple[str, str]]) -> str:
    nums = [(n, d) for n, d in columns if kind(d) == "numeric"]
    parts = []
    for a, da in nums:
        for b, db in nums:
            x, y = _finite(a, da), _finite(b, db)
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN regr_count(y, x) >= 2 AND "
                f"regr_sxx(y, x) * regr_syy(y, x) > 0 THEN round(regr_sxy(y, x) / "
                f"sqrt(regr_sxx(y, x) * regr_syy(y, x)) * 100) / 100 END AS corr "
                f"FROM (SELECT {x} AS x, {y} AS y FROM {table})")
    return "\nUNION ALL\n".join(parts)


def preview_rows_sql(table: str, columns: list[tuple[str, str]], order_by: str, n: int = 15) -> str:
    cols = []
    for name, dtype in columns:
        c = _q(name)
        cols.append(f"CASE WHEN isfinite({c}) THEN {c} END AS {c}" if dtype in FLOATING else c)
    return (f"SELECT CAST(row_number() OVER (ORDER BY {_q(order_by)}) AS INTEGER) AS rank, {', '.join(cols)} "
            f"FROM (SELECT * FROM {table} ORDER BY {_q(order_by)} NULLS LAST LIMIT {n})")

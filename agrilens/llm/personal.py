"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Patterns with checks find the plain cases. A match that fails its check is
dropped whole, so two card numbers side by side are both missed. A tagger
(see ``tagger``), trained on the spans that the patterns find, reads the
same places character by character and finds such cases.

Every kind holds a digit or an ``@``. The tagger therefore reads windows
around those; the rest of a text can't hold a span. Windows overlap, and a
character takes its tag from the window in whose middle it is.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrilens.llm.common import texts_of
from agrilens.llm.tagger import Tagger, char_ids

KINDS = ("email", "ip", "card", "phone")
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),  # the rest of a digit run can't match better
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
NAME = string.ascii_letters + string.digits + "._%+-"  # characters before the @
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
MAIL_RUN = re.compile(r"[A-Za-z0-9._%+@-]*")
#: Texts that may hold a span; every part of it takes time in proportion to the text.
HINT = r"[A-Za-z0-9._%+-]@[A-Za-z0-9-]+\.[A-Za-z0-9]|[0-9]\.[0-9]+\.[0-9]+\.[0-9]|[0-9]([ -]?[0-9]){13}|\+[0-9][ ().0-9-]{7}"
NUMBER_RUN = re.compile(r"[0-9+][0-9 ().+-]*")
WINDOW, MARGIN = 64, 16
SPANS = "array<struct<kind: string, start: int, end: int>>"
Span = tuple[str, int, int]


def digits(text: str) -> list[int]:
    return [ord(c) - 48 for c in text if "0" <= c <= "9"]


def passes_luhn(number: list[int]) -> bool:
    doubled = [2 * d - 9 * (d > 4) for d in number[-2::-2]]
    return (sum(number[-1::-2]) + sum(doubled)) % 10 == 0


def valid(kind: str, text: str) -> bool:
    """The check that a match of a kind's pattern must pass."""
    if kind == "ip":
        parts = [p.lstrip("0") for p in text.split(".")]
        return all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)
    if kind == "card":
        return 14 <= len(number := digits(text)) <= 19 and passes_luhn(number)
    if kind == "phone":
        return 10 <= len(digits(text)) <= 15
    return True


def number_runs(text: str) -> list[tuple[int, int]]:
    """The stretches that can hold a number: no match of a pattern crosses their ends."""
    return [m.span() for m in NUMBER_RUN.finditer(text)]


def mail_runs(text: str) -> list[tuple[int, int]]:
    """The same for e-mail addresses: runs of their characters around an ``@``."""
    runs, last = [], 0
    at = text.find("@")
    while at >= 0:
        low = last + len(text[last:at].rstrip(NAME))
        last = MAIL_RUN.match(text, at).end()
        runs.append((low, last))
        at = text.find("@", last)
    return runs


def mail_spans(text: str) -> Iterator[Span]:
    """The matches of the e-mail pattern, looked for from each ``@`` so that no character is read twice."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = last + len(text[last:at].rstrip(NAME))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        last = domain.end() if domain else at + 1
        if domain:
            yield "email", start, last
        at = text.find("@", last)


def plain_spans(text: str) -> list[Span]:
    """What the patterns find: leftmost matches per kind that pass their check, by start and kind."""
    found = [*mail_spans(text)]
    for low, high in number_runs(text):
        for kind in KINDS[1:]:
            found += [(kind, *m.span()) for m in PATTERNS[kind].finditer(text, low, high) if valid(kind, m[0])]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def places(text: str) -> list[tuple[int, int]]:
    """Stretches around every ``@`` and every run that is long enough for a number, with a margin, merged where they touch."""
    merged: list[list[int]] = []
    numbers = [r for r in number_runs(text) if r[1] - r[0] > 6]  # the shortest is 1.1.1.1
    for low, high in sorted(mail_runs(text) + numbers):
        low, high = max(0, low - MARGIN), min(len(text), high + MARGIN)
        if merged and low <= merged[-1][1]:
            merged[-1][1] = max(high, merged[-1][1])
        else:
            merged.append([low, high])
    return [(a, b) for a, b in merged]


def tags_of(spans: list[Span], low: int, high: int) -> np.ndarray:
    """Tags of text[low:high]: 0 outside, 2k + 1 where a span of kind k begins, 2k + 2 inside it."""
    tags = np.zeros(WINDOW, np.int64)
    for kind, start, end in spans:
        k = 2 * KINDS.index(kind)
        tags[max(0, start - low):max(0, min(end, high) - low)] = k + 2
        if low <= start < high:
            tags[start - low] = k + 1
    return tags


def examples(texts: list[str], seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Windows with tags from labelled spans, some of them with a second number beside the first."""
    rng = np.random.default_rng(seed)
    windows, tags = [], []
    numbers = [(t, s) for t in texts for s in plain_spans(t)]
    for text, (kind, start, end) in numbers:
        low = max(0, start - int(rng.integers(0, WINDOW - min(WINDOW - 1, end - start))))
        windows.append(text[low:low + WINDOW])
        tags.append(tags_of(plain_spans(text), low, low + WINDOW))
        other, (kind_2, start_2, end_2) = numbers[rng.integers(len(numbers))]
        pair = text[max(0, start - 8):end] + " "
        spans = [(kind, min(8, start), min(8, start) + end - start), (kind_2, len(pair), len(pair) + end_2 - start_2)]
        windows.append((pair + other[start_2:end_2 + 20])[:WINDOW])
        tags.append(tags_of(spans, 0, WINDOW))
    for text in texts:  # and some without any
        low = int(rng.integers(0, max(1, len(text) - WINDOW)))
        windows.append(text[low:low + WINDOW])
        tags.append(tags_of(plain_spans(text), low, low + WINDOW))
    return char_ids(windows, WINDOW), np.array(tags).reshape(-1, WINDOW)


def fit_tagger(documents: DataFrame, sample_rows: int = 2000, places_per_text: int = 20) -> Tagger | None:
    """Train on at most ``sample_rows`` different texts that may hold a span, and on so many places of each.

    The texts with the smallest hashes are taken, so only hashes are sorted;
    the places are drawn from the whole text. None where no span is found.
    """
    hints = documents.select("text").where(F.col("text").rlike(HINT)).withColumn("hash", F.xxhash64("text"))
    chosen = hints.select("hash").distinct().orderBy("hash").limit(sample_rows).agg(F.max("hash")).first()[0]
    if chosen is None:
        return None
    sample = hints.where(F.col("hash") <= chosen)
    parts = F.regexp_extract_all("text", F.lit(r"(?s).{0,60}[0-9@].{0,90}"), F.lit(0))
    drawn = F.slice(F.shuffle(parts, 1), 1, places_per_text).alias("parts")
    rows = sample.select("hash", drawn).groupBy("hash").agg(F.min("parts").alias("parts")).orderBy("hash")
    texts = [p for row in rows.toArrow()["parts"].to_pylist() for p in row]
    ids, tags = examples(texts)
    return Tagger(2 * len(KINDS) + 1).fit(ids, tags) if (tags > 0).any() else None


def tagged_spans(tagger: Tagger, texts: list[str]) -> list[list[Span]]:
    """What the tagger finds in each text, if it is a valid span of its kind."""
    jobs = [(i, low, high) for i, text in enumerate(texts) for low, high in places(text)]
    windows = [(j, at) for j, (_, low, high) in enumerate(jobs) for at in range(low, max(low + 1, high - MARGIN), WINDOW // 2)]
    tags = [np.zeros(high - low, np.int8) for _, low, high in jobs]
    for n in range(0, len(windows), 1024):
        part = windows[n:n + 1024]
        decoded = tagger.decode(char_ids([texts[jobs[j][0]][at:min(at + WINDOW, jobs[j][2])] for j, at in part], WINDOW))
        for (j, at), row in zip(part, decoded):
            low = jobs[j][1]
            skip = 0 if at == low else WINDOW // 4  # the window before knows these better
            own = tags[j][at - low + skip:at - low + WINDOW]
            own[:] = row[skip:skip + len(own)]
    found: list[list[Span]] = [[] for _ in texts]
    for (i, low, _), own in zip(jobs, tags):
        begins = np.flatnonzero((own > 0) & ((own % 2 == 1) | (np.append(0, own[:-1]) == 0)))
        for start in begins.tolist():
            kind = (int(own[start]) - 1) // 2
            end = start + 1
            while end < len(own) and own[end] == 2 * kind + 2:
                end += 1
            text = texts[i][low + start:low + end]
            if PATTERNS[KINDS[kind]].fullmatch(text) and valid(KINDS[kind], text):
                found[i].append((KINDS[kind], low + start, low + end))
    return found


def merge_spans(plain: list[Span], tagged: list[Span]) -> list[Span]:
    """All plain spans, and the tagged ones that overlap none of them."""
    extra = [s for s in tagged if all(s[2] <= p[1] or p[2] <= s[1] for p in plain)]
    return sorted(plain + extra, key=lambda s: (s[1], KINDS.index(s[0])))


def find_personal_data(documents: DataFrame, tagger: Tagger | None) -> DataFrame:
    """Add ``plain`` (spans that the patterns find) and ``spans`` (all) to ``documents``.

    A span has ``kind``, ``start`` and ``end`` (exclusive) in characters.
    Spans are in order of start, then of kind. A null or empty text has no
    spans, repeated rows have equal ones, an empty table gives an empty
    result, and other columns are kept; existing result columns are
    replaced.
    """
    documents = documents.drop("plain", "spans")
    empty = F.array().cast(SPANS)
    schema = documents.select(F.struct(*documents.columns).alias("row"), empty.alias("plain"), empty.alias("spans")).schema
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, 1000) for whole in batches for at in range(0, whole.num_rows, 1000)):
            texts = [t or "" for t in batch.column("row").field("text").to_pylist()]
            plain = [plain_spans(t) for t in texts]
            tagged = tagged_spans(tagger, texts) if tagger else [[]] * len(texts)
            every = [merge_spans(p, t) for p, t in zip(plain, tagged)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *(
                pa.array([[dict(zip(("kind", "start", "end"), s)) for s in row] for row in spans], kind)
                for spans in (plain, every))], ["row", "plain", "spans"])

    return (documents.select(F.struct(*documents.columns).alias("row")).mapInArrow(find, schema)
            .select("row.*", "plain", "spans"))


def masked_text(text: str, spans: list[Span]) -> str:
    """``text`` with the kind in place of every span; spans that overlap are one, of the kind of the longest."""
    merged: list[list] = []
    for kind, start, end in spans:
        if merged and start < merged[-1][2]:
            last = merged[-1]
            last[2] = max(last[2], end)
            if end - start > last[3]:
                last[0], last[3] = kind, end - start
        else:
            merged.append([kind, start, end, end - start])
    parts, at = [], 0
    for kind, start, end, _ in merged:
        parts += [text[at:start], f"[{kind}]"]
        at = end
    return "".join(parts) + text[at:]


def mask_personal_data(found: DataFrame) -> DataFrame:
    """Replace every span of ``spans`` in the text by its kind in brackets; drops the span columns.

    Spans that overlap are replaced as a whole, by the kind of the longest.
    """

    @F.pandas_udf("string")
    def masked(text, spans):
        import pandas as pd

        return pd.Series([masked_text(t, [(s["kind"], s["start"], s["end"]) for s in row]) if len(row) else t
                          for t, row in zip(text, spans)], dtype=object)

    return found.withColumn("text", masked("text", "spans")).drop("plain", "spans")

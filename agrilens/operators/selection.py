"""Dashboard selections: four optional value lists turned into one predicate.

A selection lists years, crops, states and districts. Items are trimmed,
blank items and 'all' (any case) are dropped, an empty list filters
nothing, years must be integers, crops are lower-cased, and state and
district names match exactly. The lists are ANDed; a null never matches.
The predicate is a plain ``isin`` per column, so Catalyst pushes it into the
Parquet scan and prunes row groups.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrilens.schema import DIMENSIONS


def split_values(values: str | Iterable | None) -> list[str]:
    """Comma text or a list of items -> cleaned items, blanks and 'all' dropped."""
    if values is None:
        return []
    if isinstance(values, str):
        items = values.split(",")
    else:
        items = [str(v) for v in values if v is not None]
    out = []
    for item in items:
        item = item.strip()
        if item and item.lower() != "all":
            out.append(item)
    return out


@dataclass(frozen=True)
class Selection:
    """A dashboard selection; every list is optional."""

    year: tuple = field(default_factory=tuple)
    crop: tuple = field(default_factory=tuple)
    state: tuple = field(default_factory=tuple)
    district: tuple = field(default_factory=tuple)

    @classmethod
    def of(cls, year=None, crop=None, state=None, district=None) -> "Selection":
        years = []
        for item in split_values(year):
            try:
                years.append(int(item))
            except ValueError as exc:
                raise ValueError(f"year must be an integer, got {item!r}") from exc
        return cls(
            year=tuple(years),
            crop=tuple(v.lower() for v in split_values(crop)),
            state=tuple(split_values(state)),
            district=tuple(split_values(district)),
        )

    def values(self, dimension: str) -> tuple:
        return getattr(self, dimension)

    def without(self, *dimensions: str) -> "Selection":
        """The same selection with the named dimensions ignored."""
        unknown = set(dimensions) - set(DIMENSIONS)
        if unknown:
            raise ValueError(f"unknown dimensions: {sorted(unknown)}")
        kwargs = {d: () if d in dimensions else self.values(d) for d in DIMENSIONS}
        return Selection(**kwargs)

    def predicate(self) -> Column | None:
        """The ANDed IN-lists, or None when nothing is filtered."""
        cond = None
        for dim, column in DIMENSIONS.items():
            vals = self.values(dim)
            if not vals:
                continue
            part = F.col(column).isin(list(vals))
            cond = part if cond is None else cond & part
        return cond

    def is_empty(self) -> bool:
        return not any(self.values(d) for d in DIMENSIONS)


EVERYTHING = Selection()


def as_selection(selection: Selection | dict | None) -> Selection:
    if selection is None:
        return EVERYTHING
    if isinstance(selection, Selection):
        return selection
    return Selection.of(**selection)


def filter_selection(df: DataFrame, selection: Selection | dict | None = None) -> DataFrame:
    """Rows of ``df`` matching the selection; an empty selection keeps all."""
    cond = as_selection(selection).predicate()
    return df if cond is None else df.where(cond)


def filter_excluding(df: DataFrame, selection: Selection | dict | None = None,
                     exclude: Iterable[str] = ()) -> DataFrame:
    """Cross-filter: the selection with the ``exclude`` dimensions ignored."""
    return filter_selection(df, as_selection(selection).without(*tuple(exclude)))

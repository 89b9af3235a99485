"""Slicer settings of the sales reports as one immutable value with one predicate.

``None`` means "All": the condition is skipped and rows with NULL in that column stay.
A set value compares exactly (binary string equality: case, blanks and Unicode form
matter) and never matches NULL. The date range applies only when both ends are given;
a half-picked range turns date filtering off, as the dashboard's date picker does.
Filtering acts on lines, so an order can be partly kept.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, fields, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DateLike = dt.date | str | None

# Slicer attribute -> sales-row column it compares with.
_EQUALITY_COLUMNS = {
    "category": "category_name",
    "product": "product_name",
    "country": "country",
    "city": "city",
    "title": "title",
    "employee": "employee_name",
}


def _as_date(value: DateLike) -> dt.date | None:
    if isinstance(value, dt.datetime):
        return value.date()
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


@dataclass(frozen=True)
class SalesFilter:
    """Category, country and title slicers, their second levels, and an order-date range."""

    category: str | None = None
    country: str | None = None
    title: str | None = None
    start: DateLike = None
    end: DateLike = None
    product: str | None = None
    city: str | None = None
    employee: str | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", _as_date(self.start))
        object.__setattr__(self, "end", _as_date(self.end))

    @property
    def date_range_set(self) -> bool:
        return self.start is not None and self.end is not None

    def without(self, *names: str) -> "SalesFilter":
        """The same setting with some slicers reset to "All"."""
        return replace(self, **{n: None for n in names})

    def columns(self) -> set[str]:
        """Sales-row columns the predicate reads."""
        cols = {c for attr, c in _EQUALITY_COLUMNS.items() if getattr(self, attr) is not None}
        if self.date_range_set:
            cols.add("order_date")
        return cols

    def predicate(self) -> Column | None:
        terms: list[Column] = []
        for attr, column in _EQUALITY_COLUMNS.items():
            value = getattr(self, attr)
            if value is not None:
                terms.append(F.col(column) == F.lit(value))
        if self.date_range_set:
            terms.append(F.col("order_date").between(F.lit(self.start), F.lit(self.end)))
        if not terms:
            return None
        return reduce(lambda a, b: a & b, terms)

    def product_part(self) -> "SalesFilter":
        """The conditions on product columns (category, product), which vary per line."""
        return SalesFilter(category=self.category, product=self.product)

    def order_part(self) -> "SalesFilter":
        """The conditions on columns fixed per order (customer, employee, dates)."""
        return self.without("category", "product")

    def apply(self, sales: DataFrame) -> DataFrame:
        pred = self.predicate()
        return sales if pred is None else sales.where(pred)

    def is_empty(self) -> bool:
        return all(getattr(self, f.name) is None for f in fields(self))


NO_FILTER = SalesFilter()

"""Date-shape expressions for mixed-format text dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def invoice_month(inv_date: Column, stored_month: Column) -> Column:
    """The ``YYYY-MM`` period of a text invoice date, read as stored.

    ``YYYY-MM-DD...`` gives its first seven characters; ``DD-MM-YYYY`` (three
    dash-separated parts, a four-character year) gives year and month, with
    the month as written. Anything else (shorter, slashes, other shapes, NULL)
    keeps the stored month.
    """
    parts = F.split(inv_date, "-", -1)
    iso = F.substring(inv_date, 5, 1) == "-"
    day_first = (
        (F.substring(inv_date, 3, 1) == "-")
        & (F.size(parts) == 3)
        & (F.length(F.get(parts, 2)) == 4)
    )
    long_enough = F.length(inv_date) >= 7
    return (
        F.when(long_enough & iso, F.substring(inv_date, 1, 7))
        .when(long_enough & day_first, F.concat(F.get(parts, 2), F.lit("-"), F.get(parts, 1)))
        .otherwise(stored_month)
    )

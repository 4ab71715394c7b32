"""Printing of amounts: Indian digit grouping and rupee amounts in words.

Both are plain column expressions (no Python per row), so they run inside
whole-stage code generation next to the totals they format.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English words for 0-19 (0 is never printed) and for the tens.
ONES = [
    "", "One", "Two", "Three", "Four", "Five", "Six", "Seven", "Eight", "Nine", "Ten",
    "Eleven", "Twelve", "Thirteen", "Fourteen", "Fifteen", "Sixteen", "Seventeen",
    "Eighteen", "Nineteen",
]
TENS = ["", "", "Twenty", "Thirty", "Forty", "Fifty", "Sixty", "Seventy", "Eighty", "Ninety"]

CRORE = 10_000_000
LAKH = 100_000
WORDS_LIMIT = 2000 * CRORE


def indian_grouping(whole: Column) -> Column:
    """Digits of a whole number grouped as 1,23,45,678 (last three, then pairs)."""
    digits = F.abs(whole).cast("string")
    n = F.length(digits)
    head = F.substring(digits, F.lit(1), n - 3)
    tail = F.substring(digits, -3, 3)
    grouped = F.when(
        n <= 3, digits
    ).otherwise(F.concat(F.regexp_replace(head, r"(\d)(?=(\d\d)+$)", "$1,"), F.lit(","), tail))
    return F.when(whole.isNull(), None).when(whole < 0, F.concat(F.lit("-"), grouped)).otherwise(grouped)


def _word(table: list[str], idx: Column) -> Column:
    return F.get(F.array(*[F.lit(w) for w in table]), idx.cast("int"))


def _under_hundred(x: Column) -> Column:
    unit = x % 10
    return F.when(x < 20, _word(ONES, x)).otherwise(
        F.concat(
            _word(TENS, F.floor(x / 10)),
            F.when(unit != 0, F.concat(F.lit(" "), _word(ONES, unit))).otherwise(F.lit("")),
        )
    )


def _under_two_thousand(x: Column) -> Column:
    """Words for 0 < x < 2000: hundreds are counted up to Nineteen Hundred."""
    rest = x % 100
    return F.when(x < 100, _under_hundred(x)).otherwise(
        F.concat(
            _word(ONES, F.floor(x / 100)),
            F.lit(" Hundred"),
            F.when(rest != 0, F.concat(F.lit(" "), _under_hundred(rest))).otherwise(F.lit("")),
        )
    )


def amount_in_words(whole: Column) -> Column:
    """Rupees in words with crore, lakh and thousand, ending in ' Only.'.

    NULL for negative amounts and from 2000 crore upward, which the wording
    cannot express.
    """
    crore = F.floor(whole / CRORE)
    lakh = F.floor((whole % CRORE) / LAKH)
    thousand = F.floor((whole % LAKH) / 1000)
    rest = whole % 1000

    def part(count: Column, label: str) -> Column:
        return F.when(count > 0, F.concat(_under_two_thousand(count), F.lit(label)))

    parts = F.concat_ws(
        " ",
        part(crore, " Crore"),
        part(lakh, " Lakh"),
        part(thousand, " Thousand"),
        F.when(rest > 0, _under_two_thousand(rest)),
    )
    return (
        F.when(whole.isNull() | (whole < 0) | (whole >= WORDS_LIMIT), None)
        .when(whole == 0, F.lit("Zero Only."))
        .otherwise(F.concat(parts, F.lit(" Only.")))
    )

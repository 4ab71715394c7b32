"""Bulk text repair: misdecoded UTF-8 and ordered markup rewrites.

Both are chains of built-in string functions evaluated inside whole-stage
code generation: no Python per row, no shuffle, whole texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Once- and twice-misdecoded UTF-8 sequences and their repairs, longest
# pattern first so a short pattern never hides a longer one.
ENCODING_REPAIRS = [
    ("Ã¢â€žÂ¢", "™"),
    ("Ã¢â€ â€™", "→"),
    ("Ã¢Å“â€œ", "✓"),
    ("Ã¢Å¡Â ", "⚠️"),
    ("Ã¢â€ â€", "›"),
    ("Ã¢â€šÂ¹", "₹"),
    ("Ã¢â‚¬Â¦", "…"),
    ("Ã¢â‚¬â€œ", "—"),
    ("Ã¢â‚¬â€ ", "—"),
    ("Ã‚Â·", "·"),
    ("â ⬝", "—"),
    ("Â·", "·"),
    ("â€º", "›"),
    ("â€”", "—"),
    ("â€“", "–"),
    ("â€¦", "…"),
    ("â€œ", '"'),
]
REPLACEMENT_CHARACTER = "�"


def repair_encoding(c: Column, drop_leftovers: bool = False) -> Column:
    """Apply the repairs left to right, then remove U+FFFD.

    With ``drop_leftovers`` every remaining 'Ã' and 'Â' is also removed; off
    by default, since those letters occur in correct text too.
    """
    out = c
    for bad, good in ENCODING_REPAIRS:
        out = F.replace(out, F.lit(bad), F.lit(good))
    out = F.replace(out, F.lit(REPLACEMENT_CHARACTER), F.lit(""))
    if drop_leftovers:
        out = F.regexp_replace(out, "[ÃÂ]", "")
    return out


def encoding_repair_lines(orders: DataFrame) -> DataFrame:
    """Repaired description of every order line, flagged when it changed."""
    x = orders.select("po_number", F.explode("lines").alias("l"))
    d = F.col("l.description")
    fixed = repair_encoding(d)
    return x.select(
        "po_number",
        F.col("l.sl_no").alias("sl_no"),
        fixed.alias("description"),
        F.coalesce(fixed != d, F.lit(False)).alias("changed"),
    )


META_CHARSET = '<meta charset="utf-8">'


@dataclass(frozen=True)
class Rule:
    """One markup rewrite.

    kind: 'regex' (Java regex ``pattern`` replaced by ``replacement``),
    'text' (literal ``pattern`` replaced), or 'insert_after' (insert
    ``replacement`` right after the first literal ``pattern`` unless the text
    already contains ``unless``).
    """

    kind: str
    pattern: str
    replacement: str = ""
    unless: str | None = None


# The default page clean-up: drop scripts, upgrade links, declare UTF-8.
DEFAULT_RULES = (
    Rule("regex", r"(?is)<script.*?</script>"),
    Rule("text", "http://", "https://"),
    Rule("insert_after", "<head>", META_CHARSET, unless=META_CHARSET),
)


def apply_rule(text: Column, rule: Rule) -> Column:
    if rule.kind == "regex":
        return F.regexp_replace(text, rule.pattern, rule.replacement)
    if rule.kind == "text":
        return F.replace(text, F.lit(rule.pattern), F.lit(rule.replacement))
    if rule.kind == "insert_after":
        at = F.instr(text, rule.pattern)
        end = at + len(rule.pattern)
        inserted = F.concat(
            F.substring(text, F.lit(1), end - 1), F.lit(rule.replacement), F.substring(text, end, F.length(text))
        )
        out = F.when(at > 0, inserted).otherwise(text)
        if rule.unless is not None:
            out = F.when(F.instr(text, rule.unless) > 0, text).otherwise(out)
        return out
    raise ValueError(f"unknown rule kind {rule.kind!r}")


def rewrite_markup(html: Column, rules: tuple[Rule, ...] = DEFAULT_RULES) -> Column:
    """Apply ordered rewrite rules to a text column."""
    out = html
    for rule in rules:
        out = apply_rule(out, rule)
    return out


def markup_rewrite(pages: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """Rewrite every page and flag the pages that changed."""
    fixed = rewrite_markup(F.col("html"), rules)
    return pages.select("page_id", fixed.alias("html"), F.coalesce(fixed != F.col("html"), F.lit(False)).alias("changed"))

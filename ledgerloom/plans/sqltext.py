"""Small helpers for writing the reference SQL kept beside each job."""

from __future__ import annotations

# The Unicode white-space set, in the regex syntax of the SQL engine used for
# checks (RE2: \x{..} escapes; \s there lacks the vertical tab).
_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def strip_sql(expr: str) -> str:
    """SQL removing leading and trailing white space from ``expr``."""
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"

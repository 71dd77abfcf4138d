"""The nine-rule data-quality suite, as column predicates.

Rules are data: each names a kind, a column and (for regex rules) a Java
regular expression applied with find semantics, exactly as ``rlike`` does.
``^`` and ``$`` anchor the whole value, ``$`` also accepting one final line
terminator, and ``.`` excludes line terminators. Regex rules skip NULLs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    rule_id: str
    rule_type: str  # 'not_null' or 'regex'
    column: str
    pattern: str | None = None


# The default suite over processed headlines: five not-null and four regex rules.
SUITE = [
    Rule("R1", "not_null", "title"),
    Rule("R2", "not_null", "Formatted_Date"),
    Rule("R3", "not_null", "link"),
    Rule("R4", "not_null", "media"),
    Rule("R5", "not_null", "stock"),
    Rule("R6", "regex", "link", r"https://"),
    Rule("R7", "regex", "img", r"^(https://.*)?$"),
    Rule("R8", "regex", "title", r"^.+$"),
    Rule("R9", "regex", "Formatted_Date", r"\d{4}-\d{1,2}-\d{1,2}"),
]

RULES = {r.rule_id: r for r in SUITE}

RAW_RULE_IDS = ["R1", "R3", "R4", "R5", "R6", "R7", "R8"]
"""Rules that apply to landed hits, which have no Formatted_Date yet."""


def value_text(rule: Rule) -> Column:
    """The checked value as text; dates are written yyyy-MM-dd."""
    c = F.col(rule.column)
    if rule.column == "Formatted_Date":
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def is_missing(rule: Rule) -> Column:
    return F.col(rule.column).isNull()


def fails(rule: Rule) -> Column:
    """True when a row violates the rule (never NULL)."""
    if rule.rule_type == "not_null":
        return is_missing(rule)
    return F.coalesce(~value_text(rule).rlike(rule.pattern), F.lit(False))

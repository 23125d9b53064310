"""Column expressions over message and post text.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskpulse.policy import DEFAULT_POLICY, Policy

# Python's whitespace set in Java regex: Unicode White_Space plus the
# information separators U+001C..U+001F.
WS = r"\s\x1c-\x1f"
# A word for counting: a maximal run of characters that are not whitespace.
WORD_PATTERN = r"(?U)[^" + WS + r"]+"
# Sentiment tokens: runs of Unicode letters or digits, and each "!".
SENTIMENT_TOKEN_PATTERN = r"[\p{L}\p{N}]+|!"
# Feature tokens: runs of two or more letters, digits or underscores.
FEATURE_TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_any(text, phrases) -> Column:
    """True when the lowercased text holds any phrase as a plain substring."""
    low = F.lower(_col(text))
    out = F.lit(False)
    for phrase in phrases:
        out = out | low.contains(phrase.lower())
    return out


def issue_type(text, policy: Policy = DEFAULT_POLICY) -> Column:
    """First issue type whose keywords occur in the text, else the default."""
    low = F.lower(_col(text))
    expr = None
    for name, keys in policy.issue_rules:
        hit = F.lit(False)
        for k in keys:
            hit = hit | low.contains(k.lower())
        expr = F.when(hit, F.lit(name)) if expr is None else expr.when(hit, F.lit(name))
    return expr.otherwise(F.lit(policy.default_issue))


def is_resolved(text, policy: Policy = DEFAULT_POLICY) -> Column:
    """True when the text contains a closing phrase (substring match)."""
    return F.coalesce(contains_any(text, policy.closing_phrases), F.lit(False))


def word_count(text) -> Column:
    """Whitespace-separated tokens, Python ``str.split()`` style; 0 for empty or null."""
    return F.coalesce(F.regexp_count(_col(text), F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def clean_post(text) -> Column:
    """Strip links, keep only ASCII letters and whitespace, lowercase, trim.

    Inner whitespace is kept, so removed words leave double spaces.
    """
    no_links = F.regexp_replace(_col(text), F.lit(r"(?U)http[^" + WS + r"]+"), F.lit(""))
    letters = F.regexp_replace(no_links, F.lit(r"(?U)[^a-zA-Z" + WS + r"]"), F.lit(""))
    return F.regexp_replace(F.lower(letters), F.lit(r"(?U)^[" + WS + r"]+|[" + WS + r"]+$"), F.lit(""))


def sentiment_tokens(text) -> Column:
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(SENTIMENT_TOKEN_PATTERN), F.lit(0))


def feature_tokens(text) -> Column:
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(FEATURE_TOKEN_PATTERN), F.lit(0))


def render(template: str, **values) -> Column:
    """Fill ``{name}`` placeholders of a template with columns, by concatenation."""
    import re

    parts = []
    pos = 0
    for m in re.finditer(r"\{(\w+)\}", template):
        if m.start() > pos:
            parts.append(F.lit(template[pos:m.start()]))
        parts.append(_col(values[m.group(1)]))
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts)

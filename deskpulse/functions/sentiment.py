"""Lexicon sentiment of a text, as array expressions on one row.

Rules, over the lowercased text split into runs of letters/digits and ``!``:

* a lexicon word is a *term*, unless it is a modifier directly followed by
  another lexicon word, in which case it modifies that word;
* a term is negated when ``no``/``not``/``never`` is the token right before
  it, or right before its modifier;
* value = polarity x modifier intensity (divided by it when negated)
  x 1.25 per ``!`` between the term and the next term; clamped to [-1, 1];
  x -0.5 when negated;
* score = mean of the term values (0.0 without terms), rounded to 9 places.

Everything here is a projection over the token array of one message, so
scoring needs no shuffle: the lexicon travels with the plan as a map literal
when it is small (see ``deskpulse.operators.sentiment``).

The score is one expression that binds its tokens and terms with ``let``.  A
filter on a column made from the score may move below it and then holds a copy
of the whole expression; without ``let`` that copy would split the text anew for
every token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskpulse.functions.text import sentiment_tokens
from deskpulse.policy import DEFAULT_POLICY, Policy

LEXICON_VALUE_TYPE = "struct<polarity:double,intensity:double,is_modifier:boolean>"


def lexicon_map_literal(rows) -> Column:
    """A map column word -> (polarity, intensity, is_modifier) from collected rows."""
    if not rows:
        return F.create_map().cast(f"map<string,{LEXICON_VALUE_TYPE}>")
    words = F.array(*[F.lit(r[0]) for r in rows])
    values = F.array(*[
        F.struct(F.lit(float(r[1])).alias("polarity"), F.lit(float(r[2])).alias("intensity"),
                 F.lit(bool(r[3])).alias("is_modifier"))
        for r in rows
    ])
    return F.map_from_arrays(words, values)


def let(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once a row, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def score_text(text, lexicon_map: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """The sentiment score of a text."""
    return let(sentiment_tokens(text), lambda tokens: let(
        lookup_tokens(tokens, lexicon_map), lambda info: score_tokens(tokens, info, policy)))


def lookup_tokens(tokens: Column, lexicon_map: Column) -> Column:
    """Per token, its lexicon entry or null."""
    return F.transform(tokens, lambda t: F.try_element_at(lexicon_map, t))


def score_tokens(tokens: Column, info: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Mean term value of a token array with its aligned lexicon entries."""
    n = F.size(tokens)
    idx = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))

    def lex(i):
        return F.get(info, i)

    def is_lex(i):
        return (i >= 0) & lex(i).isNotNull()

    def is_mod(i):
        return is_lex(i) & F.coalesce(lex(i).getField("is_modifier"), F.lit(False))

    def is_term(i):
        return is_lex(i) & ~(is_mod(i) & is_lex(i + 1))

    def negates(j):
        return (j >= 0) & F.coalesce(F.get(tokens, j).isin(*policy.negations), F.lit(False))

    def value(t, k, terms, bangs):
        has_mod = is_mod(t - 1)
        negated = F.when(has_mod, negates(t - 2)).otherwise(negates(t - 1))
        nxt = F.coalesce(F.get(terms, k + 1), n)
        count = F.size(F.filter(bangs, lambda b: (b > t) & (b < nxt)))
        pol = lex(t).getField("polarity")
        intensity = lex(t - 1).getField("intensity")
        scaled = (F.when(has_mod & negated, pol / intensity)
                  .when(has_mod, pol * intensity)
                  .otherwise(pol))
        boosted = scaled * F.pow(F.lit(policy.exclamation_boost), count)
        clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), boosted))
        return F.when(negated, clamped * F.lit(policy.negation_factor)).otherwise(clamped)

    def mean(terms, bangs):
        values = F.transform(terms, lambda t, k: value(t, k, terms, bangs))
        total = F.aggregate(values, F.lit(0.0).cast("double"), lambda acc, x: acc + x)
        return F.when(F.size(terms) == 0, F.lit(0.0)).otherwise(
            F.round(total / F.size(terms), policy.score_decimals)).cast("double")

    return let(F.filter(idx, is_term), lambda terms: let(
        F.filter(idx, lambda i: F.get(tokens, i) == F.lit("!")), lambda bangs: mean(terms, bangs)))

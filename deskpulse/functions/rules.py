"""Decision rules for the next contact, as column expressions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskpulse.functions.hashing import uniform_int
from deskpulse.functions.text import render
from deskpulse.functions.timefmt import plus_minutes_text
from deskpulse.policy import AGENT_PREFIX, CUSTOMER_PREFIX, DEFAULT_POLICY, Policy


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sentiment_label(score, policy: Policy = DEFAULT_POLICY) -> Column:
    """positive above the upper bound, negative below the lower one; bounds are neutral."""
    s = _col(score)
    return (F.when(s > policy.positive_above, F.lit("positive"))
            .when(s < policy.negative_below, F.lit("negative"))
            .otherwise(F.lit("neutral")))


def choose_channel(score, issue, policy: Policy = DEFAULT_POLICY) -> Column:
    """Phone for very negative scores or critical issues, email for positive, else DM."""
    s, i = _col(score), _col(issue)
    return (F.when((s < policy.phone_below) | i.isin(*policy.critical_issues), F.lit(policy.phone_channel))
            .when(s > policy.email_above, F.lit(policy.email_channel))
            .otherwise(F.lit(policy.dm_channel)))


def documented_channel(label, issue, policy: Policy = DEFAULT_POLICY) -> Column:
    """The channel rule as the desk's prose states it, on labels instead of raw scores."""
    lab, i = _col(label), _col(issue)
    return (F.when((lab == "negative") | i.isin(*policy.critical_issues), F.lit(policy.phone_channel))
            .when(lab == "positive", F.lit(policy.email_channel))
            .otherwise(F.lit(policy.dm_channel)))


def issue_status(channel, label, policy: Policy = DEFAULT_POLICY) -> Column:
    ch, lab = _col(channel), _col(label)
    return (F.when((ch == policy.email_channel) & (lab == "positive"), F.lit("resolved"))
            .when((ch == policy.phone_channel) & (lab == "negative"), F.lit("escalated"))
            .otherwise(F.lit("pending customer reply")))


def high_priority(issue, label, policy: Policy = DEFAULT_POLICY) -> Column:
    return _col(issue).isin(*policy.critical_issues) & (_col(label) == "negative")


def contact_message(channel, issue, policy: Policy = DEFAULT_POLICY) -> Column:
    """Template chosen by channel, with the default template for any other channel."""
    ch = _col(channel)
    expr = None
    for name, template in policy.templates.items():
        filled = render(template, issue=issue)
        expr = F.when(ch == name, filled) if expr is None else expr.when(ch == name, filled)
    default = render(policy.default_template, issue=issue)
    return default if expr is None else expr.otherwise(default)


def reasoning(template: str, label, issue, channel) -> Column:
    return render(template, label=label, issue=issue, channel=channel)


def chat_log(text_customer, text_support) -> Column:
    """Two-turn transcript; a missing side is left out, both missing gives ''."""
    return F.concat_ws("\n",
                       F.concat(F.lit(CUSTOMER_PREFIX), _col(text_customer)),
                       F.concat(F.lit(AGENT_PREFIX), _col(text_support)))


def send_time(customer_id, as_of: datetime, policy: Policy = DEFAULT_POLICY) -> Column:
    """``as_of`` plus a per-customer delay of whole minutes, reproducible for the seed."""
    delay = uniform_int(policy.seed, "send_time", policy.min_delay_minutes,
                        policy.max_delay_minutes, customer_id)
    return plus_minutes_text(as_of, delay)

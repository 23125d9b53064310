"""Business rules of the support desk, as one immutable parameter object.

Every keyword list, threshold and template the jobs use lives here, so a
team can change a rule in one place and every job (batch or streaming)
follows.  The defaults are the desk's documented behaviour.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Issue types in test order, each with the substrings that select it.
ISSUE_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("refund", ("refund", "money back", "charged")),
    ("login issue", ("login", "password", "authentication")),
    ("delivery issue", ("delivery", "package", "tracking")),
    ("cancellation", ("cancel", "unsubscribe")),
    ("technical issue", ("app", "bug", "crash", "error")),
)

# Phrases that mark a customer message as resolved.
CLOSING_PHRASES: tuple[str, ...] = ("thank you", "thanks", "resolved", "fixed", "got it", "sorted")

# Words that negate the sentiment term right after them (or after its modifier).
NEGATIONS: tuple[str, ...] = ("no", "not", "never")

PHONE = "scheduling_phone_call"
EMAIL = "email_reply"
DM = "twitter_dm_reply"

# Contact templates; the apostrophes in "Let’s" and "We’re" are U+2019.
PHONE_TEMPLATE = "We understand your concern about {issue}. Let’s resolve this quickly over a call."
EMAIL_TEMPLATE = "Thank you for reaching out regarding {issue}. We've sent you an email."
DM_TEMPLATE = "We’re on it! Please DM us more details about your {issue}."
RULE_REASONING = "Based on {label} sentiment and support topic '{issue}', {channel} is best."
MODEL_REASONING = "ML model used sentiment '{label}' and issue '{issue}' to choose {channel}."
CUSTOMER_PREFIX = "Customer: "
AGENT_PREFIX = "Support_agent: "


@dataclass(frozen=True)
class Policy:
    """Rules for tagging messages and deciding the next contact."""

    issue_rules: tuple[tuple[str, tuple[str, ...]], ...] = ISSUE_RULES
    default_issue: str = "other"
    closing_phrases: tuple[str, ...] = CLOSING_PHRASES
    negations: tuple[str, ...] = NEGATIONS
    exclamation_boost: float = 1.25
    negation_factor: float = -0.5
    score_decimals: int = 9
    positive_above: float = 0.3
    negative_below: float = -0.3
    phone_below: float = -0.4
    email_above: float = 0.3
    critical_issues: tuple[str, ...] = ("refund", "delivery issue")
    phone_channel: str = PHONE
    email_channel: str = EMAIL
    dm_channel: str = DM
    templates: dict = field(default_factory=lambda: {PHONE: PHONE_TEMPLATE, EMAIL: EMAIL_TEMPLATE})
    default_template: str = DM_TEMPLATE
    min_delay_minutes: int = 5
    max_delay_minutes: int = 30
    seed: int = 42
    max_customers: int | None = 1000

    @property
    def issues(self) -> tuple[str, ...]:
        return tuple(name for name, _ in self.issue_rules) + (self.default_issue,)


DEFAULT_POLICY = Policy()

"""Classifying the ordering platform from a cart's user agent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Platform rules, first match wins: (case-insensitive LIKE pattern, platform).
# An agent starting with 'okhttp' is the Android app; exactly 'iphone' is the
# iOS app.  A browser agent that merely mentions iPhone matches neither.
DEFAULT_PLATFORM_RULES: tuple[tuple[str, str], ...] = (
    ("okhttp%", "android"),
    ("iphone", "iphone"),
)
DEFAULT_PLATFORM = "web"


def classify_platform(
    user_agent: Column,
    rules: Sequence[tuple[str, str]] = DEFAULT_PLATFORM_RULES,
    default: str = DEFAULT_PLATFORM,
) -> Column:
    """The first platform whose pattern matches ``user_agent`` ignoring case.

    The agent is not trimmed.  A NULL agent, or one matching no rule, gives
    ``default``, so the result is never NULL.
    """
    result = None
    for pattern, platform in rules:
        test = F.coalesce(user_agent.ilike(pattern), F.lit(False))
        result = F.when(test, F.lit(platform)) if result is None else result.when(test, F.lit(platform))
    return F.lit(default) if result is None else result.otherwise(F.lit(default))

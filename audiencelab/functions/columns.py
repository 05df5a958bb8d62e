"""Column expressions shared by the commerce, content and CRM jobs.

Every function here returns a ``Column`` built from Spark built-ins, so it
stays inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values the clickstream export writes when it has no real value.
PLACEHOLDERS = ("", "(not set)", "<Other>", "(data deleted)")
# The subset of placeholders that stand for a value hidden by the export.
OBFUSCATED = ("<Other>", "(data deleted)")

# Sources that always count as social traffic, in lower case.
SOCIAL_SOURCES = ("facebook", "instagram", "twitter", "t.co", "linkedin", "youtube")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_param(params: Column | str, key: str, slot: str = "string_value") -> Column:
    """Typed value of the first element of ``params`` whose key equals ``key``.

    An absent key, or a NULL value slot, gives NULL.  Keys are case-sensitive.
    """
    matches = F.filter(_col(params), lambda p: p["key"] == F.lit(key))
    return F.get(matches, 0)["value"][slot]


def is_known(c: Column | str) -> Column:
    """True when the value is neither NULL nor a placeholder; never NULL."""
    c = _col(c)
    return F.coalesce(c.isNotNull() & ~c.isin(*PLACEHOLDERS), F.lit(False))


def is_placeholder(c: Column | str) -> Column:
    """NULL or one of the placeholder strings; never NULL."""
    return ~is_known(c)


def is_obfuscated(c: Column | str) -> Column:
    c = _col(c)
    return F.coalesce(c.isin(*OBFUSCATED), F.lit(False))


def clean_label(c: Column | str) -> Column:
    """Hidden values become ``(obfuscated)``; missing ones ``(not set)``."""
    c = _col(c)
    return (
        F.when(c.isin(*OBFUSCATED), F.lit("(obfuscated)"))
        .when(c.isNull() | c.isin("", "(not set)"), F.lit("(not set)"))
        .otherwise(c)
    )


def week_start(d: Column | str) -> Column:
    """Monday on or before the date, as a date."""
    return F.trunc(_col(d), "week")


def parse_shard_date(c: Column | str) -> Column:
    """Shard text ``yyyyMMdd`` as a date; NULL when it is not a valid date."""
    return F.try_to_date(_col(c), "yyyyMMdd")


def channel_group(source: Column | str, medium: Column | str) -> Column:
    """One of ten marketing channels; the first matching rule wins."""
    s = F.lower(_col(source))
    m = F.lower(_col(medium))
    hidden = [v.lower() for v in OBFUSCATED]
    return (
        F.when(s.isin(*hidden) | m.isin(*hidden), "Obfuscated")
        .when((s == "(direct)") & (m.isin("(none)", "(not set)") | m.isNull()), "Direct")
        .when(m == "organic", "Organic Search")
        .when(m.isin("cpc", "ppc", "paidsearch"), "Paid Search")
        .when(m.contains("social") | s.isin(*SOCIAL_SOURCES), "Social")
        .when(m == "email", "Email")
        .when(m == "affiliate", "Affiliates")
        .when(m.isin("display", "cpm", "banner"), "Display")
        .when(m == "referral", "Referral")
        .otherwise("Unassigned")
    )


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Double ratio that is NULL when the denominator is zero or NULL."""
    n = _col(numerator).cast("double")
    d = _col(denominator).cast("double")
    return F.when(d != 0, n / d)


def round_half_up(c: Column | str, digits: int = 2) -> Column:
    """Round a double to ``digits`` decimals, half away from zero."""
    return F.round(_col(c).cast("decimal(38,10)"), digits).cast("double")

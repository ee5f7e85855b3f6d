"""Column expressions shared by the batch, streaming and serving paths.

All are plain Catalyst expressions (no Python UDFs), so they run inside whole-stage code generation.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid-from time given to static dimensions (addresses, stores) so that an as-of lookup always finds them.
STATIC_VALID_FROM = datetime(2020, 1, 1, tzinfo=timezone.utc)

# A customer is labelled fraud when the dunning period exceeds this many days.
FRAUD_DUNNING_DAYS = 15

# Key used for checkouts whose card is unknown.
UNKNOWN_KEY = "__UNKNOWN__"

MICROS_PER_DAY = 86_400 * 1_000_000


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_to_empty(c: str | Column) -> Column:
    """Text with null replaced by ''."""
    return F.coalesce(col_(c).cast("string"), F.lit(""))


def fraud_label(dunning_days: str | Column = "dunning_days") -> Column:
    """1 when dunning_days > 15, else 0; a null period counts as not fraud."""
    return F.when(col_(dunning_days) > FRAUD_DUNNING_DAYS, 1).otherwise(0)


def rescale_match_score(c: str | Column) -> Column:
    """Match scores were sometimes stored 1000 times too large: values above 1 are divided by 1000."""
    c = col_(c)
    return F.when(c > 1, c / 1000.0).otherwise(c)


MATCH_SCORE_COLUMNS = (
    "card_owner_names_card_owner_names_match_score",
    "doc_name_email_match_score",
    "email_emails_match_score",
    "account_card_names_match_score",
)


def is_night(ts: str | Column) -> Column:
    """UTC hour >= 22 or < 6."""
    h = F.hour(col_(ts))
    return (h >= 22) | (h < 6)


def weekday_mon0(ts: str | Column) -> Column:
    """Day of week with Monday = 0 .. Sunday = 6."""
    return F.weekday(col_(ts))


def email_domain(email: str | Column, empty_without_at: bool = False) -> Column:
    """Lower-cased text after the last '@'.

    Batch form keeps the whole (lower-cased) email when there is no '@'; the request form
    (``empty_without_at=True``) gives '' instead, and '' for a null email.
    """
    e = col_(email)
    after_last = F.lower(F.substring_index(e, "@", -1))
    if empty_without_at:
        return F.when(e.contains("@"), after_last).otherwise(F.lit(""))
    return after_last


def normalised_category(category: str | Column) -> Column:
    return F.lower(F.trim(F.coalesce(col_(category), F.lit(""))))


def is_storage_variant(category: str | Column) -> Column:
    c = normalised_category(category)
    return c.contains("gb") | c.contains("tb") | c.contains("cpu")


def is_smartphone_or_watch(category: str | Column) -> Column:
    c = normalised_category(category)
    return c.contains("smartphone") | c.contains("smartwatch")


def category_risk_tier(category: str | Column) -> Column:
    return (
        F.when(is_storage_variant(category), F.lit("high"))
        .when(is_smartphone_or_watch(category), F.lit("medium"))
        .otherwise(F.lit("low"))
    )


def card_flags(funding: str | Column, cvc: str | Column) -> dict[str, Column]:
    """Card risk flags (booleans): debit, prepaid, CVC fail / unavailable, and high risk.

    High risk is debit or CVC fail or CVC unavailable; prepaid is deliberately not part of it.
    """
    f = F.lower(F.trim(col_(funding)))
    v = F.lower(F.trim(col_(cvc)))
    debit = F.coalesce(f == "debit", F.lit(False))
    prepaid = F.coalesce(f == "prepaid", F.lit(False))
    cvc_fail = F.coalesce(v == "fail", F.lit(False))
    cvc_unavailable = F.coalesce(v == "unavailable", F.lit(False))
    return {
        "is_debit_card": debit,
        "is_prepaid_card": prepaid,
        "card_cvc_fail": cvc_fail,
        "card_cvc_unavailable": cvc_unavailable,
        "is_high_risk_card": debit | cvc_fail | cvc_unavailable,
    }


def has_high_end_device(high_end_count: str | Column = "high_end_count") -> Column:
    """high_end_count > 0, null and unparseable read as 0."""
    return F.coalesce(col_(high_end_count).try_cast("double"), F.lit(0.0)) > 0


def as_int(flag: Column) -> Column:
    return F.coalesce(flag, F.lit(False)).cast("int")


def micros(ts: str | Column) -> Column:
    """Timestamp as microseconds since the epoch (a numeric order key for RANGE frames)."""
    return F.unix_micros(col_(ts))


def safe_ratio(num: Column, den: Column, zero: Column | None = None) -> Column:
    """num / den, or ``zero`` (default 0.0) when den is 0 or null."""
    return F.when(den > 0, num / den).otherwise(zero if zero is not None else F.lit(0.0))


def parse_utc(text: str | Column) -> Column:
    """Timestamp text, with or without an offset such as '+00:00', as a UTC instant (null when unparseable)."""
    t = F.trim(col_(text))
    return F.coalesce(F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ssXXX")),
                      F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")),
                      F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))


def coerce_numeric(c: str | Column, default: float = 0.0) -> Column:
    """Text or number as double; unparseable or null becomes ``default``."""
    return F.coalesce(col_(c).try_cast("double"), F.lit(default))

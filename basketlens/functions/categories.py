"""Category expressions: funnel steps, delivery buckets, threshold labels and clamps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Funnel steps in funnel order, as stored in event_type.
FUNNEL_STEPS = ("view", "add_to_cart", "checkout", "purchase")

# Delivery-time buckets: inclusive upper bounds in days and their labels; the
# last label takes everything above the last bound and unknown durations.
DELIVERY_BOUNDS = (3, 6, 10)
DELIVERY_LABELS = ("0-3 days", "4-6 days", "7-10 days", "11+ days")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def step_rank(step: str | Column, steps: Sequence[str] = FUNNEL_STEPS) -> Column:
    """1-based position of a step in the funnel; other values and NULL rank last."""
    c = _col(step)
    expr = None
    for i, name in enumerate(steps, start=1):
        expr = (F.when(c == name, F.lit(i)) if expr is None
                else expr.when(c == name, F.lit(i)))
    return expr.otherwise(F.lit(len(steps) + 1))


def delivery_bucket(days: str | Column, bounds: Sequence[int] = DELIVERY_BOUNDS,
                    labels: Sequence[str] = DELIVERY_LABELS) -> Column:
    """Bucket label for a delivery time in days; negatives go first, NULL goes last."""
    c = _col(days)
    expr = F.when(c <= bounds[0], F.lit(labels[0]))
    for bound, label in zip(bounds[1:], labels[1:]):
        expr = expr.when(c <= bound, F.lit(label))
    return expr.otherwise(F.lit(labels[len(bounds)]))


def delivery_bucket_rank(bucket: str | Column, labels: Sequence[str] = DELIVERY_LABELS) -> Column:
    """Position of a bucket label, fastest first."""
    return step_rank(bucket, labels)


def label_by_cuts(score: str | Column, cuts: Sequence[float], labels: Sequence[str],
                  default: str) -> Column:
    """First label whose exclusive upper cut exceeds the score, else the default.

    A score equal to a cut takes the next label; a NULL score takes the default.
    """
    c = _col(score)
    expr = None
    for cut, label in zip(cuts, labels):
        expr = (F.when(c < F.lit(cut), F.lit(label)) if expr is None
                else expr.when(c < F.lit(cut), F.lit(label)))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def clamp(x: str | Column, low, high) -> Column:
    """Clamp to [low, high]; NULL stays NULL."""
    c = _col(x)
    lo, hi = F.lit(low), F.lit(high)
    return F.when(c < lo, lo).when(c > hi, hi).otherwise(c)

# Traffic channels a session or customer may carry; other spellings are cleaned
# to these by trimming and lower-casing, and anything else is 'other'.
CHANNELS = ("organic", "paid_search", "paid_social", "referral", "email")


def canonical_channel(channel: str | Column, channels: Sequence[str] = CHANNELS) -> Column:
    """Trimmed, lower-cased channel when it is a known channel; 'unknown' for NULL, else 'other'."""
    cleaned = F.lower(F.trim(_col(channel)))
    return (F.when(_col(channel).isNull(), F.lit("unknown"))
            .when(cleaned.isin(*channels), cleaned)
            .otherwise(F.lit("other")))


def trimmed_channel(channel: str = "channel") -> Column:
    """canonical_channel() after white space of any kind is taken from both ends."""
    return canonical_channel(F.regexp_replace(channel, r"(?U)^\s+|\s+$", ""))


def clean_state(state: str = "state") -> Column:
    """Two-letter state code in capitals, without white space around it; 'unknown' for NULL, else 'other'."""
    trimmed = F.regexp_replace(state, r"(?U)^\s+|\s+$", "")
    return F.when(F.col(state).isNull(), "unknown").when(trimmed.rlike("^[A-Za-z]{2}$"), F.upper(trimmed)).otherwise("other")

"""The four addiction levels and the business rules that determine them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from drawsight.functions.numbers import bucketize

LEVELS = (0, 1, 2, 3)
# Normal, mild, moderate and severe, as stored in the scoring history.
LEVEL_NAMES = ("正常", "轻度沉迷", "中度沉迷", "重度沉迷")
SEVERE = LEVELS[-1]
# Minimum number of consecutive severe scorings that puts an account in alert.
ALERT_STREAK_THRESHOLD = 3

# Thresholds that a behaviour metric must exceed to count as mild, moderate and severe.
METRIC_THRESHOLDS = {
    "avgdailyvisit": (2.1, 2.2, 2.3),
    "avgdailyvisittime": (400, 450, 500),
    "ratioofvisitwith3page": (0.13, 0.17, 0.21),
    "avgdailyvisitsatworktime": (0.09, 0.12, 0.15),
    "avgdailyvisitsatofftime": (0.27, 0.31, 0.37),
    "avgdailymoney": (2300, 2900, 3400),
    "maxdailymoney": (12000, 16000, 20000),
    "avgweekvisitsatofftime": (1.4, 1.7, 2),
    "avgbetmultiple": (32, 37, 40),
    "maxbetmultiple": (98, 99, 99),
    "avgweekbuycount": (7.8, 13, 14.5),
}


def metric_bands() -> Column:
    """Bucket each metric into a level, returning an array in ``METRIC_THRESHOLDS`` order."""
    return F.array(
        *[
            bucketize(F.col(metric), thresholds)
            for metric, thresholds in METRIC_THRESHOLDS.items()
        ]
    )


def has_valid_label() -> Column:
    """Return whether a row's ``label`` is one of the levels."""
    return F.col("label").isin(*LEVELS)


def level_name(level: Column) -> Column:
    """Map a level to its name. Unknown levels default to severe as a precaution."""
    return F.coalesce(
        F.get(F.lit(list(LEVEL_NAMES)), level), F.lit(LEVEL_NAMES[SEVERE])
    )


def is_severe() -> Column:
    """Return whether a scoring's ``prediction`` is the severe level."""
    return F.col("prediction") == LEVEL_NAMES[SEVERE]


def is_alert_streak(streak_col: str = "status") -> Column:
    """Return whether the count of consecutive severe scorings reaches the alert threshold."""
    return F.col(streak_col) >= ALERT_STREAK_THRESHOLD

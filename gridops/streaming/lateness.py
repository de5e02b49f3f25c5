"""Classify messages as on time, late or ahead."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridops.functions.timestamps import shift_time
from gridops.timeframe import MINUTE

# A message is on time if its event time and enqueued time differ by no more than this.
CLOCK_SKEW_TOLERANCE = 10 * MINUTE


def classify_arrival(tolerance: timedelta = CLOCK_SKEW_TOLERANCE) -> Column:
    """Classify a message's enqueued time as `on_time`, `late` or `ahead` relative to its event time.

    Unlike a watermark, this depends only on the row itself, so batch boundaries do not affect the result
    and one meter's clock skew cannot make other meters' messages late.
    """
    return (
        F.when(F.col("enqueued_time") > shift_time("event_time", tolerance), "late")
        .when(F.col("event_time") > shift_time("enqueued_time", tolerance), "ahead")
        .otherwise("on_time")
    )

"""Built-in column expressions used by several detectors.

They compose ``pyspark.sql.functions`` only, so they stay inside whole-stage
code generation and need no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadlens.schema import MPS_TO_MPH

_MICROS_PER_HOUR = 3_600_000_000


def average_speed(
    metres: Column, start_time: Column, end_time: Column, *, infinite_when_instant: bool = True
) -> Column:
    """Average speed in mph of a pass, as an unrounded double.

    The distance is divided by the duration first and the quotient then
    scaled to mph; the other order changes the last bits of the result. A
    pass of zero duration is infinitely fast when it covered distance, and
    has no speed (NULL) when it did not. With ``infinite_when_instant=False``
    any zero-duration pass has no speed.
    """
    duration = end_time.cast("double") - start_time.cast("double")
    speed = F.when(duration > 0, metres.cast("double") / duration * F.lit(MPS_TO_MPH))
    if infinite_when_instant:
        speed = speed.when(metres > 0, F.lit(float("inf")))
    return speed


def minute_of(time: Column) -> Column:
    """The minute of a report time given in seconds."""
    return F.floor(time / F.lit(60)).cast("long")


def hour_of_arrival(received_at: Column) -> Column:
    """Start of the UTC hour of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(received_at)
    hour_start = micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR))
    return F.timestamp_micros(hour_start)

"""Column expressions shared by the detectors; all run inside the JVM."""

from roadlens.functions.expressions import average_speed, hour_of_arrival, minute_of

__all__ = ["average_speed", "hour_of_arrival", "minute_of"]

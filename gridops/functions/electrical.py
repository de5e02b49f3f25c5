"""Electrical formulas and thresholds for meter readings."""

import math
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Total harmonic distortion (THD) thresholds, in percent, for flagging a reading or starting an alert.
THD_VOLTAGE_LIMIT = 2.5
THD_CURRENT_LIMIT = 5.0
THD_ALERT_THRESHOLD = 7.5
# How long distortion must stay above the alert threshold before the alert fires.
THD_ALERT_DURATION = timedelta(minutes=10)


def distortion_flags() -> dict[str, Column]:
    """Return non-null flags for whether a reading's voltage and current THD exceed their limits."""
    return {
        "thd_voltage_high": (
            F.col("thd_voltage_percent") > THD_VOLTAGE_LIMIT
        ).eqNullSafe(True),
        "thd_current_high": (
            F.col("thd_current_percent") > THD_CURRENT_LIMIT
        ).eqNullSafe(True),
    }


def apparent_power_kva(active_kw: Column, power_factor: Column) -> Column:
    return F.when(
        (power_factor > 0) & (power_factor <= 1),
        F.try_divide(F.abs(active_kw), power_factor),
    )


def reactive_power_kvar(active_kw: Column, apparent_kva: Column) -> Column:
    return F.sqrt(apparent_kva * apparent_kva - active_kw * active_kw)


def line_current_amps(apparent_kva: Column, volts: Column, phases: Column) -> Column:
    single_phase_amps = F.when(volts > 0, F.try_divide(apparent_kva * 1000, volts))
    return F.when(phases == 1, single_phase_amps).otherwise(
        single_phase_amps / math.sqrt(3)
    )


def net_energy_kwh(delivered_kwh: Column, received_kwh: Column) -> Column:
    return delivered_kwh - received_kwh

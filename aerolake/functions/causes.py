"""Delay-cause attribution rules.

Two fixed-share rules exist.  ``attributed_causes`` (feed and live rows)
truncates each share, so the five parts always add up to the delay.
``backfilled_causes`` (repairing history rows whose carrier share is zero)
rounds each share half away from zero, so the parts may add to one more or
less than the delay.  Both use exact integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed shares of a late arrival's delay, in percent: carrier, weather and
# NAS; security gets none and late aircraft takes the remainder.
CARRIER_SHARE = 30
WEATHER_SHARE = 10
NAS_SHARE = 25

# An arrival is late when its delay exceeds this many minutes.
LATE_AFTER_MINUTES = 15


def _trunc_share(delay: Column, share: int) -> Column:
    return F.floor(delay.cast("long") * share / 100).cast("int")


def _round_share(delay: Column, share: int) -> Column:
    # Half away from zero for a positive delay: floor(x + 1/2).
    return F.floor((delay.cast("long") * share + 50) / 100).cast("int")


def attributed_causes(arr_delay: Column, late_after: int = LATE_AFTER_MINUTES) -> dict[str, Column]:
    """The five cause columns for a row without causes.

    A delay above ``late_after`` is split by truncated fixed shares, late
    aircraft taking the rest; otherwise (including null) all five are 0.
    """
    late = arr_delay > late_after
    carrier = _trunc_share(arr_delay, CARRIER_SHARE)
    weather = _trunc_share(arr_delay, WEATHER_SHARE)
    nas = _trunc_share(arr_delay, NAS_SHARE)
    rest = arr_delay - carrier - weather - nas
    zero = F.lit(0)
    return {
        "carrier_delay": F.when(late, carrier).otherwise(zero),
        "weather_delay": F.when(late, weather).otherwise(zero),
        "nas_delay": F.when(late, nas).otherwise(zero),
        "security_delay": zero,
        "late_aircraft_delay": F.when(late, rest).otherwise(zero),
    }


def backfilled_causes(
    arr_delay: Column,
    carrier_delay: Column,
    security_delay: Column,
    weather_delay: Column,
    nas_delay: Column,
    late_aircraft_delay: Column,
    late_after: int = LATE_AFTER_MINUTES,
) -> dict[str, Column]:
    """Cause columns after back-filling late rows whose carrier share is 0.

    Every output tests the *old* carrier share, so the rule is idempotent.
    Security minutes are never changed.
    """
    fill = (arr_delay > late_after) & (carrier_delay == 0)
    carrier = _round_share(arr_delay, CARRIER_SHARE)
    weather = _round_share(arr_delay, WEATHER_SHARE)
    nas = _round_share(arr_delay, NAS_SHARE)
    rest = arr_delay - _round_share(arr_delay, CARRIER_SHARE + WEATHER_SHARE + NAS_SHARE)
    return {
        "carrier_delay": F.when(fill, carrier).otherwise(carrier_delay),
        "weather_delay": F.when(fill, weather).otherwise(weather_delay),
        "nas_delay": F.when(fill, nas).otherwise(nas_delay),
        "security_delay": security_delay,
        "late_aircraft_delay": F.when(fill, rest).otherwise(late_aircraft_delay),
    }

"""Clock-time and timestamp expressions.

Flight times are HHMM text.  Upstream tools drop their leading zeros
(``830`` for ``0830``), so times are padded before use.  All timestamps are
wall clock (``timestamp_ntz``): no session time zone is ever applied.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pad_hhmm(col: Column) -> Column:
    """Left-pad an HHMM text with ``0`` to four characters; null and longer text stay as they are."""
    return F.when(F.char_length(col) < 4, F.lpad(col, 4, "0")).otherwise(col)


def hhmm_on_date(date: Column, hhmm: Column) -> Column:
    """Timestamp at ``date`` and the padded HHMM clock ``hhmm``.

    Null when either is null or the clock is not four digits naming a valid
    time: ``2400`` and ``1275`` give null.  The date is never rolled over.
    """
    t = pad_hhmm(hhmm)
    valid = t.rlike("^[0-9]{4}$")
    return F.when(
        valid,
        F.try_make_timestamp_ntz(
            F.year(date),
            F.month(date),
            F.dayofmonth(date),
            F.substring(t, 1, 2).cast("int"),
            F.substring(t, 3, 2).cast("int"),
            F.lit(0),
        ),
    )


def iso_clock(text: Column) -> Column:
    """HHMM of an ISO date-time text (`2025-03-07T08:30:00+05:30` -> `0830`).

    The five characters after the first `T`, colons removed; `0000` when the
    text is null or has no `T`.
    """
    after_t = text.substr(F.instr(text, "T") + 1, F.lit(5))
    clock = F.replace(after_t, F.lit(":"), F.lit(""))
    return F.when(text.contains("T"), clock).otherwise(F.lit("0000"))


def iso_wall_clock(text: Column) -> Column:
    """Wall-clock timestamp of an ISO date-time text; its offset is dropped.

    Null when the text is null, has no `T` or does not parse.
    """
    return F.when(text.contains("T"), text.try_cast("timestamp_ntz"))

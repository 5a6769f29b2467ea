"""Scrape-time parsing and the calendar and clock attributes derived from it.

All arithmetic stays in ``timestamp_ntz`` and uses ``convert_timezone`` for the
shift to local time, so results do not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed as-of instant (UTC) that replaces missing, unreadable or future times.
AS_OF = dt.datetime(2026, 6, 30, 0, 0, 0)
LOCAL_ZONE = "Africa/Cairo"

# yyyy-MM-dd, a space or T, HH:mm:ss, optional fraction, optional Z or +HH:mm.
SCRAPE_TIME = (r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(\.\d+)?"
               r"(Z|[+-]\d{2}:\d{2})?$")


def as_of_literal(as_of: dt.datetime = AS_OF) -> Column:
    return F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def parsed_utc(raw: Column) -> Column:
    """The scrape instant as a UTC ``timestamp_ntz``; NULL when unreadable.

    Text without an offset is taken as UTC, whatever its time-zone label says.
    """
    t = F.trim(raw)
    # Text that fits the pattern has its date and time at fixed places; few texts have more.
    wall = F.substring(t, 1, 19).try_cast("timestamp_ntz")
    rest = F.substring(t, 20, 2**31 - 1)
    frac = F.rpad(F.regexp_extract(rest, r"^\.(\d+)", 1), 6, "0").try_cast("int")
    off = F.regexp_extract(rest, r"([+-]\d{2}:\d{2})$", 1)
    sign = F.when(F.substring(off, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    off_minutes = F.when(off == "", F.lit(0)).otherwise(
        sign * (F.substring(off, 2, 2).try_cast("int") * 60 + F.substring(off, 5, 2).try_cast("int")))
    exact = F.timestamp_add("MINUTE", -off_minutes, F.timestamp_add("MICROSECOND", frac, wall))
    return F.when(t.rlike(SCRAPE_TIME), F.when(rest == "", wall).otherwise(exact))


EPOCH = "1970-01-01 00:00:00"


def utc_of(instant: Column) -> Column:
    """A timestamp's UTC wall time, whatever the session time zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.lit(EPOCH).cast("timestamp_ntz"))


def utc_to_local(utc: Column, zone: str = LOCAL_ZONE) -> Column:
    """Local wall time of a UTC ``timestamp_ntz``, by the time-zone database.

    The zone offset at that instant comes from ``from_utc_timestamp`` (whose
    zone is resolved once per task, unlike ``convert_timezone``) applied to
    the instant built from epoch microseconds, so no step reads the session
    time zone.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), utc)
    instant = F.timestamp_micros(micros)
    offset = F.unix_micros(F.from_utc_timestamp(instant, zone)) - micros
    return F.timestamp_add("MICROSECOND", offset, utc)


def event_local(raw: Column, as_of: dt.datetime | Column = AS_OF, zone: str = LOCAL_ZONE) -> Column:
    """Scrape time as local wall time; missing, unreadable or future times become as-of.

    ``as_of`` may be a column of UTC wall times, for rows with an instant of their own.
    """
    utc = parsed_utc(raw)
    cap = as_of if isinstance(as_of, Column) else as_of_literal(as_of)
    fixed = F.when(utc.isNull() | (utc > cap), cap).otherwise(utc)
    return utc_to_local(fixed, zone)


MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
SEASONS = ["Winter", "Spring", "Summer", "Autumn"]
PARTS_OF_DAY = ["morning", "afternoon", "evening", "night"]
MERIDIEMS = ["AM", "PM"]


def date_id_of(d: Column) -> Column:
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")


def date_from_id(date_id: Column) -> Column:
    parts = F.floor(date_id / 10000), F.floor(date_id / 100) % 100, date_id % 100
    return F.make_date(*[p.cast("int") for p in parts])


def season_of(month: Column) -> Column:
    return (F.when(month.isin(12, 1, 2), F.lit("Winter"))
            .when(month.isin(3, 4, 5), F.lit("Spring"))
            .when(month.isin(6, 7, 8), F.lit("Summer"))
            .otherwise(F.lit("Autumn")))


def calendar_columns(d: Column) -> dict[str, Column]:
    """The calendar attributes of a date, holidays excepted."""
    y, m, day = F.year(d), F.month(d), F.dayofmonth(d)
    dow = F.weekday(d) + 1
    month_names = F.array(*[F.lit(x) for x in MONTH_NAMES])
    day_names = F.array(*[F.lit(x) for x in DAY_NAMES])
    season = season_of(m)
    last = F.last_day(d)
    weekend = dow.isin(5, 6)
    return {
        "date_id": date_id_of(d),
        "date": d,
        "day": day,
        "year": y,
        "month": m,
        "quarter": F.quarter(d),
        "day_of_week": dow,
        "day_of_year": F.dayofyear(d),
        "week_of_year": F.weekofyear(d),
        "month_name": F.get(month_names, m - 1),
        "day_name": F.get(day_names, dow - 1),
        "season": season,
        "is_weekend": weekend,
        "is_workday": ~weekend,
        "is_leap_year": ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0),
        "is_month_start": day == 1,
        "is_month_end": d == last,
        "is_quarter_start": (day == 1) & m.isin(1, 4, 7, 10),
        "is_quarter_end": (d == last) & m.isin(3, 6, 9, 12),
        "is_year_start": (m == 1) & (day == 1),
        "is_year_end": (m == 12) & (day == 31),
        "is_week_start": dow == 1,
        "is_week_end": dow == 7,
        "is_winter": season == "Winter",
        "is_spring": season == "Spring",
        "is_summer": season == "Summer",
        "is_autumn": season == "Autumn",
    }


CALENDAR_ORDER = [
    "date_id", "date", "day", "year", "month", "quarter", "day_of_week", "day_of_year",
    "week_of_year", "month_name", "day_name", "holyday_name", "season", "is_holyday",
    "is_weekend", "is_workday", "is_leap_year", "is_month_start", "is_month_end",
    "is_quarter_start", "is_quarter_end", "is_year_start", "is_year_end", "is_week_start",
    "is_week_end", "is_winter", "is_spring", "is_summer", "is_autumn",
]


def clock_columns(ts: Column) -> dict[str, Column]:
    """The clock attributes of a wall-clock ``timestamp_ntz``, to the second."""
    h, mi, s = F.hour(ts), F.minute(ts), F.second(ts)
    return clock_columns_from_parts(h, mi, s)


def clock_columns_from_parts(h: Column, mi: Column, s: Column) -> dict[str, Column]:
    h12 = F.when(h % 12 == 0, F.lit(12)).otherwise(h % 12)
    am = h < 12
    part = (F.when(h.between(5, 11), F.lit("morning"))
            .when(h.between(12, 16), F.lit("afternoon"))
            .when(h.between(17, 20), F.lit("evening"))
            .otherwise(F.lit("night")))
    noon = (h == 12) & (mi == 0) & (s == 0)
    return {
        "time_id": (h * 10000 + mi * 100 + s).cast("int"),
        "hour_12": h12.cast("int"),
        "hour_24": h.cast("int"),
        "minute": mi.cast("int"),
        "second": s.cast("int"),
        "time_12": F.format_string("%02d:%02d:%02d", h12, mi, s),
        "time_24": F.format_string("%02d:%02d:%02d", h, mi, s),
        "meridiem": F.when(am, F.lit("AM")).otherwise(F.lit("PM")),
        "part_of_day": part,
        "is_am": am,
        "is_pm": ~am,
        "is_morning": part == "morning",
        "is_afternoon": part == "afternoon",
        "is_evening": part == "evening",
        "is_night": part == "night",
        "is_noon": noon,
        "is_midnight": (h == 0) & (mi == 0) & (s == 0),
        "is_midday": noon,
    }


CLOCK_ORDER = [
    "time_id", "hour_12", "hour_24", "minute", "second", "time_12", "time_24", "meridiem",
    "part_of_day", "is_am", "is_pm", "is_morning", "is_afternoon", "is_evening", "is_night",
    "is_noon", "is_midnight", "is_midday",
]

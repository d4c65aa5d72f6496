"""Map calendar dates to trading session positions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_add,
    date_sub,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
)


def add_session_positions(
    df: DataFrame, trading_days: DataFrame, dates: Mapping[str, Column]
) -> DataFrame:
    """Add a struct column for each named date with its position in the trading calendar.

    ``before`` and ``through`` count the sessions up to the date, exclusive and inclusive;
    ``last_session`` and ``next_session`` are the nearest sessions strictly before and after it. The
    lookup has one row per calendar day, which bounds the broadcast size and avoids a range join.
    Out-of-range dates are clamped to the day before the first session or the day after the last.
    """
    session, day = col("session_date"), col("day")
    date_range = trading_days.agg(
        date_sub(F.min(session), 1), date_add(F.max(session), 1)
    )
    date_range = date_range.toDF("first_day", "last_day")
    date_spine = date_range.select(
        explode(sequence("first_day", "last_day")).alias("day")
    )
    preceding_window = Window.orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    following_window = Window.orderBy(day.desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    session_position = struct(
        count(session).over(preceding_window).alias("before"),
        count(session).over(Window.orderBy(day)).alias("through"),
        F.max(session).over(preceding_window).alias("last_session"),
        F.min(session).over(following_window).alias("next_session"),
    )
    calendar = date_spine.join(trading_days, day == session, "left")
    bounds = date_range.select(
        *(col(name).cast("string") for name in date_range.columns)
    ).first()
    first_day, last_day = (lit(bound).cast("date") for bound in bounds)
    for name, date in dates.items():
        lookup = broadcast(calendar.select(day, session_position.alias(name)))
        df = df.join(lookup, least(greatest(date, first_day), last_day) == day, "left")
        df = df.drop("day")
    return df

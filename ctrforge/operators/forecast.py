"""Hourly view forecasts per inventory from its own recent days and the network's daily rhythm."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Days before the first forecast day that shape a forecast.
HISTORY_DAYS = 28
#: Days of evidence that the network's rhythm counts for against an inventory's own hours.
RHYTHM_DAYS = 7
#: Days of evidence that an average day counts for against the days of one weekday.
WEEKDAY_DAYS = 2


def _rhythm(totals: dict[tuple[date, int], int], days: list[date]) -> list[tuple[date, int, float, float]]:
    """(day, hour, share of a day's views in that hour, size of that weekday against an average day)."""
    known = {day for day, _ in totals}
    everything = sum(totals.values())
    mean = everything / max(len(known), 1)
    slots = []
    for day in days:
        alike = [n for (d, _), n in totals.items() if d.weekday() == day.weekday()]
        count = len({d for d in known if d.weekday() == day.weekday()})
        weekday = (sum(alike) + WEEKDAY_DAYS * mean) / ((count + WEEKDAY_DAYS) * mean) if mean else 1.0
        for hour in range(24):
            share = sum(n for (_, h), n in totals.items() if h == hour) / everything if everything else 0.0
            slots.append((day, hour, share, weekday))
    return slots


def forecast_views(hourly: DataFrame, first: date, last: date) -> DataFrame:
    """(day, hour, inventory_id, forecast) for every inventory seen before ``first``.

    ``hourly`` holds (inventory_id, day, hour, views); only its days before
    ``first`` are used. An inventory's mean views in an hour are drawn towards its
    mean day spread by the network's rhythm, which steadies inventories with few
    views, and scaled by the weekday. Days on which the whole log has no view count as
    missing, not as empty. Inventories without recent views get 0.
    """
    past = hourly.where(F.col("day") < F.lit(first))
    recent = F.col("day") >= F.lit(first - timedelta(days=HISTORY_DAYS))
    # at most 24 rows for each day of the history
    totals = {(r.day, r.hour): r.views for r in
              past.where(recent).groupBy("day", "hour").agg(F.sum("views").alias("views")).collect()}
    known = len({day for day, _ in totals})
    days = [first + timedelta(days=i) for i in range((last - first).days + 1)]
    own = (past.groupBy("inventory_id", "hour").agg(F.sum(F.when(recent, F.col("views")).otherwise(0)).alias("views"))
           .groupBy("inventory_id").agg(F.sum("views").alias("all"),
                                        F.map_from_entries(F.collect_list(F.struct("hour", "views"))).alias("hours")))
    slots = F.array(*[F.struct(F.lit(day).alias("day"), F.lit(hour).alias("hour"), F.lit(share).alias("share"),
                               F.lit(weekday).alias("weekday")) for day, hour, share, weekday in _rhythm(totals, days)])
    in_hour = F.coalesce(F.try_element_at("hours", F.col("hour")), F.lit(0))
    usual = F.col("all") / max(known, 1) * F.col("share")
    return (own.select("inventory_id", "all", "hours", F.inline(slots))
            .select("day", "hour", "inventory_id",
                    (F.col("weekday") * (in_hour + RHYTHM_DAYS * usual) / (known + RHYTHM_DAYS)).alias("forecast")))

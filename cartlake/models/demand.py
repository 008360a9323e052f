"""Forecast weekly demand per product category."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions import dates
from cartlake.operators.lineage import checkpoint

_BASELINE_WEEKS = 8
_SHARE_HALF_LIFE_WEEKS = 13
_WEEKS_PER_YEAR = 52


def forecast_units(
    sales: DataFrame, products: DataFrame, first_week: date, horizon_weeks: int = 8
) -> DataFrame:
    """Return forecast and actual units per category for `horizon_weeks` weeks from `first_week` (a Monday).

    Individual categories are too noisy to extrapolate, so the forecast is top-down: total weekly
    demand is allocated by each category's exponentially weighted share, which favours recent weeks.
    """
    if first_week.weekday() != 0:
        raise ValueError(f"weeks start on Monday, and {first_week} is none")
    # The first forecast week has offset 0; historical weeks have negative offsets.
    week_offset = (
        F.floor(F.datediff("date_key", F.lit(first_week)) / 7).cast("int").alias("week")
    )
    sales_in_range = sales.filter(
        (F.col("date_key") >= dates.CALENDAR_START) & (week_offset < horizon_weeks)
    )
    product_units = (
        sales_in_range.groupBy("product_key", week_offset)
        .count()
        .join(products.dropna(subset="category"), "product_key")
    )
    weekly_units = checkpoint(
        product_units.groupBy("category", "week").agg(F.sum("count").alias("units"))
    )
    history = weekly_units.filter(F.col("week") < 0)

    weekly_totals = dict(history.groupBy("week").agg(F.sum("units")).collect())
    series = [
        weekly_totals.get(offset, 0)
        for offset in range(min(weekly_totals, default=-1), 0)
    ]
    decay = 0.5 ** (1 / _SHARE_HALF_LIFE_WEEKS)
    weighted_total = sum(
        units * decay**-offset for offset, units in weekly_totals.items()
    )
    share = F.sum(F.col("units") * F.pow(decay, -F.col("week"))) / weighted_total
    return (
        history.groupBy("category")
        .agg(share.alias("share"))
        .select(
            "*",
            F.posexplode(
                F.lit(forecast_total_demand(series, first_week, horizon_weeks))
            ).alias("week", "market_units"),
        )
        .join(weekly_units, ["category", "week"], "left")
        .select(
            "category",
            F.date_add(F.lit(first_week), F.col("week") * 7).alias("week_start"),
            F.zeroifnull("units").alias("actual_units"),
            (F.col("share") * F.col("market_units")).alias("forecast_units"),
        )
    )


def forecast_total_demand(
    series: Sequence[int], first_week: date, horizon_weeks: int
) -> list[float]:
    """Extrapolate weekly totals ending before `first_week` from their recent median and a holiday uplift.

    The uplift is fitted jointly with a growth trend, and only given at least a year of weeks with sales.
    """
    units = np.asarray(series, dtype=float)
    week_offsets = np.arange(-len(units), horizon_weeks)
    midweek_dates = (
        first_week + timedelta(weeks=int(offset), days=3) for offset in week_offsets
    )
    is_holiday = np.array(
        [day.month in dates.HOLIDAY_MONTHS for day in midweek_dates], dtype=float
    )

    log_uplift = 0.0
    nonzero_idx = np.flatnonzero(units)
    if len(nonzero_idx) >= _WEEKS_PER_YEAR:
        design_matrix = np.column_stack(
            [
                np.ones(len(nonzero_idx)),
                week_offsets[nonzero_idx],
                is_holiday[nonzero_idx],
            ]
        )
        log_uplift = np.linalg.lstsq(
            design_matrix, np.log(units[nonzero_idx]), rcond=None
        )[0][-1]
    past_seasonality, future_seasonality = np.split(
        np.exp(log_uplift * is_holiday), [len(units)]
    )
    return (
        np.median((units / past_seasonality)[-_BASELINE_WEEKS:]) * future_seasonality
    ).tolist()

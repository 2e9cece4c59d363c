"""Resolution-time percentiles of any selection, from small stored summaries.

Each creation date, priority level and category has a quantile sketch of its
closed tickets' resolution hours.  Sketches merge, so any selection of dates,
levels and categories is answered from the sketches it covers, without the
tickets.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.functions.expressions import is_closed
from deskmetrics.operators.dashboard import selection_matches
from deskmetrics.rules import DEFAULT_AS_OF

#: Size of a sketch. Up to so many values are kept as they are; beyond that ranks are off by about 0.2 % of all at most.
SKETCH_SIZE = 2048


def duration_sketches(incidents: DataFrame) -> DataFrame:
    """One sketch of resolution_time_hours per created_date, priority_level and category of closed tickets."""
    return (incidents.where(is_closed("current_state") & F.col("resolution_time_hours").isNotNull())
            .groupBy("created_date", "priority_level", "category")
            .agg(F.kll_sketch_agg_double("resolution_time_hours", SKETCH_SIZE).alias("sketch")))


def saved_view_percentiles(filters: DataFrame, sketches: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Closed tickets, median and 90th percentile of resolution hours of each saved selection."""
    merged = selection_matches(filters, sketches, as_of).groupBy("filter_id").agg(F.kll_merge_agg_double("sketch").alias("sketch"))
    return filters.select("filter_id").join(merged, "filter_id", "left").select(
        "filter_id", F.coalesce(F.kll_sketch_get_n_double("sketch"), F.lit(0)).alias("closed_rows"),
        F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)).alias("approx_median"),
        F.kll_sketch_get_quantile_double("sketch", F.lit(0.9)).alias("approx_p90"))

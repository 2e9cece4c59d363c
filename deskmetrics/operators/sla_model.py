"""How likely a new ticket is to miss its SLA target, learned from past tickets.

The model is a table of counts: how many past tickets of a priority level
missed their target, how many of a caller within the level, and how many of a
configuration item within those.  A ticket's probability starts from the
level's share and moves towards that of its caller and item as far as there
are enough past tickets of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.functions.classify import priority_level, sla_status
from deskmetrics.functions.expressions import hours_between

#: From the widest group of tickets to the narrowest.
FIELDS = ["priority_level", "inc_caller_id", "inc_cmdb_ci"]
#: The share of a wider group counts as much as so many tickets of the narrower one.
WIDER_TICKETS = 100


def described(tickets: DataFrame) -> DataFrame:
    """inc_number, inc_sys_created_on, the fields, and missed: 1 or 0, NULL if not known yet."""
    level = priority_level("inc_priority")
    status = sla_status(level, hours_between("inc_sys_created_on", "inc_resolved_at"))
    return tickets.select("inc_number", "inc_sys_created_on", level.alias("priority_level"),
                          *(F.coalesce(c, F.lit("")).alias(c) for c in FIELDS[1:]),
                          F.when(status == "Missed", 1).when(status == "Met", 0).alias("missed"))


def fit_sla_model(past: DataFrame) -> DataFrame:
    """Tickets and missed targets of every group: ``depth`` fields are set, the others NULL. Unknown outcomes are left out."""
    unset = reduce(lambda a, b: a + b, (F.grouping(c).cast("int") for c in FIELDS))
    return (past.where("missed is not null").rollup(*FIELDS)
            .agg((len(FIELDS) - unset).alias("depth"), F.count("*").alias("tickets"), F.sum("missed").alias("missed")))


def miss_probability(tickets: DataFrame, model: DataFrame) -> DataFrame:
    """The described tickets with ``level_share``, the past share of their level, and ``miss_probability``.

    Levels without past tickets get the share of all; without any, both are 0.5.
    """
    overall = model.where("depth = 0").select(F.sum("missed") / F.sum("tickets")).first()[0]
    scored = tickets.withColumn("miss_probability", F.lit(0.5 if overall is None else overall))
    for depth in range(1, len(FIELDS) + 1):
        known = FIELDS[:depth]
        counts = model.where(F.col("depth") == depth).select(*known, F.col("tickets").alias("n"), F.col("missed").alias("n_missed"))
        n, wider = F.coalesce("n", F.lit(0)), F.lit(WIDER_TICKETS if depth > 1 else 0)
        share = (F.coalesce("n_missed", F.lit(0)) + wider * F.col("miss_probability")) / (n + wider)
        scored = (scored.join(counts, known, "left")
                  .withColumn("miss_probability", F.when(n > 0, share).otherwise(F.col("miss_probability"))).drop("n", "n_missed"))
        if depth == 1:
            scored = scored.withColumn("level_share", F.col("miss_probability"))
    return scored


def prediction_errors(scored: DataFrame) -> DataFrame:
    """One row: tickets with a known outcome, and the mean squared errors of the model and of guessing the level's past share."""

    def error(guess: str):
        return F.avg((F.col(guess) - F.col("missed")) ** 2)

    return scored.where("missed is not null").agg(
        F.count("*").alias("tickets"), error("miss_probability").alias("model_error"), error("level_share").alias("guess_error"))

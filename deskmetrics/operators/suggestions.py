"""Suggestions for open tickets, from solved tickets with similar subject lines.

Subject lines are compared as sets of words, and every distinct set once,
however many tickets share it.  Open sets that three solved tickets have too
need no search.  The others meet solved sets through their rarest words: sets
with half of their words in common share one of those.  Sets of different
sizes meet apart from each other, and only where neither is more than twice as
large, so a frequent word doesn't bring all its sets to one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.functions.expressions import is_closed, is_open

SUGGESTIONS = 3


def subject_words(subject: Column | str) -> Column:
    """The distinct words of a subject line in lower case, sorted, without those that hold a digit."""
    words = F.regexp_extract_all(F.lower(subject), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    return F.array_sort(F.array_distinct(F.filter(words, lambda word: ~word.rlike(r"\p{Nd}"))))


def similar_sets(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of word sets (words, solved_words) with at least half of all their words in common, and their similarity."""
    each = left.select("words", F.lit(True).alias("is_left")).unionAll(right.select("words", F.lit(False)))
    exploded = each.select("words", "is_left", F.explode("words").alias("word"))
    counts = exploded.groupBy("word").agg(F.count("*").alias("n"))
    # The rarest words of each set, rarest first, in one order for all sets.
    rare = F.slice(F.array_sort(F.collect_list(F.struct("n", "word")))["word"], F.lit(1), F.floor(F.size("words") / 2).cast("int") + 1)
    keyed = (exploded.join(counts, "word").groupBy("words", "is_left").agg(rare.alias("rare"))
             .select("words", "is_left", "rare", F.explode("rare").alias("word")))
    size = F.size("words")
    sizes = F.sequence(F.ceil(size / 2).cast("int"), 2 * size)
    a = keyed.where("is_left").select("words", "rare", "word", F.explode(sizes).alias("solved_size"))
    b = keyed.where("not is_left").select(F.col("words").alias("solved_words"), F.col("rare").alias("solved_rare"), "word", size.alias("solved_size"))
    common, total = F.size(F.array_intersect("words", "solved_words")), F.size("words") + F.size("solved_words")
    # Of the words through which two sets meet, only the first one counts.
    return (a.join(b, ["word", "solved_size"]).where(F.array_intersect("rare", "solved_rare")[0] == F.col("word")).where(3 * common >= total)
            .select("words", "solved_words", (common / (total - common)).alias("similarity")))


def resolution_suggestions(tickets: DataFrame) -> DataFrame:
    """Up to three solved tickets for every open one: the most similar by subject line, of those the latest resolved.

    Takes one row per ticket.  Tickets without words get and give none.
    """
    tickets = tickets.withColumn("words", subject_words("inc_short_description")).where(F.size("words") > 0)
    waiting = tickets.where(is_open("inc_state")).select("inc_number", "words")
    solved = tickets.where(is_closed("inc_state") & F.col("inc_close_notes").isNotNull())
    latest = [F.col("inc_resolved_at").desc_nulls_last(), F.col("suggested_number")]
    best = (solved.select("words", "inc_resolved_at", F.col("inc_number").alias("suggested_number"))
            .withColumn("place", F.row_number().over(Window.partitionBy("words").orderBy(*latest))).where(F.col("place") <= SUGGESTIONS))

    solved_sets = best.groupBy("words").agg((F.count("*") == SUGGESTIONS).alias("enough"))
    sets = waiting.select("words").distinct().join(solved_sets, "words", "left")
    same = sets.where("enough").select("words", F.col("words").alias("solved_words"), F.lit(1.0).alias("similarity"))
    pairs = same.unionByName(similar_sets(sets.where("not coalesce(enough, false)"), solved_sets))

    rank = F.row_number().over(Window.partitionBy("words").orderBy(F.desc("similarity"), *latest))
    chosen = (pairs.join(best.withColumnRenamed("words", "solved_words"), "solved_words")
              .withColumn("suggestion_rank", rank).where(F.col("suggestion_rank") <= SUGGESTIONS))
    notes = solved.select(F.col("inc_number").alias("suggested_number"), "inc_close_code", "inc_close_notes")
    return (waiting.join(chosen.join(notes, "suggested_number"), "words")
            .select("inc_number", "suggestion_rank", "suggested_number", "similarity", "inc_close_code", "inc_close_notes"))

"""Lost sessions and the sessions that made up for them.

Lost sessions of a lesson choose in time order, each taking the earliest held
session still free within its time limit.  As all have the same limit, this is a
queue: whoever has waited longest takes the next session held.  The queue is led
over counts, one row for each minute at which the lesson has sessions, so that
the calendar bounds its length; joins on the places within a minute then find
the sessions themselves.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapse.session import cut_lineage

HELD = ("completed", "booked")
LOST = ("cancelled", "no_show")
REPLACE_DAYS = 7
DAY_MICROS = 86_400_000_000


def settled_sessions(bookings: DataFrame) -> DataFrame:
    """The distinct sessions that were held (or will be) or lost: lesson_id, booking_id, start_at, held.

    A session is a lesson, booking and start; one held row outweighs lost ones.
    Status is lower-cased but not trimmed; rows of another status don't count.
    """
    status = F.lower("status")
    return (
        bookings.where(F.col("lesson_id").isNotNull() & F.col("start_at").isNotNull() & status.isin(*HELD, *LOST))
        .groupBy("lesson_id", "booking_id", "start_at")
        .agg(F.max(status.isin(*HELD)).alias("held"))
    )


def _pairings(days: int):
    """Pairs lost with held sessions along rows sorted by lesson and minute."""
    limit = days * DAY_MICROS

    def pairings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lesson, waiting = None, deque()
        for batch in batches:
            found = []
            for own, at, held, lost in batch.itertuples(index=False, name=None):
                if own != lesson:
                    lesson, waiting = own, deque()
                while waiting and at - waiting[0][0] >= limit:
                    waiting.popleft()
                used = 0
                while waiting and used < held:
                    lost_at, gone, count = waiting.popleft()
                    n = min(count - gone, held - used)
                    found.append((lesson, lost_at, gone, at, used, n))
                    used += n
                    if gone + n < count:
                        waiting.appendleft((lost_at, gone + n, count))
                if lost:
                    waiting.append((at, 0, lost))
            yield pd.DataFrame(found, columns=["lesson_id", "at", "gone", "held_at", "used", "n"])

    return pairings


def replacement_bookings(sessions: DataFrame, days: int = REPLACE_DAYS) -> DataFrame:
    """Each lost session with the held one that replaced it, or nulls.

    ``sessions`` is as from :func:`settled_sessions`.  Lost sessions choose by
    start and booking id; each takes the first free session of its lesson that
    starts after it and less than ``days`` x 24 hours after it.  No session
    replaces two.
    """
    at_once = Window.partitionBy("lesson_id", "at", "held").orderBy("booking_id")
    sessions = cut_lineage(
        sessions.withColumn("at", F.unix_micros("start_at")).withColumn("turn", F.row_number().over(at_once).cast("long"))
    )
    minutes = sessions.groupBy("lesson_id", "at").agg(
        F.count_if("held").alias("n_held"), F.count_if(~F.col("held")).alias("n_lost")
    )
    step = F.explode(F.sequence(F.lit(1), "n")).alias("step")
    pairs = (
        minutes.repartition("lesson_id")
        .sortWithinPartitions("lesson_id", "at")
        .mapInPandas(_pairings(days), "lesson_id long, at long, gone long, held_at long, used long, n long")
        .select("*", step)
        .select(
            "lesson_id", "at", (F.col("gone") + F.col("step")).alias("turn"),
            "held_at", (F.col("used") + F.col("step")).alias("held_turn"),
        )
    )
    held = sessions.where("held").select(
        "lesson_id",
        F.col("at").alias("held_at"),
        F.col("turn").alias("held_turn"),
        F.col("booking_id").alias("replacement_booking_id"),
        F.col("start_at").alias("replacement_start_at"),
    )
    replaced = pairs.join(held, ["lesson_id", "held_at", "held_turn"]).drop("held_at", "held_turn")
    return (
        sessions.where("NOT held")
        .join(replaced, ["lesson_id", "at", "turn"], "left")
        .select("lesson_id", "booking_id", "start_at", "replacement_booking_id", "replacement_start_at")
    )

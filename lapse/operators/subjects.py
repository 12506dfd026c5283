"""The subject tree: ancestors, parent and root roll-ups, and consistency checks.

The tree is a fixed catalogue (tens of rows) that does not grow with the
bookings, so it is broadcast after a size check and never shuffled against
the events.  Events keep their own partitioning; only the small mapping
tables move.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapse.functions.sizing import broadcast_if_small
from lapse.operators.summaries import monthly
from lapse.session import cut_lineage

# Levels of the tree walked before the steps so far are stored and the plan starts afresh.
LEVELS_PER_PLAN = 8


def subject_ancestors(subjects: DataFrame) -> DataFrame:
    """Every subject with each ancestor reached by following ``roll_up_to``.

    Includes (subject, subject) at depth 0.  A parent id without a subjects
    row is listed but has no ancestors of its own; a null parent ends the
    walk.  If two parent paths reach one ancestor, the shorter depth is kept.
    The walk is a loop of joins, one per tree level, each followed by one
    small aggregate to stop.  A subject that reaches itself means the links
    form a cycle, and the job fails.
    """
    edges = broadcast_if_small(
        subjects.where(F.col("roll_up_to").isNotNull())
        .select(F.col("subject_id").alias("node"), F.col("roll_up_to").alias("parent"))
        .distinct()
    )
    frontier = subjects.select(
        F.col("subject_id"), F.col("subject_id").alias("ancestor_id"), F.lit(0).cast("long").alias("depth")
    ).distinct()
    found = frontier
    for depth in count(1):
        frontier = (
            frontier.join(edges, frontier.ancestor_id == edges.node, "inner")
            .select("subject_id", F.col("parent").alias("ancestor_id"), F.lit(depth).cast("long").alias("depth"))
            .distinct()
        )
        size, loops = frontier.agg(
            F.count(F.lit(1)), F.count_if(F.col("subject_id") == F.col("ancestor_id"))
        ).first()
        if size == 0:
            break
        if loops:
            raise ValueError("subject tree parent links form a cycle")
        found = found.unionByName(frontier)
        if depth % LEVELS_PER_PLAN == 0:
            frontier, found = cut_lineage(frontier), cut_lineage(found)
    return found.groupBy("subject_id", "ancestor_id").agg(F.min("depth").alias("depth"))


def parent_map(subjects: DataFrame) -> DataFrame:
    """subject_id to each distinct parent; a root is its own parent."""
    return broadcast_if_small(
        subjects.select(
            "subject_id", F.coalesce(F.col("roll_up_to"), F.col("subject_id")).alias("parent_subject_id")
        ).distinct()
    )


def parent_subject_monthly(events: DataFrame, subjects: DataFrame) -> DataFrame:
    """Monthly events rolled up one level to the parent subject.

    Unknown or null subjects give a null parent; a subject with rows under
    two parents counts under each once.
    """
    rolled = events.join(parent_map(subjects), "subject_id", "left")
    return monthly(rolled, ["parent_subject_id"]).select(
        "event_month", "event_type", "parent_subject_id", "event_count", "student_count"
    )


def root_map(subjects: DataFrame) -> DataFrame:
    """subject_id to each distinct root that contains it by nested-set bounds.

    Roots are rows with no parent and both bounds.  A root may lie inside
    another one; a node then belongs to both.  One pass over the tree, which is a
    fixed catalogue, gathers the roots that start at or before each node's left
    bound; those that also end at or after its right bound contain it.
    """
    nodes = subjects.where(F.col("left").isNotNull() & F.col("right").isNotNull())
    root = F.when(F.col("roll_up_to").isNull(), F.struct(F.col("subject_id").alias("id"), F.col("right").alias("right")))
    begun = Window.orderBy("left").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    roots = nodes.select("subject_id", "right", F.collect_set(root).over(begun).alias("roots"))
    inside = F.filter("roots", lambda r: r["right"] >= F.col("right"))
    return broadcast_if_small(
        roots.select("subject_id", F.explode(inside).alias("root"))
        .select("subject_id", F.col("root.id").alias("root_subject_id"))
        .distinct()
    )


def root_subject_monthly(events: DataFrame, subjects: DataFrame) -> DataFrame:
    """Monthly events by top-level subject area, found by nested-set containment."""
    rolled = events.join(root_map(subjects), "subject_id", "left")
    return monthly(rolled, ["root_subject_id"]).select(
        "event_month", "event_type", "root_subject_id", "event_count", "student_count"
    )


def subject_tree_check(subjects: DataFrame) -> DataFrame:
    """Rows of the subject tree that break a rule, with the first problem found.

    In order: missing_bounds, bad_bounds (left >= right), unknown_parent,
    outside_parent (a parent row's bounds do not strictly contain the row's),
    duplicate_id (another row has the same subject_id).  One output row per
    offending input row, exact repeats included.
    """
    cols = ["subject_id", "subject_name", "left", "right", "roll_up_to"]
    rows = subjects.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    per_id = subjects.groupBy("subject_id").agg(F.count(F.lit(1)).alias("n_rows"))
    parents = broadcast_if_small(
        subjects.select(
            F.col("subject_id").alias("p_id"), F.col("left").alias("p_left"), F.col("right").alias("p_right")
        ).distinct()
    )
    contains = (F.col("p_left") < F.col("left")) & (F.col("p_right") > F.col("right"))
    stats = (
        rows.join(parents, F.col("roll_up_to") == F.col("p_id"), "left")
        .groupBy(*cols, "copies")
        .agg(
            F.count("p_id").alias("n_parent_rows"),
            F.count_if(F.col("p_id").isNotNull() & ~F.coalesce(contains, F.lit(False))).alias("n_outside"),
        )
        .join(per_id, "subject_id", "left")
    )
    problem = (
        F.when(F.col("left").isNull() | F.col("right").isNull(), F.lit("missing_bounds"))
        .when(F.col("left") >= F.col("right"), F.lit("bad_bounds"))
        .when(F.col("roll_up_to").isNotNull() & (F.col("n_parent_rows") == 0), F.lit("unknown_parent"))
        .when(F.col("n_outside") > 0, F.lit("outside_parent"))
        .when(F.col("n_rows") > 1, F.lit("duplicate_id"))
    )
    # The tree is a fixed catalogue, so re-expanding repeated rows is bounded.
    return (
        stats.withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select(
            "subject_id",
            "subject_name",
            "problem",
            F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))),
        )
        .drop("col")
    )


def ancestor_subject_monthly(events: DataFrame, subjects: DataFrame) -> DataFrame:
    """Monthly events counted under every ancestor of their subject, itself included.

    Each event counts once under each distinct ancestor, so every level of
    the tree can be read from one table (a root's rows cover its whole
    area).  Unknown or null subjects count once under a null ancestor.  The
    ancestor map is the fixed subject tree's closure, broadcast after a size
    check; a cyclic tree fails as in :func:`subject_ancestors`.
    """
    closure = broadcast_if_small(
        subject_ancestors(subjects).select("subject_id", F.col("ancestor_id").alias("ancestor_subject_id"))
    )
    rolled = events.join(closure, "subject_id", "left")
    return monthly(rolled, ["ancestor_subject_id"]).select(
        "event_month", "event_type", "ancestor_subject_id", "event_count", "student_count"
    )

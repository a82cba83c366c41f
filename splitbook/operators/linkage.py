"""Record linkage of entries to the activities that logged them, and the wide fact.

An entry and an activity match when the payer is the activity's user, the
entry's items equal the activity's subject (spaces trimmed, lower case) and the
times are equal. Three branches use that rule:

* *edited* entries match on their edit time, with activities containing
  ``updated`` (any case); unmatched ones are dropped;
* *unedited* entries match on their creation time, with activities containing
  ``created``; unmatched ones are dropped;
* entries dated before the log began (the earliest activity date, or a default
  when the log is empty) match on creation time without a verb test and are
  kept, with a NULL activity, when nothing matches.

The branches overlap: an edited entry from before the log gives two rows.

Instead of three joins, every entry emits one *probe* row per branch it takes
part in, and the probes meet the activities in one equi-join on (user, time,
items key) with the verb test as a join condition. Probes with a NULL key can
never match, so only the pre-log ones among them take part; the other two keys
still spread them over the tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitbook.functions.text import activity_subject, match_key
from splitbook.operators.calendar import ATTRIBUTE_COLUMNS, with_calendar

LOG_START_DEFAULT = dt.date(2024, 9, 1)

FACT_ENTRY_COLUMNS = (
    "date",
    "items",
    "paid_by",
    "notes",
    "price",
    "owed_all",
    "owed_by",
    "previous_versions",
    "entry_updated_at",
    "entry_created_at",
)
FACT_COLUMNS = (
    ("username",)
    + FACT_ENTRY_COLUMNS
    + ("activity", "activity_created_at", "admin", "user_created_at")
    + ATTRIBUTE_COLUMNS
    + ("created_at", "created_by")
)

EDITED, UNEDITED, PRE_LOG = "edited", "unedited", "pre_log"


def log_start(activities: DataFrame, default: dt.date = LOG_START_DEFAULT):
    """The earliest activity date as a scalar subquery column (``default`` when none)."""
    return activities.agg(F.coalesce(F.min("date"), F.lit(default)).alias("d")).scalar()


def link_entry_activity(entries: DataFrame, activities: DataFrame, log_start_col=None) -> DataFrame:
    """Linked rows: the entry columns plus ``activity`` and ``activity_created_at``.

    ``log_start_col`` may supply the log's first day (a scalar column) when a
    cheaper source than ``activities`` is at hand. A repeated activity repeats its rows.
    """
    cutoff = log_start_col if log_start_col is not None else log_start(activities)
    e = entries.select(*FACT_ENTRY_COLUMNS)
    branches = F.array(
        F.when(F.col("entry_updated_at").isNotNull(), F.struct(F.lit(EDITED).alias("b"), F.col("entry_updated_at").alias("t"))),
        F.when(F.col("entry_updated_at").isNull(), F.struct(F.lit(UNEDITED).alias("b"), F.col("entry_created_at").alias("t"))),
        F.when(F.col("date") < cutoff, F.struct(F.lit(PRE_LOG).alias("b"), F.col("entry_created_at").alias("t"))),
    )
    probes = (
        e.withColumn("__p", F.explode(branches))
        .filter(F.col("__p").isNotNull())
        .withColumn("__branch", F.col("__p.b"))
        .withColumn("__time", F.col("__p.t"))
        .withColumn("__key", match_key(F.col("items")))
        .drop("__p")
    )
    keyed = F.col("paid_by").isNotNull() & F.col("__time").isNotNull() & F.col("__key").isNotNull()

    acts = activities.select(
        F.col("username").alias("__user"),
        F.col("activity_created_at").alias("__atime"),
        match_key(activity_subject(F.col("activity"))).alias("__akey"),
        "activity",
        "activity_created_at",
    ).filter(F.col("__user").isNotNull() & F.col("__atime").isNotNull() & F.col("__akey").isNotNull())

    verb_ok = (
        (F.col("__branch") == PRE_LOG)
        | ((F.col("__branch") == EDITED) & F.col("activity").ilike("%updated%"))
        | ((F.col("__branch") == UNEDITED) & F.col("activity").ilike("%created%"))
    )
    cond = (
        (F.col("paid_by") == F.col("__user"))
        & (F.col("__time") == F.col("__atime"))
        & (F.col("__key") == F.col("__akey"))
        & verb_ok
    )
    return (
        probes.filter(keyed | (F.col("__branch") == PRE_LOG))
        .join(acts, cond, "left")
        .filter((F.col("__branch") == PRE_LOG) | F.col("__user").isNotNull())
        .select(*FACT_ENTRY_COLUMNS, "activity", "activity_created_at")
    )


def expense_fact(
    entries: DataFrame, activities: DataFrame, users: DataFrame, loaded_at=None, loaded_by=None, log_start_col=None
) -> DataFrame:
    """The wide expense fact: linked rows + payer attributes + calendar attributes.

    Rows equal in every non-audit column count once, so the activities may hold repeats:
    removing them first would shuffle the whole log once more. Both sides of the payer join
    are made distinct before it, which gives the same rows as a distinct after it.
    So nothing that needs rows by key follows the join, and adaptive execution can
    split a payer with a large share of all entries over several tasks.
    """
    linked = link_entry_activity(entries, activities, log_start_col).distinct()
    u = users.select(
        F.col("username").alias("__uname"),
        F.col("username"),
        "admin",
        "user_created_at",
    ).distinct()
    with_user = linked.join(u, F.col("paid_by") == F.col("__uname"), "left").drop("__uname")
    rows = with_user.select(
        "username", *FACT_ENTRY_COLUMNS, "activity", "activity_created_at", "admin", "user_created_at"
    )
    at = loaded_at if loaded_at is not None else F.current_timestamp()
    by = loaded_by if loaded_by is not None else F.expr("current_user()")
    fact = with_calendar(rows, "date").withColumns({"created_at": at, "created_by": by})
    return fact.select(*FACT_COLUMNS)

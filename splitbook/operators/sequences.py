"""Actions that users often take one after another within a session."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from splitbook.functions.text import activity_verb
from splitbook.operators.behavior import user_sessions

FEWEST_SESSIONS, PERCENT_OF_SESSIONS, LONGEST = 5, 1, 4
SESSION = ["username", "session"]


def session_actions(activities: DataFrame) -> DataFrame:
    """``username, session, minute, verb``: what was done in each minute of each session, named by its first minute."""
    at = F.col("activity_created_at")
    timed = activities.filter(F.col("username").isNotNull() & at.isNotNull())
    actions = timed.select("username", F.unix_seconds(at.cast("timestamp")).alias("second"), activity_verb(F.col("activity")).alias("verb"))
    actions = actions.filter("verb != ''").distinct()
    starts = user_sessions(activities).select("username", F.unix_seconds(F.col("session_start").cast("timestamp")).alias("second"))
    # The log has whole minutes, so even a user who is always active has few rows here.
    so_far = Window.partitionBy("username").orderBy("second").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = actions.withColumn("session", F.lit(None).cast("long")).unionByName(starts.withColumn("session", F.col("second")), allowMissingColumns=True)
    placed = both.withColumn("session", F.max("session").over(so_far)).filter(F.col("verb").isNotNull())
    return placed.select(*SESSION, (F.col("second") / 60).cast("long").alias("minute"), "verb")


def action_sequences(activities: DataFrame, longest: int = LONGEST) -> DataFrame:
    """Sequences of two to ``longest`` actions in at least 1% of the sessions, and in five.

    A sequence's actions lie in ascending minutes, with others between them or not. For
    each session and frequent sequence only the earliest minute in which it can end is
    kept: whatever follows the sequence also follows that minute. A longer sequence is
    tried only where its beginning is frequent, as no sequence is in more sessions than
    its beginning.
    """
    actions = session_actions(activities).checkpoint()
    spread = actions.groupBy(*SESSION).agg((F.min("minute") < F.max("minute")).alias("spread"))
    total = spread.filter("spread").count()
    fewest = max(FEWEST_SESSIONS, -(-total * PERCENT_OF_SESSIONS // 100))
    ends = actions.groupBy(*SESSION, "verb").agg(F.min("minute").alias("end")).select(*SESSION, F.array("verb").alias("verbs"), "end")
    found = []
    for length in range(1, longest + 1):
        ends = ends.checkpoint()
        counts = ends.groupBy("verbs").agg(F.count(F.lit(1)).alias("sessions"), F.count_distinct("username").alias("users"))
        frequent = counts.filter(F.col("sessions") >= fewest).checkpoint()
        if length == 1:
            # At most a hundred verbs for each different one that a session has on average.
            common = [row["verbs"][0] for row in frequent.select("verbs").collect()]
            following = _following(actions.filter(F.col("verb").isin(common)), common).checkpoint()
        else:
            found.append(frequent)
        if length < longest:
            ends = _extended(ends.join(frequent.select("verbs"), "verbs", "left_semi"), following)
    sequences = found[0]
    for more in found[1:]:
        sequences = sequences.unionByName(more)
    return sequences.select("verbs", "sessions", "users", (F.col("sessions") / F.lit(max(total, 1))).alias("share"))


def _following(actions: DataFrame, verbs: list[str]) -> DataFrame:
    """For each minute of a session with an action, the next later minute of every verb that still follows (``next``).

    Latest minute first, the frame only grows, so a session that never ends costs no more per action than others.
    """
    later = Window.partitionBy(*SESSION).orderBy(F.col("minute").desc()).rangeBetween(Window.unboundedPreceding, -1)
    minutes = actions.groupBy(*SESSION, "minute").agg(F.collect_set("verb").alias("done"))
    first = [F.min(F.when(F.array_contains("done", F.lit(v)), F.col("minute"))).over(later) for v in verbs]
    found = [F.struct(F.lit(v).alias("verb"), end.alias("end")) for v, end in zip(verbs, first)]
    following = F.array(*found) if found else F.array().cast("array<struct<verb: string, end: bigint>>")
    return minutes.select(*SESSION, "minute", F.filter(following, lambda n: n["end"].isNotNull()).alias("next")).filter(F.size("next") > 0)


def _extended(ends: DataFrame, following: DataFrame) -> DataFrame:
    """Each session's sequences with one more action, and the earliest minute in which that can follow."""
    more = ends.withColumnRenamed("end", "minute").join(following, [*SESSION, "minute"]).select(*SESSION, "verbs", F.explode("next").alias("next"))
    return more.select(*SESSION, F.array_append("verbs", F.col("next.verb")).alias("verbs"), F.col("next.end").alias("end"))

"""Silver layer: typed users, entries and activities.

Each function types one bronze table column by column. No row is merged or
dropped, except that activities equal in every column count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitbook.functions import parsing as P
from splitbook.functions.repeats import split_repeats

SILVER_USERS = ("username", "admin", "user_created_at", "created_at", "created_by")
SILVER_ENTRIES = (
    "entry_created_at",
    "entry_created_by",
    "date",
    "items",
    "notes",
    "owed_all",
    "owed_by",
    "paid_by",
    "previous_versions",
    "price",
    "entry_updated_at",
    "created_at",
    "created_by",
)
SILVER_ACTIVITIES = ("username", "activity", "activity_created_at", "date", "created_at", "created_by")


def clean_users(bronze: DataFrame) -> DataFrame:
    """Signup time as a wall-clock timestamp; admin ``''`` is false, ``'True'`` true."""
    return bronze.select(
        "username",
        P.parse_admin(F.col("admin")).alias("admin"),
        P.parse_signup_time(F.col("user_created_at")).alias("user_created_at"),
        "created_at",
        "created_by",
    )


def typed_entry_columns(bronze: DataFrame) -> dict:
    """Typed expressions of the parsed entry fields, keyed by silver column name."""
    return {
        "entry_created_at": P.parse_entry_time(F.col("entry_created_at")),
        "date": P.parse_day(F.col("date")),
        "owed_all": P.parse_flag(F.col("owed_all")),
        "price": P.parse_price(F.col("price")),
        "entry_updated_at": P.parse_edit_time(F.col("updated_at")),
    }


def clean_entries(bronze: DataFrame) -> DataFrame:
    """Creation and edit times, date, price and the shared flag typed; text fields kept."""
    typed = typed_entry_columns(bronze)
    cols = []
    for name in SILVER_ENTRIES:
        if name in typed:
            cols.append(typed[name].alias(name))
        else:
            cols.append(F.col(name))
    return bronze.select(*cols)


def type_activities(bronze: DataFrame) -> DataFrame:
    return bronze.select(
        "username",
        "activity",
        P.parse_entry_time(F.col("activity_created_at")).alias("activity_created_at"),
        P.parse_day(F.col("date")).alias("date"),
        "created_at",
        "created_by",
    )


def clean_activities(bronze: DataFrame, tasks: int | None = None) -> DataFrame:
    """Typed activities; rows equal in every column count once.

    The same action by the same user in the same minute becomes one row, even
    when it came from documents with different ids. With ``tasks`` the rows are spread
    over so many tasks by user and date, which reports per user and day can use as they are.
    """
    typed = type_activities(bronze)
    return (typed.repartition(tasks, "username", "date") if tasks else typed).distinct()


def clean_stored_activities(bronze: DataFrame) -> DataFrame:
    """``clean_activities`` of a stored bronze table, where only rows that may repeat are shuffled whole."""
    typed = type_activities(bronze)
    single, several = split_repeats(typed, *typed.columns)
    return single.unionByName(several.distinct())

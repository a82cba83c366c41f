"""The layered plan: raw documents -> bronze -> silver -> wide fact.

``Layers`` builds every layer lazily from a folder of raw tables, so a report
that needs only the activity log never plans the entry joins. Each property is
a DataFrame; nothing is collected.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from splitbook.functions.graph import stored
from splitbook.operators import bronze as B
from splitbook.operators import cleanse as C
from splitbook.operators.calendar import calendar_dim
from splitbook.operators.debts import debt_ledger, share_rows, symmetric_balances
from splitbook.operators.linkage import expense_fact, log_start
from splitbook.operators.spending import monthly_spending
from splitbook.sources import documents as D


class Layers:
    """All layers derived from the raw tables in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    # raw documents -------------------------------------------------------
    @cached_property
    def member_docs(self) -> DataFrame:
        return D.read_members(self.spark, self.data_dir)

    @cached_property
    def expense_docs(self) -> DataFrame:
        return D.read_expenses(self.spark, self.data_dir)

    @cached_property
    def activity_docs(self) -> DataFrame:
        return D.read_activities(self.spark, self.data_dir)

    @cached_property
    def rules(self) -> DataFrame:
        return D.read_rules(self.spark, self.data_dir)

    # current state ---------------------------------------------------------
    @cached_property
    def current_members(self) -> DataFrame:
        return D.current_documents(self.member_docs)

    @cached_property
    def current_expenses(self) -> DataFrame:
        return D.current_documents(self.expense_docs)

    @cached_property
    def current_activities(self) -> DataFrame:
        return D.current_documents(self.activity_docs)

    # bronze ------------------------------------------------------------------
    @cached_property
    def bronze_users(self) -> DataFrame:
        return B.bronze_users(self.current_members)

    @cached_property
    def bronze_entries(self) -> DataFrame:
        return B.bronze_entries(self.current_expenses)

    @cached_property
    def bronze_activities(self) -> DataFrame:
        return B.bronze_activities(self.current_activities)

    # silver ------------------------------------------------------------------
    @cached_property
    def users(self) -> DataFrame:
        return C.clean_users(self.bronze_users)

    @cached_property
    def entries(self) -> DataFrame:
        return C.clean_entries(self.bronze_entries)

    @cached_property
    def activities(self) -> DataFrame:
        """Typed activities without whole-row repeats.

        Activity documents are never edited: every row sharing an ``_id`` is an
        identical copy. The whole-row distinct of the typed rows therefore
        already removes them, and the current-state shuffle by ``_id`` is
        skipped for this, the largest table.
        """
        return C.clean_activities(B.bronze_activities(self.activity_docs), self.activity_tasks)

    @cached_property
    def activity_tasks(self) -> int:
        return D.tasks_for(self.activity_docs)

    @cached_property
    def calendar(self) -> DataFrame:
        return calendar_dim(self.spark)

    @cached_property
    def log_start(self):
        """First day of the activity log, from the few different dates of the raw activity documents."""
        return log_start(C.type_activities(B.bronze_activities(self.activity_docs.select("date").distinct())))

    @cached_property
    def fact(self) -> DataFrame:
        activities = C.type_activities(B.bronze_activities(self.activity_docs))
        return expense_fact(self.entries, activities, self.users, log_start_col=self.log_start)

    def store_fact(self, *columns: str) -> None:
        """Compute these columns of the fact now, for a report that reads it more than once.

        They are written below the checkpoint folder; without one the fact stays a plan.
        """
        if self.spark.sparkContext.getCheckpointDir():
            self.fact = stored(self.fact.select(*columns))

    # shared gold inputs ------------------------------------------------------
    @cached_property
    def shares(self) -> DataFrame:
        return share_rows(self.fact)

    @cached_property
    def ledger(self) -> DataFrame:
        return debt_ledger(self.shares)

    @cached_property
    def spending(self) -> DataFrame:
        return monthly_spending(self.fact)

    @cached_property
    def symmetric(self) -> DataFrame:
        return symmetric_balances(self.shares)

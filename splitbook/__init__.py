"""splitbook: Spark-native analytics for a shared-expense tracker.

Raw user, expense and activity documents are landed as JSON, rendered into
all-text bronze tables, typed and quality-checked into silver, linked into one
wide expense fact and summarised into reporting (gold) tables: who paid what,
who owes whom, how balances move, what gets bought and how people use the app.

Every operator is a ``DataFrame -> DataFrame`` transformation built from Spark
built-ins, so Catalyst prunes columns, pushes filters into the Parquet scans
and keeps the work inside whole-stage code generation.
"""

__version__ = "0.1.0"

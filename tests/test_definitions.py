"""Tables can be rewritten to a changed definition."""

from __future__ import annotations

import tempfile
from decimal import Decimal

from splitbook.sources.warehouse import Warehouse


def test_redefined_table_gets_new_columns_and_scale(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="splitbook-tables-"))
    rows = [("ann", Decimal("1.005"), 1), ("bob", Decimal("-1.005"), 2), (None, None, 3)]
    wh.replace(spark.createDataFrame(rows, "name string, price decimal(10,3), old int"), "silver", "prices")
    wanted = spark.createDataFrame([], "price decimal(10,2), name string, notes string").schema
    assert wh.redefine("silver", "prices", wanted) == 3
    got = wh.read("silver", "prices")
    assert got.dtypes == [("price", "decimal(10,2)"), ("name", "string"), ("notes", "string")]
    assert {tuple(r) for r in got.collect()} == {(Decimal("1.01"), "ann", None), (Decimal("-1.01"), "bob", None), (None, None, None)}

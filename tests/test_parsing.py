"""Parsing and rendering of the app's text fields, including odd values.

All values are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from splitbook.functions import parsing as P
from splitbook.functions import text as T
from splitbook.operators import bronze as B
from splitbook.sources import documents as D


def one(spark, col, rows, schema="t string"):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(col).collect()]


def test_entry_times(spark):
    got = one(
        spark,
        P.parse_entry_time(F.col("t")),
        [("9:05 AM - 2/9/24",), ("9:05 am - 2/9/24",), ("12:00 AM - 1/1/24",), ("9:05 PM - 31/2/24",),
         ("9:05 AM - 2/9/2024",), ("",), (None,), ("13:05 PM - 2/9/24",)],
    )
    assert got == [
        dt.datetime(2024, 9, 2, 9, 5), dt.datetime(2024, 9, 2, 9, 5), dt.datetime(2024, 1, 1, 0, 0), None, None, None, None, None,
    ]


def test_edit_times_need_upper_case_for_the_clock(spark):
    got = one(
        spark,
        P.parse_edit_time(F.col("t")),
        [("7:00 PM - 4/9/24",), ("4/9/24",), ("7:00 pm - 4/9/24",), ("",), ("4/9/2024",)],
    )
    assert got == [dt.datetime(2024, 9, 4, 19, 0), dt.datetime(2024, 9, 4, 0, 0), None, None, None]


def test_wall_clock_survives_a_daylight_saving_gap(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = one(spark, P.parse_entry_time(F.col("t")), [("2:30 AM - 10/3/24",), ("1:30 AM - 3/11/24",)])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 11, 3, 1, 30)]


def test_prices(spark):
    got = one(
        spark,
        P.parse_price(F.col("t")),
        [(" 12.345 ",), ("1,200",), ("₹300",), ("-40",), ("",), ("0",), ("123456789",), ("99999.994",)],
    )
    assert got == [Decimal("12.35"), None, None, Decimal("-40.00"), None, Decimal("0.00"), None, Decimal("99999.99")]


def test_admin_and_flags(spark):
    assert one(spark, P.parse_admin(F.col("t")), [("",), ("True",), ("yes",)]) == [False, True, None]
    assert one(spark, P.parse_flag(F.col("t")), [("",), ("True",)]) == [None, True]


def test_bronze_rendering(spark):
    row = [(
        "x" * 24, dt.datetime(2024, 1, 1), "9:05 AM - 2/9/24", "ann", "2/9/24", "mom's café ☕", None, False,
        ["ann", "o'neil"], "ann", [("a\nb", "10", "ann", None)], "90", "",
    )]
    df = spark.createDataFrame(row, D.EXPENSE_DOCS)
    r = B.render_documents(df, B.BRONZE_ENTRIES).collect()[0]
    assert r["items"] == "moms café ☕"
    assert r["notes"] == "" and r["owed_all"] == "" and r["updated_at"] == ""
    assert r["owed_by"] == '[ann, "oneil"]'
    assert r["previous_versions"] == r"[{items: a\nb, price: 10, paid_by: ann, edited_at: None}]"


def test_lists_are_python_literals(spark):
    texts = [
        "plain café दूध 😀", "", "a\nb\tc\rd", "back\\slash", "o'neil", 'say "hi"', 'o\'neil "jr"',
        "zero\u200bwidth\xa0space\x07\x7f\u2028 \U000e0001", None, "\\n", "'", '"',
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(B.text_literal(F.col("t"))).collect()] == [None if t is None else repr(t) for t in texts]
    rows = spark.createDataFrame([(texts, [(texts[6], None, "o'neil", texts[2])])], "owed_by array<string>, previous_versions array<struct<items string, price string, paid_by string, edited_at string>>")
    got = B.render_documents(rows, ("owed_by", "previous_versions")).first()
    assert got["owed_by"] == repr(texts).replace("'", "")
    assert got["previous_versions"] == r"""[{items: o\neil "jr", price: None, paid_by: "oneil", edited_at: a\nb\tc\rd}]"""


def test_missing_field_binds_as_empty(spark):
    df = spark.createDataFrame([("ann",)], "username string")
    r = B.render_documents(df, B.BRONZE_USERS).collect()[0]
    assert r.asDict() == {"admin": "", "user_created_at": "", "username": "ann"}


def test_participants_and_verbs(spark):
    got = one(spark, T.participants(F.col("t")), [("[ann, bob]",), ("",), ("[ann,ann ]",), (None,)])
    assert got == [["ann", "bob"], [""], ["ann", "ann"], None]
    got = one(spark, T.activity_verb(F.col("t")), [("created entry for x",), ("logout",), (None,), ("Created x",)])
    assert got == ["created", "", None, "Created"]


def test_subject_search_hits_inside_words(spark):
    got = one(spark, T.activity_subject(F.col("t")), [("created entry for Milk",), ("updated before for tea",), ("opened app",)])
    assert got == ["Milk", " for tea", "ned app"]


def test_tokens_and_categories(spark):
    got = one(spark, T.item_tokens(F.col("t")), [("Milk, bread & 2kg onion\nTAXI with rent and a",), ("  café + dosa / ok",)])
    assert got == [["milk", "bread", "2kg onion", "taxi", "rent"], ["café", "dosa"]]
    cats = one(spark, T.item_category(F.col("t")), [("2kg onion",), ("zepto order",), ("pizza and milk",), ("teapot",), ("cab",), ("rent",)])
    # Dictionary order wins over text order: milk (groceries) beats pizza (food delivery).
    assert cats == ["groceries", "online_groceries", "groceries", "other", "transport", "other"]


def test_parsing_works_without_an_explicit_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.unset("spark.sql.session.timeZone")
        got = one(spark, P.parse_entry_time(F.col("t")), [("9:05 AM - 2/9/24",)])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [dt.datetime(2024, 9, 2, 9, 5)]


def test_lists_of_plain_and_odd_names(spark):
    lists = [["ana", "bo li"], ["ana", None], ["x\n"], ["o'neil", 'a"b'], ["é", ""], [None], [""], [], None]
    rows = spark.createDataFrame([(i, names) for i, names in enumerate(lists)], "n int, owed_by array<string>")
    got = [r["owed_by"] for r in B.render_documents(rows, ("owed_by",), keep=("n",)).orderBy("n").collect()]
    assert got == ["[ana, bo li]", "[ana, None]", "[x\\n]", '["oneil", a"b]', "[é, ]", "[None]", "[]", "", ""]

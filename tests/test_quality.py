"""The rule engine against per-rule DuckDB counts, and the refresh gate."""

from __future__ import annotations

import re

import pytest

from splitbook.operators.sql import layers
from splitbook.plans import jobs

from .compare import duck

TABLE_CTE = {"SILVER_USERS": "s_users", "SILVER_ENTRIES": "s_entries", "SILVER_ACTIVITIES": "s_activities"}
RENAMED = {"updated_at": "entry_updated_at"}


def expected_result(con, rule) -> str | None:
    """What a rule should report, or None when it must not run."""
    if rule["active"] is not True or rule["target_schema"] != "SILVER" or rule["target_table"] not in TABLE_CTE:
        return None
    cte = TABLE_CTE[rule["target_table"]]
    cols = [RENAMED.get(c.strip().lower(), c.strip().lower()) for c in rule["target_column"].split(",")]
    def q(body):
        return con.sql(f"{layers()}\n{body}").fetchall()[0][0]

    if rule["range_check"]:
        conds = []
        if rule["lower_range"] is not None:
            conds.append(f"{cols[0]} < {rule['lower_range']}")
        if rule["upper_range"] is not None:
            conds.append(f"{cols[0]} > {rule['upper_range']}")
        n = q(f"SELECT count(*) FROM {cte} WHERE {' OR '.join(conds) or 'false'}")
        return "SUCCESS" if n == 0 else f"RANGE_VIOLATION ({n} records)"
    if rule["type"] == "NULL":
        n = q(f"SELECT count(*) FROM {cte} WHERE {cols[0]} IS NULL")
        return "SUCCESS" if n == 0 else f"NULL_VIOLATION ({n} records)"
    if rule["type"] == "UNIQUE":
        n = q(f"SELECT count(*) - count(DISTINCT {cols[0]}) FROM {cte}")
        return "SUCCESS" if n == 0 else f"UNIQUENESS_VIOLATION ({n} duplicates)"
    if rule["type"] == "DUPLICATE":
        keys = ", ".join(cols)
        n = q(f"SELECT count(*) FROM (SELECT {keys} FROM {cte} GROUP BY {keys} HAVING count(*) > 1)")
        return "SUCCESS" if n == 0 else f"DUPLICATE_ROWS ({n} groups)"
    return "UNSUPPORTED_CHECK_TYPE"


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def data(request):
    return request.getfixturevalue(request.param)


def test_rules_match_independent_counts(spark, data):
    con = duck(data)
    rules = [dict(zip([d[0] for d in con.description], r)) for r in con.execute("SELECT * FROM dq_rules").fetchall()]
    got = {r["id"]: r for r in jobs.dq_suite_job(spark, data).collect()}
    for rule in rules:
        want = expected_result(con, rule)
        if want is None:
            assert rule["id"] not in got, rule
            continue
        assert got[rule["id"]]["result"] == want, rule
        schema_table = f"silver.{rule['target_table'].lower()}.{rule['target_column']}"
        assert got[rule["id"]]["comments"] == f"{rule['type']} check on {schema_table}"
    times = {}
    for r in got.values():
        table = re.search(r"silver\.(\w+)\.", r["comments"]).group(1)
        times.setdefault(table, set()).add(r["execution_date"])
    assert all(len(v) == 1 for v in times.values())


def test_silver_refresh_gate(spark, sf001):
    summary = {r["target_table"]: r for r in jobs.silver_refresh_job(spark, sf001).collect()}
    suite = jobs.dq_suite_job(spark, sf001).collect()
    assert set(summary) == {"users", "entries", "activities"}
    for table in summary:
        mine = [r for r in suite if f"silver.silver_{table}." in r["comments"]]
        assert summary[table]["rules_run"] == len(mine)
        assert summary[table]["rules_failed"] == sum(r["result"] != "SUCCESS" for r in mine)
        assert summary[table]["passed"] == (summary[table]["rules_failed"] == 0)

"""Jobs that start from saved responses, checked against a plain-Python reading of the same bodies."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from countersnap.operators.retention import erase_accounts, revoked_accounts
from countersnap.plans import inputs, responses, retention
from countersnap.schema import REPORTED_SOURCES
from support import duck
from test_envelopes import _landed, _load, _reason, _responses

FOLDERS = ["small", "odd"]


def plain(value):
    return tuple(map(plain, value)) if isinstance(value, (list, tuple)) else value


def save_as_files(spark, folder, target):
    saved = inputs.envelopes(spark, folder).where("http_status = 200 and body is not null")
    saved = saved.select("response_id", F.unix_micros("fetched_at").alias("fetched_us"), "body")
    saved.write.partitionBy("response_id", "fetched_us").text(target)


@pytest.mark.parametrize("which", FOLDERS)
def test_files_become_a_history_with_every_member(spark, request, which, tmp_path):
    folder = request.getfixturevalue(which)
    save_as_files(spark, folder, f"{tmp_path}/saved")
    history = responses.files_to_history(spark, f"{tmp_path}/saved", str(tmp_path))
    rows = history.select(
        "response_id", "item_index", "id", "clientAccount", "status", "createdAt", "counters", "note", "ingestion_ts",
        F.substring("landing_key", 1, 8).alias("day"),
    )
    assert Counter(map(plain, rows.collect())) == Counter(_landed(folder))
    permissions = {
        (r["response_id"], i): p["permissions"]
        for r in _responses(folder) if _reason(r) is None
        for i, p in enumerate(json.loads(r["body"])["partnerships"]) if p.get("permissions")
    }
    assert ("permissions" in history.columns) == bool(permissions)
    if permissions:
        found = history.where("permissions is not null").select("response_id", "item_index", F.to_json("permissions"))
        assert {(r[0], r[1]): json.loads(r[2]) for r in found.collect()} == permissions
    assert history.where("landed_at is null").isEmpty()


def test_members_of_any_name_and_type_become_columns(spark, tmp_path):
    # Made-up elements whose further members clash with columns, differ in type, or hold no value.
    bodies = ['{"partnerships": [{"id": "a", "Note": "n", "landed_at": 3.0, "mixed": {"b c": 1}, "none": null}]}',
              '{"partnerships": [{"id": "b", "mixed": "text", "list": [1, 2.5], "a`b": true}]}']
    saved = spark.createDataFrame([(i, 200, b) for i, b in enumerate(bodies)], "response_id long, http_status int, body string")
    history = responses.responses_to_history(spark, saved.withColumn("fetched_at", F.current_timestamp()), str(tmp_path))
    rows = {r["id"]: r.asDict() for r in history.collect()}
    assert (rows["a"]["Note_"], rows["a"]["landed_at_"], json.loads(rows["a"]["mixed"])) == ("n", 3, {"b c": 1})
    assert rows["a"]["none"] is None and rows["b"]["mixed"] == "text" and rows["b"]["a`b"] is True
    assert [float(v) for v in rows["b"]["list"]] == [1, 2.5]


def _report(folder, as_of):
    """The daily report as client, date -> the instants and counters allowed (ties leave a choice)."""
    days = defaultdict(lambda: defaultdict(list))
    for _, _, _, account, _, _, counters, _, at, _ in _landed(folder):
        if account and account[1] is not None:
            days[account[1]][at.date()].append((at, counters))
    report = {}
    for client, by_day in days.items():
        chosen = {day: (min(at for at, _ in rows), rows) for day, rows in by_day.items()}
        if as_of not in by_day and as_of - timedelta(days=1) in by_day:
            rows = by_day[as_of - timedelta(days=1)]
            chosen[as_of] = (max(at for at, _ in rows), rows)
        for day, (instant, rows) in chosen.items():
            report[client, day] = {
                (instant, *[max((c[1] for c in counters or () if c and c[0] == s and c[1] is not None), default=None)
                            for s in REPORTED_SOURCES])
                for at, counters in rows if at == instant
            }
    return report


@pytest.mark.parametrize("which", FOLDERS)
def test_restored_rows_are_those_no_snapshot_covers(spark, request, which, tmp_path):
    folder = request.getfixturevalue(which)
    covered = set(duck(folder).execute(
        "select clientAccount.id, cast(ingestion_ts as date) from partner_snapshots "
        "where clientAccount.id is not null and clientAccount.tradeName is not null and ingestion_ts is not null").fetchall())
    expected = [r[:9] for r in _landed(folder) if r[3] and None not in r[3][:2] and (r[3][0], r[8].date()) not in covered]
    for _ in range(2):  # a second run restores nothing more
        got = map(plain, retention.restore_missing_snapshots(spark, folder, root=str(tmp_path / "landing")).collect())
        assert Counter(got) == Counter(expected)


@pytest.mark.parametrize("which", FOLDERS)
def test_erased_responses_land_the_same_other_rows(spark, request, which, tmp_path):
    folder = request.getfixturevalue(which)
    gone = {r[0] for r in revoked_accounts(inputs.snapshots(spark, folder), retention.PURGE_TIME, 30).collect()}
    got = {r["response_id"]: r for r in retention.erase_revoked_from_responses(spark, folder, root=str(tmp_path)).collect()}
    for r in _responses(folder):
        ok, value = _load(r["body"])
        after = got.pop(r["response_id"])
        assert after["fetched_at"] is not None and after["http_status"] == r["http_status"]
        if ok and isinstance(value, dict) and isinstance(value.get("partnerships"), list):
            kept = [p for p in value["partnerships"] if ((p or {}).get("clientAccount") or {}).get("id") not in gone]
            count = len(value["partnerships"]) - len(kept)
            assert after["removed"] == count
            assert after["body"] == r["body"] if not count else _load(after["body"])[1] == {**value, "partnerships": kept}
        else:
            named = r["body"] is not None and any(f'"{account}"' in r["body"] for account in gone if account)
            assert (after["body"], after["removed"]) == (None if named else r["body"], 0)
    assert not got


def test_erasing_handles_cut_off_bodies(spark):
    # Made-up responses; account "x" was revoked, "y" was not.
    bodies = {1: '{"partnerships": [{"clientAccount": {"id": "x"}}, {"clientAccount": {"id": "y"}, "n": 1.50}], "total": 2}',
              2: '{"partnerships": [{"clientAccount": {"id": "x"}}, {"clientAcc', 3: 'say "a" or x" "y"', 4: "x", 5: None, 6: '["x"]'}
    saved = spark.createDataFrame(list(bodies.items()), "response_id long, body string").withColumn("http_status", F.lit(500))
    out = erase_accounts(saved, spark.createDataFrame([("x",), ("",)], "account_id string"))
    got = {r["response_id"]: (r["body"], r["removed"]) for r in out.collect()}
    assert json.loads(got[1][0]) == {"partnerships": [{"clientAccount": {"id": "y"}, "n": 1.5}], "total": 2} and got[1][1] == 1
    assert {k: v for k, v in got.items() if k > 1} == {2: (None, 0), 3: (bodies[3], 0), 4: ("x", 0), 5: (None, 0), 6: (None, 0)}


def test_erasing_hands_python_few_bodies_at_once(spark):
    # Made-up response.
    saved = spark.createDataFrame([(1, '{"partnerships": []}', 200)], "response_id long, body string, http_status int")
    plan = erase_accounts(saved, spark.createDataFrame([("x",)], "account_id string"))._jdf.queryExecution().executedPlan()
    assert "BatchEvalPython" in plan.toString() and "ArrowEvalPython" not in plan.toString()

"""Envelope jobs checked against a plain-Python reading of the same saved responses."""

from __future__ import annotations

import json
from collections import Counter
from decimal import Decimal
from zoneinfo import ZoneInfo

import pandas as pd
import pytest

from countersnap.plans import envelopes as E

FOLDERS = ["small", "medium", "odd"]


def _responses(folder):
    return pd.read_parquet(f"{folder}/partner_envelopes.parquet").to_dict("records")


def _load(body):
    try:
        return True, json.loads(body, parse_float=Decimal)
    except (TypeError, ValueError):
        return False, None


def _reason(r):
    if r["http_status"] != 200:
        return "http_error"
    if r["body"] is None:
        return "invalid_json"
    ok, v = _load(r["body"])
    if not ok:
        return "invalid_json"
    if not isinstance(v, dict):
        return "not_object"
    if "partnerships" not in v:
        return "missing"
    p = v["partnerships"]
    if p is None:
        return "null"
    if not isinstance(p, list):
        return "not_array"
    if not p:
        return "empty"
    return None


def _utc(ts):
    return pd.Timestamp(ts).tz_convert("UTC").to_pydatetime().replace(tzinfo=None)


@pytest.mark.parametrize("which", FOLDERS)
def test_rejects_match_python(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = Counter(
        (r["response_id"], _reason(r), None if r["body"] is None else len(r["body"]))
        for r in _responses(folder)
        if _reason(r) is not None
    )
    got = Counter(
        (r["response_id"], r["reason"], r["body_chars"]) for r in E.envelope_rejects(spark, folder).collect()
    )
    assert got == expected


def _kind(x):
    if x is None:
        return "nulls"
    if isinstance(x, bool):
        return "others"
    if isinstance(x, int):
        return "integers"
    if isinstance(x, Decimal):
        return "decimals"
    return "others"


@pytest.mark.parametrize("which", FOLDERS)
def test_counter_type_drift_matches_python(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = {}
    for r in _responses(folder):
        if r["http_status"] != 200:
            continue
        ok, v = _load(r["body"])
        if not ok or not isinstance(v, dict) or not isinstance(v.get("partnerships"), list):
            continue
        kinds = Counter()
        for p in v["partnerships"]:
            if isinstance(p, dict) and isinstance(p.get("counters"), list):
                for c in p["counters"]:
                    if isinstance(c, dict) and "count" in c:
                        kinds[_kind(c["count"])] += 1
        if kinds["decimals"] or kinds["others"]:
            expected[r["response_id"]] = (kinds["integers"], kinds["decimals"], kinds["others"], kinds["nulls"])
    got = {
        r["response_id"]: (r["integers"], r["decimals"], r["others"], r["nulls"])
        for r in E.envelope_counter_type_drift(spark, folder).collect()
    }
    assert got == expected


@pytest.mark.parametrize("which", FOLDERS)
def test_field_drift_matches_python(spark, request, which):
    folder = request.getfixturevalue(which)
    elements, nulls, responses = Counter(), Counter(), {}
    for r in _responses(folder):
        if r["http_status"] != 200:
            continue
        ok, v = _load(r["body"])
        if not ok or not isinstance(v, dict) or not isinstance(v.get("partnerships"), list):
            continue
        month = _utc(r["fetched_at"]).date().replace(day=1)
        for p in v["partnerships"]:
            if not isinstance(p, dict):
                continue
            fields = list(p.items())
            if isinstance(p.get("clientAccount"), dict):
                fields += [(f"clientAccount.{k}", x) for k, x in p["clientAccount"].items()]
            for name, value in fields:
                elements[(name, month)] += 1
                nulls[(name, month)] += value is None
                responses.setdefault((name, month), set()).add(r["response_id"])
    expected = {k: (elements[k], nulls[k], len(responses[k])) for k in elements}
    got = {
        (r["field"], r["month"]): (r["elements"], r["null_values"], r["responses"])
        for r in E.envelope_field_drift(spark, folder).collect()
    }
    assert got == expected


def _count(x):
    """A count as landed: whole part of a number or of numeric text; booleans as 1 or 0."""
    if isinstance(x, bool):
        return int(x)
    if isinstance(x, (int, Decimal)):
        return int(x)
    if isinstance(x, str):
        try:
            return int(Decimal(x.strip()))
        except ArithmeticError:
            return None
    return None


def _landed(folder):
    madrid = ZoneInfo("Europe/Madrid")
    rows = []
    for r in _responses(folder):
        if _reason(r) is not None:
            continue
        _, v = _load(r["body"])
        fetched = pd.Timestamp(r["fetched_at"]).tz_convert("UTC").to_pydatetime()
        for i, p in enumerate(v["partnerships"]):
            p = p if isinstance(p, dict) else {}
            acc = p.get("clientAccount")
            acc = (
                tuple(acc.get(k) for k in ("id", "tradeName", "vatNumber", "countryCode"))
                if isinstance(acc, dict)
                else None
            )
            counters = p.get("counters")
            if isinstance(counters, list):
                counters = tuple(
                    (c.get("source"), _count(c.get("count"))) if isinstance(c, dict) else None for c in counters
                )
            else:
                counters = None
            rows.append(
                (
                    r["response_id"], i, p.get("id"), acc, p.get("status"), p.get("createdAt"), counters,
                    p.get("note"), fetched.replace(tzinfo=None),
                    fetched.astimezone(madrid).strftime("%Y%m%d"),
                )
            )
    return rows


def _spark_landed(df):
    out = []
    for r in df.collect():
        acc = None if r["clientAccount"] is None else tuple(r["clientAccount"])
        counters = None if r["counters"] is None else tuple(None if c is None else tuple(c) for c in r["counters"])
        out.append(
            (r["response_id"], r["item_index"], r["id"], acc, r["status"], r["createdAt"], counters, r["note"],
             r["ingestion_ts"], r["ingest_day"])
        )
    return out


@pytest.mark.parametrize("which", FOLDERS)
def test_ingest_lands_every_accepted_partnership_once(spark, request, which, tmp_path):
    folder = request.getfixturevalue(which)
    got = _spark_landed(E.ingest_partner_status(spark, folder, root=str(tmp_path / "landing")))
    assert Counter(got) == Counter(_landed(folder))


def test_ingest_rerun_lands_nothing_new(spark, small, tmp_path):
    root = str(tmp_path / "landing")
    first = E.ingest(spark, spark.read.parquet(f"{small}/partner_envelopes.parquet"), root)
    again = E.ingest(spark, spark.read.parquet(f"{small}/partner_envelopes.parquet"), root)
    assert first.count() > 0
    assert again.count() == 0
    landed = spark.read.parquet(root)
    assert landed.count() == landed.select("response_id", "item_index").distinct().count()


@pytest.mark.parametrize("which", ["small", "odd"])
def test_resume_after_stop_lands_each_batch_once(spark, request, which, tmp_path):
    folder = request.getfixturevalue(which)
    got = _spark_landed(E.ingest_resume_after_stop(spark, folder, root=str(tmp_path / "landing")))
    assert Counter(got) == Counter(_landed(folder))


ODD_BODIES = [
    # Made-up bodies: text or a second value after the object, single quotes, a number JSON lacks.
    ('{"partnerships": [{"id": "a"}]} ok', "invalid_json"),
    ('{"partnerships": [{"id": "a"}]}{"partnerships": []}', "invalid_json"),
    ('{"partnerships": [{"id": "a"}]},{}', "invalid_json"),
    ("{'partnerships': [{'id': 'a'}]}", "invalid_json"),
    ('{"partnerships": [{"id": NaN}]}', "invalid_json"),
    ("", "invalid_json"),
    (None, "invalid_json"),
    ("[1]", "not_object"),
    (' {"partnerships": [{"id": "a"}]}\n', None),
    ('{"partnerships": null, "partnerships": [{"id": "a", "id": "b", "x": {"y": 1, "y": 2}}]}', None),
    ('{"partnerships": [1], "partnerships": []}', "empty"),
    ('{"partnerships": [1], "partnerships": null}', "null"),
    ('{"total": 1, "total": 2}', "missing"),
]

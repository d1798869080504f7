"""Approximate, graph and model jobs checked against exact or brute-force answers."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pandas as pd
import pytest

from countersnap.plans import  names


def _snapshots(folder):
    return pd.read_parquet(f"{folder}/partner_snapshots.parquet")


def _utc_day(series):
    return pd.to_datetime(series, utc=True).dt.date


def _components(df):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owners = defaultdict(set)
    for acc in df["clientAccount"]:
        if acc is None or acc["id"] is None:
            continue
        parent.setdefault(acc["id"], acc["id"])
        if acc["vatNumber"] is not None:
            owners[("vat", acc["vatNumber"])].add(acc["id"])
        if acc["tradeName"]:
            owners[("name", acc["tradeName"])].add(acc["id"])
    for ids in owners.values():
        ids = sorted(ids)
        for other in ids[1:]:
            union(ids[0], other)
    comp = {a: find(a) for a in parent}
    sizes = Counter(comp.values())
    return {a: (c, sizes[c]) for a, c in comp.items()}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_identity_components_match_union_find(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = _components(_snapshots(folder))
    got = {r["account_id"]: (r["component"], r["size"]) for r in names.client_identity_components(spark, folder).collect()}
    assert got == expected

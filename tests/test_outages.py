"""Costs and lengths of outages, and groups of linked records, against plain Python."""

import datetime as dt
import random

import pytest
from storepulse.plans import students
from storepulse.sources.tables import  STUDENTS, read_table

HOUR = dt.timedelta(hours=1)


def groups_by_hand(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {x: find(x) for x in root}


def test_students_that_share_an_email_or_a_name(spark, sf001):
    # Documents made up for this test.
    odd = [("z1", " ANA  Lima", "a@x.de"), ("z2", "ana lima ", None), ("z3", None, "A@X.de"), ("z4", "", " "), ("z5", "  ", " "), ("z6", "Aná Lima", None), ("z7", None, None)]
    table = read_table(spark, sf001, "students").unionByName(spark.createDataFrame([(i, n, e, None, None) for i, n, e in odd], STUDENTS))
    links, first = [], {}
    for r in table.collect():
        name = " ".join(x for x in (r.name or "").lower().split(" ") if x)
        for value in (("e", (r.email or "").lower() if (r.email or "").strip(" ") else ""), ("n", name)):
            if value[1]:
                links.append((r["_id"], first.setdefault(value, r["_id"])))
    expected = groups_by_hand(links)
    sizes = {g: sum(x == g for x in expected.values()) for g in set(expected.values())}
    got = {r["_id"]: (r.group_id, r.n_students) for r in students.student_duplicate_groups(table).collect()}
    assert got == {i: (g, sizes[g]) for i, g in expected.items() if sizes[g] > 1}
    assert got["z1"] == got["z2"] == got["z3"] == ("z1", 3)

"""Student jobs against a plain sequential replay written independently in Python."""

from __future__ import annotations

import math
import re

import pytest

from storepulse.plans import students as S
from storepulse.sources.tables import read_table

HEX = re.compile(r"[0-9a-fA-F]{24}")
EMAIL = re.compile(r"(?!\.)[A-Za-z0-9._%+-]+(?<!\.)@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
NUMBER = re.compile(r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))")


def hex_id(v):
    return v is not None and HEX.fullmatch(v) is not None


def good_email(v):
    return v is not None and EMAIL.fullmatch(v) is not None


def norm_email(v):
    local, domain = v.split("@", 1)
    return local + "@" + domain.lower()


def gpa_value(v):
    t = v.strip(" \t\n\r\x0b\x0c")
    return float(t) if NUMBER.fullmatch(t) else None


def create_doc(r):
    """(errors, document or None) of a create request."""
    errs = []
    if r["student_id"] is not None and not hex_id(r["student_id"]):
        errs.append("bad_id")
    for f in ("name",):
        if r[f] is None:
            errs.append("missing_name")
    if r["email"] is None:
        errs.append("missing_email")
    elif not good_email(r["email"]):
        errs.append("bad_email")
    if r["course"] is None:
        errs.append("missing_course")
    g = None
    if r["gpa"] is None:
        errs.append("missing_gpa")
    else:
        g = gpa_value(r["gpa"])
        if g is None:
            errs.append("bad_gpa")
        elif g > 4.0:
            errs.append("gpa_over_4")
    if errs:
        return errs, None
    return errs, {"name": r["name"], "email": norm_email(r["email"]), "course": r["course"], "gpa": g}


def patch_body(r):
    if r["email"] is not None and not good_email(r["email"]):
        return None
    g = None
    if r["gpa"] is not None:
        g = gpa_value(r["gpa"])
        if g is None:
            return None
    return {
        "name": r["name"],
        "email": norm_email(r["email"]) if r["email"] is not None else None,
        "course": r["course"],
        "gpa": g,
    }


def same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def brute_replay(students, requests, order_by):
    coll = {s["_id"]: {f: s[f] for f in S.FIELDS} for s in students}
    supplied = {r["student_id"].lower() for r in requests if r["op"] == "create" and hex_id(r["student_id"])}
    taken = set(coll) | supplied
    by_id = {}
    for r in requests:
        by_id.setdefault(r["request_id"], r)
    reqs = list(by_id.values())
    key = (lambda r: r["request_id"]) if order_by == "request_id" else (lambda r: (r["received_at"], r["request_id"]))
    outcomes = {}
    generated = set()
    for r in sorted(reqs, key=key):
        op, sid = r["op"], r["student_id"]
        if op == "create":
            errs, doc = create_doc(r)
            if doc is None:
                outcomes[r["request_id"]] = "invalid"
                continue
            if sid is None:
                gid = next(p + format(r["request_id"] & (2**64 - 1), "016x") for p in (format(S.LAST_PREFIX - i, "08x") for i in range(100))
                           if p + format(r["request_id"] & (2**64 - 1), "016x") not in taken)
                generated.add(gid)
                _id = gid
            else:
                _id = sid.lower()
            if _id in coll:
                outcomes[r["request_id"]] = "duplicate_key"
            else:
                coll[_id] = doc
                outcomes[r["request_id"]] = "created"
        elif op == "read":
            outcomes[r["request_id"]] = "found" if sid in coll else "not_found"
        elif op == "delete":
            if sid in coll:
                del coll[sid]
                outcomes[r["request_id"]] = "deleted"
            else:
                outcomes[r["request_id"]] = "not_found"
        elif op == "update":
            body = patch_body(r)
            if body is None:
                outcomes[r["request_id"]] = "invalid"
            elif sid not in coll:
                outcomes[r["request_id"]] = "not_found"
            else:
                before = coll[sid]
                after = {f: body[f] if body[f] is not None else before[f] for f in S.FIELDS}
                changed = any(not same(after[f], before[f]) for f in S.FIELDS)
                coll[sid] = after
                outcomes[r["request_id"]] = "modified" if changed else "unchanged"
    return outcomes, coll


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return read_table(spark, sf001, "student_requests"), read_table(spark, sf001, "students")


@pytest.fixture(scope="module")
def py_tables(tables):
    req, st = tables
    return [r.asDict() for r in st.collect()], [r.asDict() for r in req.collect()]


def _doc_tuple(d):
    return tuple(("NaN" if isinstance(d[f], float) and math.isnan(d[f]) else d[f]) for f in S.FIELDS)


@pytest.mark.parametrize("order_by,split", [("request_id", 10**9), ("request_id", 25), ("received_at", 10**9), ("received_at", 25)])
def test_replay_equals_sequential(tables, py_tables, order_by, split):
    req, st = tables
    students, requests = py_tables
    exp_out, exp_coll = brute_replay(students, requests, order_by)
    outcomes, coll = S.replay_requests(req, st, order_by, rows_per_split=split)
    got_out = {r.request_id: r.outcome for r in outcomes.collect()}
    assert got_out == exp_out
    got_coll = {r["_id"]: _doc_tuple(r.asDict()) for r in coll.collect()}
    assert sorted(got_coll.items()) == sorted((k, _doc_tuple(v)) for k, v in exp_coll.items())


def test_single_operations(tables, py_tables):
    req, st = tables
    students, requests = py_tables
    stored = {s["_id"]: s for s in students}
    reqs = {r["request_id"]: r for r in requests}

    got = {r.request_id: (r.valid, list(r.errors)) for r in S.validate_student_creates(req).collect()}
    exp = {k: (not create_doc(r)[0], create_doc(r)[0]) for k, r in reqs.items() if r["op"] == "create"}
    assert got == exp

    got = {r.request_id: (r.found, r.message) for r in S.lookup_students(req, st).collect()}
    exp = {k: (r["student_id"] in stored, None if r["student_id"] in stored else f"Student {r['student_id']} not found")
           for k, r in reqs.items() if r["op"] == "read"}
    assert got == exp

    dels = sorted((k, r) for k, r in reqs.items() if r["op"] == "delete")
    alive, exp = set(stored), {}
    for k, r in dels:
        exp[k] = "deleted" if r["student_id"] in alive else "not_found"
        alive.discard(r["student_id"])
    assert {r.request_id: r.outcome for r in S.delete_students(req, st).collect()} == exp

    folded = {}
    for k, r in sorted(reqs.items()):
        if r["op"] == "update" and patch_body(r) is not None:
            b = patch_body(r)
            cur = folded.setdefault(r["student_id"], [0, {f: None for f in S.FIELDS}])
            cur[0] += 1
            for f in S.FIELDS:
                if b[f] is not None:
                    cur[1][f] = b[f]
    exp = {}
    for sid, (n, p) in folded.items():
        if sid not in stored:
            exp[sid] = ("not_found", n)
        else:
            merged = {f: p[f] if p[f] is not None else stored[sid][f] for f in S.FIELDS}
            exp[sid] = ("modified" if any(not same(merged[f], stored[sid][f]) for f in S.FIELDS) else "unchanged", n)
    assert {r.student_id: (r.outcome, r.n_patches) for r in S.patch_students(req, st).collect()} == exp


def test_ids_and_inserts(tables):
    req, st = tables
    ids = S.assign_student_ids(req, st)
    gen = [r._id for r in ids.where("source = 'generated'").collect()]
    assert len(gen) == len(set(gen)) > 0
    taken = {r._id for r in st.select("_id").collect()} | {r._id for r in ids.where("source = 'supplied'").collect()}
    assert not set(gen) & taken
    assert all(hex_id(g) and g == g.lower() for g in gen)
    assert sorted(map(tuple, ids.collect())) == sorted(map(tuple, S.assign_student_ids(req, st).collect()))
    ins = S.insert_students(req, st)
    created = [r._id for r in ins.where("outcome = 'created'").collect()]
    assert len(created) == len(set(created)) and not set(created) & {r._id for r in st.select("_id").collect()}


def test_collection_reports(spark, tables):
    import json

    _, st = tables
    top = S.list_students(st, 1000).collect()
    ids = sorted(r._id for r in st.collect())[:1000]
    assert [r._id for r in top] == ids and [r.position for r in top] == list(range(1, len(ids) + 1))
    for r in S.students_json(st).limit(500).collect():
        doc = json.loads(r.json)
        assert list(doc)[0] == "_id" and doc["_id"] == r._id
    dup = S.student_email_duplicates(st).collect()
    assert all(r.n_students >= 2 and len(r.ids) == r.n_students for r in dup)

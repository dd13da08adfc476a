"""Readers for CSV batches and exported collections, and the missing-key report."""

from __future__ import annotations

import json
import os
import tempfile

from storepulse.plans import students as S
from storepulse.sources.files import read_csv, read_documents
from storepulse.sources.tables import MENU_HOURS, STUDENTS, read_table


def test_csv_with_declared_schema_keeps_spaces_and_nulls(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "hours.csv")
    with open(path, "w") as fh:
        fh.write("store_id,day,start_time_local,end_time_local\n1,0, 9:30:00,17:00:00 \n2,6,,24:00:00\n")
    rows = sorted(map(tuple, read_csv(spark, path, MENU_HOURS).collect()))
    assert rows == [(1, 0, " 9:30:00", "17:00:00 "), (2, 6, None, "24:00:00")]
    inferred = {f.name: f.dataType.simpleString() for f in read_csv(spark, path).schema.fields}
    assert inferred["store_id"] == "int" and inferred["day"] == "int"


def test_documents_read_back_from_json_export(spark, sf001):
    st = read_table(spark, sf001, "students")
    folder = tempfile.mkdtemp(prefix="docs-")
    S.students_json(st).select("json").write.mode("overwrite").text(os.path.join(folder, "json"))
    back = read_documents(spark, os.path.join(folder, "json"), STUDENTS)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, st.collect()), key=str)
    # A document with an unknown field and a missing one, made up for the test.
    with open(os.path.join(folder, "extra.json"), "w") as fh:
        fh.write(json.dumps({"_id": "a" * 24, "name": "X", "nickname": "y"}) + "\n")
    one = read_documents(spark, os.path.join(folder, "extra.json"), STUDENTS).collect()[0]
    assert one.asDict() == {"_id": "a" * 24, "name": "X", "email": None, "course": None, "gpa": None}


def test_missing_keys_are_requests_matching_no_document(spark, sf001):
    req, st = read_table(spark, sf001, "student_requests"), read_table(spark, sf001, "students")
    stored = {r._id for r in st.select("_id").collect()}
    exp = {r.request_id for r in req.dropDuplicates(["request_id"]).collect()
           if r.op in ("read", "update", "delete") and r.student_id not in stored}
    got = S.missing_keys(req, st).collect()
    assert {r.request_id for r in got} == exp
    assert all(r.message == f"Student {r.student_id} not found" for r in got if r.student_id is not None)

"""The student collection: validated creates, lookups, patches, deletes and replay.

Requests arrive as a log (``student_requests``); the collection is a table
keyed by ``_id``.  Every operation is a batch job over the whole log:

* creates are validated against the document rules and given ids;
* reads, patches and deletes match the path id exactly;
* the full replay applies the log in order to the snapshot.

The replay never folds a key's requests one by one in a single task.  The
state of a document before any request is a function of earlier requests
that windows can carry forward: whether it exists is decided by the latest
create or delete before it, its base document by the first create after the
latest delete (or the snapshot), and each field by the latest non-null patch
since that base.  Those carries use the skew-splitting scans of
:mod:`storepulse.operators.ordered`, so a student drawing a large share of
the requests is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from storepulse.functions.documents import (
    GPA_CAP,
    errors_array,
    gpa_over_cap,
    is_good_email,
    is_hex_id,
    normalized_email,
    parse_gpa,
)
from storepulse.functions.instants import MICROS_PER_SECOND, epoch_micros, floor_to_hour
from storepulse.operators.groups import linked_groups
from storepulse.operators.ordered import DEFAULT_ROWS_PER_SPLIT, SPLIT, carry_last, split_hot_keys
from storepulse.session import shared_dir
from storepulse.sources.tables import STUDENTS

FIELDS = ["name", "email", "course", "gpa"]
DOC_COLUMNS = ["_id"] + FIELDS

# Generated ids begin with the greatest free prefix of eight hex digits.  Real ids
# begin with their creation time, so ids starting this high hardly ever occur.
LAST_PREFIX = 0xFFFFFFFF


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id (rows sharing a request_id are retried copies)."""
    return requests.dropDuplicates(["request_id"])


def not_found_message(student_id: Column | str) -> Column:
    c = F.col(student_id) if isinstance(student_id, str) else student_id
    return F.format_string("Student %s not found", c)


# --------------------------------------------------------------------------
# Ids
# --------------------------------------------------------------------------

def validate_student_ids(requests: DataFrame) -> DataFrame:
    """Every distinct non-null id text sent, whether it is a valid id and its normal form."""
    ids = requests.where(F.col("student_id").isNotNull()).groupBy("student_id").agg(
        F.countDistinct("request_id").alias("n_requests")
    )
    valid = is_hex_id("student_id")
    return ids.select(
        "student_id", valid.alias("valid"), F.when(valid, F.lower("student_id")).alias("normalized"), "n_requests"
    )


def assign_student_ids(requests: DataFrame, students: DataFrame, supplied_from: DataFrame | None = None) -> DataFrame:
    """The id each create request is stored under: supplied, invalid, or generated.

    A generated id is a prefix plus the request id in hex, so a rerun assigns it
    again; the greatest prefix whose id no stored document and no supplied id
    uses is chosen.  Supplied ids are taken from ``requests``, or
    from ``supplied_from`` (a wider log) when given.
    """
    creates = distinct_requests(requests).where(F.col("op") == "create").select("request_id", "student_id")
    source = (
        F.when(F.col("student_id").isNull(), "generated").when(is_hex_id("student_id"), "supplied").otherwise("invalid")
    )
    c = creates.withColumn("source", source)
    log = c if supplied_from is None else supplied_from.where(F.col("op") == "create").select("student_id")
    supplied = log.where(is_hex_id("student_id")).select(F.lower("student_id").alias("_id"))
    taken = students.select("_id").unionByName(supplied)
    suffix = F.lpad(F.lower(F.hex(F.col("request_id"))), 16, "0")
    wanted = c.where(F.col("source") == "generated").select("request_id", suffix.alias("_suffix"))
    used = (
        taken.where(is_hex_id("_id"))
        .select(F.substring("_id", 9, 16).alias("_suffix"), F.conv(F.substring("_id", 1, 8), 16, 10).cast("long").alias("_prefix"))
        .join(wanted.select("_suffix"), "_suffix", "left_semi")
        .distinct()
    )
    # Counting down from the last prefix, the n-th used one is in place only while none is free.
    nth = F.row_number().over(Window.partitionBy("_suffix").orderBy(F.desc("_prefix")))
    full = used.withColumn("_n", nth).where(F.col("_prefix") == LAST_PREFIX + 1 - F.col("_n")).groupBy("_suffix").agg(F.max("_n").alias("_n"))
    prefix = F.lpad(F.lower(F.hex(F.lit(LAST_PREFIX) - F.coalesce("_n", F.lit(0)))), 8, "0")
    chosen = wanted.join(full, "_suffix", "left").select("request_id", F.concat(prefix, "_suffix").alias("_generated"))
    return c.join(chosen, "request_id", "left").select(
        "request_id",
        "source",
        F.when(F.col("source") == "supplied", F.lower("student_id"))
        .when(F.col("source") == "generated", F.col("_generated"))
        .alias("_id"),
    )


# --------------------------------------------------------------------------
# Creates
# --------------------------------------------------------------------------

def validate_student_creates(requests: DataFrame) -> DataFrame:
    """Each create request checked against the document rules, with its errors in order."""
    c = distinct_requests(requests).where(F.col("op") == "create")
    gpa = parse_gpa("gpa")
    errors = errors_array(
        ("bad_id", F.col("student_id").isNotNull() & ~is_hex_id("student_id")),
        ("missing_name", F.col("name").isNull()),
        ("missing_email", F.col("email").isNull()),
        ("bad_email", F.col("email").isNotNull() & ~is_good_email("email")),
        ("missing_course", F.col("course").isNull()),
        ("missing_gpa", F.col("gpa").isNull()),
        ("bad_gpa", F.col("gpa").isNotNull() & gpa.isNull()),
        ("gpa_over_4", F.coalesce(gpa > F.lit(GPA_CAP), F.lit(False))),
    )
    checked = c.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)
    valid = F.col("valid")
    return checked.select(
        "request_id",
        "valid",
        "errors",
        F.when(valid & F.col("student_id").isNotNull(), F.lower("student_id")).alias("_id"),
        "name",
        F.when(valid, normalized_email("email")).alias("email"),
        "course",
        F.when(valid, gpa).alias("gpa"),
    )


def _creates_with_ids(requests: DataFrame, students: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    v = validate_student_creates(requests).drop("_id")
    if ids is None:
        ids = assign_student_ids(requests, students)
    return v.join(ids.select("request_id", "_id"), "request_id", "left").withColumn(
        "_id", F.when(F.col("valid"), F.col("_id"))
    )


def insert_students(requests: DataFrame, students: DataFrame) -> DataFrame:
    """Outcome of every create: created, invalid, or duplicate_key for a taken id.

    Among valid creates of one free id, the earliest request_id wins.
    """
    c = _creates_with_ids(requests, students)
    stored = students.select(F.col("_id").alias("_sid")).withColumn("_stored", F.lit(True))
    c = c.join(stored, c._id == stored._sid, "left").drop("_sid")
    fresh = c.where(F.col("valid") & F.col("_stored").isNull())
    first = fresh.groupBy("_id").agg(F.min("request_id").alias("_first"))
    c = c.join(first, "_id", "left")
    created = F.col("valid") & F.col("_stored").isNull() & (F.col("request_id") == F.col("_first"))
    outcome = F.when(~F.col("valid"), "invalid").when(created, "created").otherwise("duplicate_key")
    return c.select(
        "request_id",
        outcome.alias("outcome"),
        *[F.when(created, F.col(x)).alias(x) for x in DOC_COLUMNS],
    )


def collection_with_inserts(students: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The collection after :func:`insert_students`."""
    new = outcomes.where(F.col("outcome") == "created").select(*DOC_COLUMNS)
    return students.select(*DOC_COLUMNS).unionByName(new)


# --------------------------------------------------------------------------
# Reads, patches, deletes
# --------------------------------------------------------------------------

def _stored(students: DataFrame, prefix: str = "s_") -> DataFrame:
    return students.select(*[F.col(c).alias(prefix + c) for c in DOC_COLUMNS])


def lookup_students(requests: DataFrame, students: DataFrame) -> DataFrame:
    """Answer every read request from the snapshot by exact id."""
    reads = distinct_requests(requests).where(F.col("op") == "read").select("request_id", "student_id")
    s = _stored(students)
    j = reads.join(s, reads.student_id == s.s__id, "left")
    found = F.col("s__id").isNotNull()
    return j.select(
        "request_id",
        "student_id",
        found.alias("found"),
        *[F.col("s_" + f).alias(f) for f in FIELDS],
        F.when(~found, not_found_message("student_id")).alias("message"),
    )


def valid_updates(requests: DataFrame) -> DataFrame:
    """Update requests with a valid body, fields normalised; an invalid body is skipped."""
    u = distinct_requests(requests).where(F.col("op") == "update")
    gpa = parse_gpa("gpa")
    ok = (F.col("email").isNull() | is_good_email("email")) & (F.col("gpa").isNull() | gpa.isNotNull())
    return u.withColumn("_valid", ok).select(
        "request_id",
        "received_at",
        "student_id",
        "_valid",
        "name",
        F.when(F.col("email").isNotNull(), normalized_email("email")).alias("email"),
        "course",
        gpa.alias("gpa"),
    )


def patch_students(requests: DataFrame, students: DataFrame) -> DataFrame:
    """Fold all valid patches per id in request order and report each id's net result.

    The fold is an aggregate: for every field the non-null value of the
    latest request wins, which partial aggregation computes map-side.
    """
    u = valid_updates(requests).where(F.col("_valid"))
    folded = u.groupBy("student_id").agg(
        F.count("*").alias("n_patches"),
        *[
            F.max(F.when(F.col(f).isNotNull(), F.struct(F.col("request_id").alias("k"), F.col(f).alias("v")))).alias("_p_" + f)
            for f in FIELDS
        ],
    )
    s = _stored(students)
    j = folded.join(s, folded.student_id == s.s__id, "left")
    found = F.col("s__id").isNotNull()
    merged = {f: F.coalesce(F.col(f"_p_{f}.v"), F.col("s_" + f)) for f in FIELDS}
    changed = F.lit(False)
    for f in FIELDS:
        changed = changed | ~merged[f].eqNullSafe(F.col("s_" + f))
    outcome = F.when(~found, "not_found").when(changed, "modified").otherwise("unchanged")
    return j.select(
        "student_id",
        outcome.alias("outcome"),
        "n_patches",
        *[F.when(found, merged[f]).alias(f) for f in FIELDS],
        F.coalesce(F.when(found, merged["gpa"] > F.lit(GPA_CAP)), F.lit(False)).alias("over_cap"),
    )


def collection_with_patches(students: DataFrame, patched: DataFrame) -> DataFrame:
    """The collection after :func:`patch_students`."""
    p = patched.where(F.col("outcome") != "not_found").select(
        F.col("student_id").alias("_pid"), *[F.col(f).alias("_n_" + f) for f in FIELDS]
    )
    j = students.select(*DOC_COLUMNS).join(p, F.col("_id") == F.col("_pid"), "left")
    return j.select("_id", *[F.when(F.col("_pid").isNotNull(), F.col("_n_" + f)).otherwise(F.col(f)).alias(f) for f in FIELDS])


def delete_students(requests: DataFrame, students: DataFrame) -> DataFrame:
    """Outcome of every delete: the earliest matching request deletes, the rest find nothing."""
    d = distinct_requests(requests).where(F.col("op") == "delete").select("request_id", "student_id")
    s = students.select(F.col("_id").alias("_sid"))
    d = d.join(s, d.student_id == s._sid, "left")
    first = d.where(F.col("_sid").isNotNull()).groupBy("student_id").agg(F.min("request_id").alias("_first"))
    d = d.join(first, "student_id", "left")
    deleted = F.coalesce(F.col("request_id") == F.col("_first"), F.lit(False))
    return d.select(
        "request_id",
        "student_id",
        F.when(deleted, "deleted").otherwise("not_found").alias("outcome"),
        F.when(~deleted, not_found_message("student_id")).alias("message"),
    )


def collection_without_deleted(students: DataFrame, outcomes: DataFrame) -> DataFrame:
    gone = outcomes.where(F.col("outcome") == "deleted").select(F.col("student_id").alias("_id"))
    return students.select(*DOC_COLUMNS).join(gone, "_id", "left_anti")


def missing_keys(requests: DataFrame, students: DataFrame) -> DataFrame:
    """Reads, patches and deletes whose path id matches no stored document.

    Each is checked against the snapshot alone, as a batch of independent
    requests; the replay of the whole log decides outcomes in order instead.
    """
    r = distinct_requests(requests).where(F.col("op").isin("read", "update", "delete"))
    s = students.select(F.col("_id").alias("_sid"))
    miss = r.join(s, r.student_id == s._sid, "left_anti")
    return miss.select(
        "request_id", "op", "student_id", F.lit("not_found").alias("outcome"), not_found_message("student_id").alias("message")
    )


# --------------------------------------------------------------------------
# Collection reports
# --------------------------------------------------------------------------

def list_students(students: DataFrame, n: int = 1000) -> DataFrame:
    """The ``n`` documents with the smallest ids, in id order, numbered from 1.

    ``orderBy(...).limit(n)`` runs as a distributed top-k; only the ``n``
    survivors are numbered.
    """
    top = students.select(*DOC_COLUMNS).orderBy("_id").limit(n)
    return top.select(F.row_number().over(Window.orderBy("_id")).cast("int").alias("position"), *DOC_COLUMNS)


def students_json(students: DataFrame) -> DataFrame:
    """Each document as one compact JSON object (null fields left out), keyed by _id."""
    return students.select("_id", F.to_json(F.struct(*DOC_COLUMNS)).alias("json"))


def parse_collection(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents of an exported collection from its JSON lines (column ``value``), and the unreadable lines.

    A field absent from a document is null, other fields are dropped, and a gpa
    written as text is read as its number.  A line that is no JSON object or has
    no ``_id`` is returned with its raw text.
    """
    fields = ", ".join(f"{c} STRING" for c in [*DOC_COLUMNS, "_broken"])
    parsed = lines.select("value", F.from_json("value", fields, {"columnNameOfCorruptRecord": "_broken"}).alias("_d"))
    good = F.col("value").rlike(r"^\s*\{") & F.col("_d._broken").isNull() & F.col("_d._id").isNotNull()
    gpa = F.col("_d.gpa").try_cast("double").alias("gpa")
    documents = parsed.where(good).select(*[f"_d.{c}" for c in DOC_COLUMNS if c != "gpa"], gpa)
    return documents, parsed.where(~F.coalesce(good, F.lit(False))).select("value")


def restore_collection(spark: SparkSession, export: str, out: str) -> DataFrame:
    """Read an exported collection into the table ``out``; unreadable lines go beside it."""
    documents, unreadable = parse_collection(spark.read.text(export, lineSep="\n"))
    documents.write.parquet(f"{out}/students")
    unreadable.write.parquet(f"{out}/unreadable")
    return spark.read.schema(STUDENTS).parquet(f"{out}/students")


def invalid_stored_students(students: DataFrame) -> DataFrame:
    """Stored documents that break the document rules, with the rules they break."""
    errors = errors_array(
        ("missing_name", F.col("name").isNull()),
        ("missing_email", F.col("email").isNull()),
        ("bad_email", F.col("email").isNotNull() & ~is_good_email("email")),
        ("missing_course", F.col("course").isNull()),
        ("missing_gpa", F.col("gpa").isNull()),
        ("gpa_over_4", F.col("gpa").isNotNull() & gpa_over_cap("gpa")),
    )
    return students.select("_id", errors.alias("errors"), "gpa").where(F.size("errors") > 0)


def student_email_duplicates(students: DataFrame) -> DataFrame:
    """Email addresses (compared lower-cased) held by two or more students."""
    e = students.where(F.col("email").isNotNull()).select(F.lower("email").alias("email_lower"), "_id")
    g = e.groupBy("email_lower").agg(F.countDistinct("_id").alias("n_students"), F.sort_array(F.collect_set("_id")).alias("ids"))
    return g.where(F.col("n_students") >= 2)


def student_duplicate_groups(students: DataFrame) -> DataFrame:
    """Documents that share an email or a name, directly or through others, by group.

    Both are compared in lower case, names also without outer spaces and with inner runs
    of spaces read as one.  Null and blank values link nothing.
    """
    name = F.regexp_replace(F.trim(F.lower("name")), " +", " ")
    values = F.explode(F.array(F.struct(F.lit("email").alias("kind"), F.lower("email").alias("value")), F.struct(F.lit("name").alias("kind"), name.alias("value"))))
    held = students.select("_id", values.alias("v")).select("_id", "v.*").where(F.trim("value") != "")
    # The first holder of a value stands for it, so a value of n documents makes n links.
    first = held.groupBy("kind", "value").agg(F.min("_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    links = held.join(first, ["kind", "value"]).select(F.col("_id").alias("a"), F.col("first").alias("b"))
    groups = linked_groups(links).select(F.col("node").alias("_id"), F.col("root").alias("group_id"))
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("n_students"))
    return groups.join(sizes, "group_id").select("_id", "group_id", "n_students")


def course_enrollment_summary(students: DataFrame) -> DataFrame:
    """Per course text: students enrolled and their grade count, mean and range (NaN ignored)."""
    g = F.when(~F.isnan("gpa"), F.col("gpa"))
    return students.groupBy("course").agg(
        F.count("*").alias("n_students"),
        F.count(g).alias("n_gpa"),
        F.avg(g).alias("avg_gpa"),
        F.min(g).alias("min_gpa"),
        F.max(g).alias("max_gpa"),
    )


# --------------------------------------------------------------------------
# Replay of the whole log
# --------------------------------------------------------------------------

_FAR_FUTURE = "TIMESTAMP_NTZ'9999-12-31 23:59:59'"
_FAR_PAST = "TIMESTAMP_NTZ'0001-01-01 00:00:00'"
_MAX_ID = 9_223_372_036_854_775_807
_MIN_ID = -9_223_372_036_854_775_808


def _events(requests: DataFrame, students: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """All requests as events on a target id, with create documents and patch fields."""
    reqs = distinct_requests(requests)
    creates = _creates_with_ids(requests, students, ids).select(
        "request_id",
        "valid",
        F.col("_id").alias("target"),
        *[F.col(f).alias("c_" + f) for f in FIELDS],
    )
    updates = valid_updates(requests).select(
        "request_id", F.col("_valid").alias("u_valid"), *[F.col(f).alias("u_" + f) for f in FIELDS]
    )
    e = reqs.select("request_id", "received_at", "op", "student_id").join(creates, "request_id", "left").join(
        updates, "request_id", "left"
    )
    is_create = F.col("op") == "create"
    return e.select(
        "request_id",
        "received_at",
        "op",
        "student_id",
        F.when(is_create, F.col("target")).otherwise(F.col("student_id")).alias("target"),
        F.when(is_create, F.col("valid")).when(F.col("op") == "update", F.col("u_valid")).otherwise(True).alias("valid"),
        *[F.col("c_" + f) for f in FIELDS],
        *[F.col("u_" + f) for f in FIELDS],
    )


def score_requests(
    requests: DataFrame,
    students: DataFrame,
    order_by: str = "request_id",
    rows_per_split: int = DEFAULT_ROWS_PER_SPLIT,
    ids: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """All requests as events, and those with a target with their outcome and the document before them.

    The second table also has one closing event (op ``_end``) per document touched.
    """
    if order_by == "request_id":
        order = ["request_id"]
        split_on = F.col("request_id")
    elif order_by == "received_at":
        order = ["received_at", "request_id"]
        split_on = epoch_micros("received_at")
    else:
        raise ValueError("order_by must be 'request_id' or 'received_at'")

    events = _events(requests, students, ids)
    keyed = events.where(F.col("target").isNotNull())
    # One closing event per document touched: its "state before" is the final state.
    ends = keyed.select("target").distinct().select(
        F.lit(_MAX_ID).cast("long").alias("request_id"),
        F.expr(_FAR_FUTURE).alias("received_at"),
        F.lit("_end").alias("op"),
        F.lit(None).cast("string").alias("student_id"),
        "target",
        F.lit(True).alias("valid"),
        *[F.lit(None).cast(t).alias("c_" + f) for f, t in zip(FIELDS, ["string", "string", "string", "double"])],
        *[F.lit(None).cast(t).alias("u_" + f) for f, t in zip(FIELDS, ["string", "string", "string", "double"])],
    )
    ev = keyed.unionByName(ends)
    s = _stored(students)
    ev = ev.join(s, ev.target == s.s__id, "left").withColumn("_init", F.col("s__id").isNotNull())
    ev = ev.withColumn("_split_on", split_on)
    # Each carry reads its input three times; materialising the inputs keeps
    # the plans small and lets a lost executor resume from stored data.
    shared_dir(requests.sparkSession)
    ev = ev.checkpoint()

    pos = F.struct(*order)
    is_create = (F.col("op") == "create") & F.col("valid")
    is_delete = F.col("op") == "delete"
    ev = ev.withColumn("_setkind", F.when(is_create, "C").when(is_delete, "D")).withColumn(
        "_delpos", F.when(is_delete, pos)
    )
    ev = carry_last(ev, ["target"], order, ["_setkind", "_delpos"], "_split_on", inclusive=False,
                    rows_per_split=rows_per_split)
    sentinel = F.struct(
        *[(F.expr(_FAR_PAST) if c == "received_at" else F.lit(_MIN_ID).cast("long")).alias(c) for c in order]
    )
    ev = ev.withColumn("_present", F.when(F.col("last__setkind").isNull(), F.col("_init")).otherwise(
        F.col("last__setkind") == "C"
    )).withColumn("_epoch", F.coalesce(F.col("last__delpos"), sentinel)).checkpoint()

    # Base document of each (target, epoch): the snapshot when nothing was
    # deleted yet and the document was stored, else the epoch's first create.
    first_create = ev.where(is_create).groupBy("target", "_epoch").agg(
        F.min(F.struct(pos.alias("p"), *[F.col("c_" + f).alias(f) for f in FIELDS])).alias("_fc")
    )
    ev = ev.join(first_create, ["target", "_epoch"], "left")
    from_snapshot = (F.col("_epoch") == sentinel) & F.col("_init")
    ev = ev.withColumn("_base_pos", F.when(from_snapshot, sentinel).otherwise(F.col("_fc.p")))
    for f in FIELDS:
        ev = ev.withColumn("_base_" + f, F.when(from_snapshot, F.col("s_" + f)).otherwise(F.col(f"_fc.{f}")))
        ev = ev.withColumn(
            "_uf_" + f,
            F.when(
                (F.col("op") == "update") & F.col("valid") & (pos > F.col("_base_pos")),
                F.col("u_" + f),
            ),
        )
    ev = carry_last(ev.checkpoint(), ["target", "_epoch"], order, ["_uf_" + f for f in FIELDS], "_split_on",
                    inclusive=False, rows_per_split=rows_per_split)
    for f in FIELDS:
        ev = ev.withColumn("_before_" + f, F.coalesce(F.col("last__uf_" + f), F.col("_base_" + f)))

    present = F.col("_present")
    changed = F.lit(False)
    for f in FIELDS:
        after = F.coalesce(F.col("u_" + f), F.col("_before_" + f))
        changed = changed | ~after.eqNullSafe(F.col("_before_" + f))
    op = F.col("op")
    outcome = (
        F.when(op == "create", F.when(present, "duplicate_key").otherwise("created"))
        .when(op == "delete", F.when(present, "deleted").otherwise("not_found"))
        .when(op == "read", F.when(present, "found").otherwise("not_found"))
        .when(op == "update", F.when(~F.col("valid"), "invalid").when(~present, "not_found")
              .when(changed, "modified").otherwise("unchanged"))
    )
    return events, ev.withColumn("outcome", outcome)


def replay_requests(
    requests: DataFrame,
    students: DataFrame,
    order_by: str = "request_id",
    rows_per_split: int = DEFAULT_ROWS_PER_SPLIT,
    ids: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Apply the whole log in order; return (outcome per request, final collection).

    ``order_by`` is ``"request_id"`` or ``"received_at"`` (then request_id).
    ``ids`` (request_id, _id) fixes the ids of creates, as assigned earlier;
    without it they are assigned with :func:`assign_student_ids`.
    """
    events, scored = score_requests(requests, students, order_by, rows_per_split, ids)
    present, op = F.col("_present"), F.col("op")
    final_docs = scored.where((op == "_end") & present).select(
        F.col("target").alias("_id"), *[F.col("_before_" + f).alias(f) for f in FIELDS]
    )
    touched = events.where(F.col("target").isNotNull()).select(F.col("target").alias("_id")).distinct()
    untouched = students.select(*DOC_COLUMNS).join(touched, "_id", "left_anti")
    collection = untouched.unionByName(final_docs)

    keyed_outcomes = scored.where(op != "_end").select("request_id", "op", "outcome", "target", "student_id")
    unkeyed = events.where(F.col("target").isNull()).select(
        "request_id",
        "op",
        F.when((op == "create") | ((op == "update") & ~F.col("valid")), "invalid").otherwise("not_found").alias("outcome"),
        "target",
        "student_id",
    )
    outcomes = keyed_outcomes.unionByName(unkeyed).select(
        "request_id",
        "op",
        "outcome",
        F.when(op == "create", F.col("target")).otherwise(F.col("student_id")).alias("student_id"),
        F.when(F.col("outcome") == "not_found", not_found_message("student_id")).alias("message"),
    )
    return outcomes, collection


def apply_student_requests(
    requests: DataFrame, students: DataFrame, order_by: str = "request_id", rows_per_split: int = DEFAULT_ROWS_PER_SPLIT
) -> DataFrame:
    """The collection after replaying the whole log in order."""
    return replay_requests(requests, students, order_by, rows_per_split)[1]


def student_request_outcomes(
    requests: DataFrame, students: DataFrame, order_by: str = "request_id", rows_per_split: int = DEFAULT_ROWS_PER_SPLIT
) -> DataFrame:
    """Every request's outcome as the replay decides it."""
    return replay_requests(requests, students, order_by, rows_per_split)[0]


def student_request_latency(requests: DataFrame, rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Per operation and hour of arrival, how far requests arrive behind later-issued ones.

    A request's delay is the time since the earliest arrival among all requests with a
    greater id.  That is a minimum over the rest of the log: the log is cut into ranges of
    ids, each range is scanned on its own, and one row per range stands for all later ones.
    """
    log = distinct_requests(requests).select("request_id", "op", "received_at", F.lit(0).alias("log"))
    ranged = split_hot_keys(log, ["log"], "request_id", rows_per_split)
    inside = Window.partitionBy(SPLIT).orderBy(F.desc("request_id")).rowsBetween(Window.unboundedPreceding, -1)
    # One row per range of ``rows_per_split`` requests.
    after = Window.orderBy(F.desc(SPLIT)).rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy(SPLIT).agg(F.min("received_at").alias("first")).select(SPLIT, F.min("first").over(after).alias("beyond"))
    rows = ranged.withColumn("near", F.min("received_at").over(inside)).join(ranges, SPLIT)
    micros = epoch_micros("received_at") - epoch_micros(F.least("near", "beyond"))
    delays = rows.select("op", floor_to_hour("received_at").alias("hour_start"), F.greatest(F.coalesce(micros, F.lit(0)), F.lit(0)).alias("delay"))
    # Equal delays, most of them 0, are counted before they are ranked.
    counts = delays.groupBy("op", "hour_start", "delay").agg(F.count("*").alias("n"))
    group = Window.partitionBy("op", "hour_start")
    counts = counts.withColumn("upto", F.sum("n").over(group.orderBy("delay"))).withColumn("all", F.sum("n").over(group))
    second = float(MICROS_PER_SECOND)
    return counts.groupBy("op", "hour_start").agg(
        F.sum("n").alias("n_requests"),
        F.coalesce(F.sum(F.when(F.col("delay") > 0, F.col("n"))), F.lit(0)).alias("n_late"),
        (F.sum(F.col("delay") * F.col("n")) / F.sum("n") / second).alias("mean_delay_s"),
        (F.min(F.when(F.col("upto") * 100 >= F.col("all") * 99, F.col("delay"))) / second).alias("p99_delay_s"),
        (F.max("delay") / second).alias("max_delay_s"),
    )

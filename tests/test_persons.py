"""Jobs that merge, erase, release and report persons, against plain Python versions on the small tables."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from batchflow.plans import persons, privacy
from batchflow.plans.common import current_results, valid_results
from batchflow.plans.roster import student_identity_resolution
from tests.conftest import assert_same_rows

FOLDERS = pytest.mark.parametrize("folder", ["tiny", "odd"])


def rows_of(base, name) -> list[dict]:
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


@FOLDERS
def test_master_records(spark, request, folder):
    base = request.getfixturevalue(folder)
    group = {r.student_id: r.group_id for r in student_identity_resolution(spark, base).collect()}
    ids, latest = defaultdict(set), defaultdict(dict)
    for r in rows_of(base, "students"):
        if r["student_id"] is None:
            continue
        g = group[r["student_id"]]
        ids[g].add(r["student_id"])
        for c in persons.PERSON_COLUMNS:
            if r[c] is not None and r[c].strip():
                latest[g][c] = max(latest[g].get(c, (r["updated_at"], r[c])), (r["updated_at"], r[c]))
    counts = {}
    for name, key in (("scores", "score_id"), ("attendance", "scan_id")):
        seen = defaultdict(set)
        for r in rows_of(base, name):
            seen[group.get(r["student_id"])].add(r[key])
        counts[name] = seen
    want = [(g, sorted(i), *[latest[g].get(c, (None, None))[1] for c in persons.PERSON_COLUMNS], len(counts["scores"][g]), len(counts["attendance"][g])) for g, i in ids.items()]
    assert_same_rows(persons.student_master_records(spark, base).collect(), want)


def test_rekeying_keeps_every_row(spark):
    """Made-up scans of two roster ids of one person, an unknown id and no id, some of them repeated."""
    scans = spark.createDataFrame([("a", 2, 7), ("b", 1, 7), ("b", 1, 7), ("c", 9, 7), ("d", None, 7)], "scan string, student_id long, _group int")
    known = spark.createDataFrame([(1, 1), (2, 1)], "student_id long, group_id long")
    got = persons.rekeyed(scans, known)
    assert got.columns == ["scan", "group_id", "_group"]
    assert_same_rows(got.collect(), [("a", 1, 7), ("b", 1, 7), ("b", 1, 7), ("c", 9, 7), ("d", None, 7)])


@FOLDERS
def test_report_cards(spark, request, folder):
    base = request.getfixturevalue(folder)
    names = {}
    for r in rows_of(base, "students"):
        names[r["student_id"]] = max(names.get(r["student_id"], (r["updated_at"], False, "")), (r["updated_at"], r["name"] is not None, r["name"] or ""))
    terms = rows_of(base, "terms")
    scans = defaultdict(lambda: defaultdict(set))
    for r in rows_of(base, "attendance"):
        for t in terms:
            if t["starts_at"] <= r["scanned_at"] < t["ends_at"]:
                seen, kind = scans[r["student_id"], t["term"]], (r["kind"] or "").strip(" ").lower()
                seen["all"].add(r["scan_id"])
                seen[kind].add(r["scan_id"])
    subjects = defaultdict(lambda: defaultdict(list))
    for r in current_results(spark.read.parquet(f"{base}/scores.parquet")).collect():
        if r.student_id is not None:
            subjects[r.student_id, r.term][r.subject].append((r.taken_at, r.score_id, r.pct, r.comment))
    want = []
    for (student, term), found in subjects.items():
        entries = []
        for subject, results in sorted(found.items()):
            valid = [pct for _, _, pct, _ in results if pct is not None]
            comments = [c for _, _, _, c in sorted(results, key=lambda x: x[:2]) if c is not None]
            entries.append((subject, len(results), sum(valid) / len(valid) if valid else None, comments))
        seen, name = scans[student, term], names.get(student, (None, False, None))
        want.append((student, term, name[2] if name[1] else None, entries, *[len(seen[k]) for k in ("all", "absent", "late")]))
    assert_same_rows(persons.report_cards(spark, base).collect(), want)


@FOLDERS
def test_erasure_leaves_all_else_unchanged(spark, request, scratch, folder):
    base = request.getfixturevalue(folder)
    latest = defaultdict(list)
    for r in rows_of(base, "students"):
        latest[r["student_id"]].append((r["updated_at"], r["withdrew"]))
    gone = {s for s, v in latest.items() if s not in (None, 1) and any(w == 1 and at == max(v, key=lambda x: x[0])[0] for at, w in v)}

    def erased(name, r) -> bool:
        if name != "export_lines":
            return r["student_id"] in gone
        first = r["line"].removesuffix("\r").split(",")[0]
        first = first[1:-1] if len(first) > 1 and first[0] == first[-1] == '"' else first
        return r["line_no"] > 1 and bool(re.fullmatch("[+-]?[0-9]+", first)) and int(first) in gone

    report = {r["table"]: (r.rows_erased, r.rows_kept) for r in privacy.erase_students(spark, base, f"{scratch}/kept").collect()}
    assert gone and set(report) == set(privacy.ERASED_TABLES)
    for name in privacy.ERASED_TABLES:
        before, after = rows_of(base, name), spark.read.parquet(f"{scratch}/kept/{name}.parquet")
        kept = [tuple(r.values()) for r in before if not erased(name, r)]
        assert Counter(map(repr, kept)) == Counter(repr(tuple(r)) for r in after.collect())
        assert report[name] == (len(before) - len(kept), len(kept))
    again = privacy.erase_students(spark, f"{scratch}/kept", f"{scratch}/again").collect()
    assert all(r.rows_erased == 0 and r.rows_kept == report[r["table"]][1] for r in again)


@FOLDERS
def test_research_release(spark, request, folder):
    base = request.getfixturevalue(folder)
    scores, students = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("scores", "students"))
    for smallest in (2, 5):
        released = privacy.release_results(scores, students, b"made-up test key", smallest).collect()
        persons_of, of = defaultdict(set), {}
        for r in released:
            persons_of[r.class_key, r.age].add(r.pseudonym)
            assert of.setdefault(r.pseudonym, (r.class_key, r.age)) == (r.class_key, r.age)
        assert all(len(p) >= smallest for p in persons_of.values())
        # What is left out belongs to small groups or to nobody on the roster.
        typed = students.select("student_id", "updated_at", privacy.class_key("class").alias("c"), privacy.parse_int_part("age").alias("a")).collect()
        latest = {}
        for r in typed:
            rank = (r.updated_at, r.c is not None, r.c or "", r.a is not None, r.a or 0)
            latest[r.student_id] = max(latest.get(r.student_id, (rank, r.c, r.a)), (rank, r.c, r.a), key=lambda x: x[0])
        results = valid_results(scores, ["student_id", "subject", "term", "pct"]).collect()
        examined = {r.student_id for r in results if r.student_id is not None and r.student_id in latest}
        sizes = Counter(latest[s][1:] for s in examined)
        want = [(*latest[r.student_id][1:], r.subject, r.term, r.pct) for r in results if r.student_id in examined and sizes[latest[r.student_id][1:]] >= smallest]
        assert_same_rows([tuple(r)[1:] for r in released], want)


def test_pseudonyms_need_the_key(spark):
    ids = spark.range(50)
    first, again, other = ([r[0] for r in ids.select(privacy.pseudonyms(F.col("id"), key)).collect()] for key in (b"a", b"a", b"b"))
    assert first == again and len(set(first)) == 50 and not set(first) & set(other)
    assert "secret-key" not in ids.select(privacy.pseudonyms(F.col("id"), b"secret-key"))._jdf.queryExecution().toString()

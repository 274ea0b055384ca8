"""Jobs whose result SQL cannot state are checked against plain-Python versions,
bounds, round trips or held-out accuracy on the small tables."""

from __future__ import annotations

import csv
import io
import json
import math
import unicodedata
from collections import Counter, defaultdict
from datetime import timedelta

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from batchflow.plans import attendance, learning, quality, results, roster, user_functions
from batchflow.plans.common import current_students, valid_results
from tests.conftest import assert_same_rows


def table(base, name) -> pd.DataFrame:
    return pq.read_table(f"{base}/{name}.parquet").to_pandas()


def _nn(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT else v


def _py_fields(line: str):
    """CSV split of one line by Python's csv module, for comparison."""
    return next(csv.reader(io.StringIO(line), skipinitialspace=False))


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_export_ingest_and_quarantine_cover_every_line(spark, request, folder):
    base = request.getfixturevalue(folder)
    lines = table(base, "export_lines")
    good, bad = [], []
    for r in lines.itertuples():
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        if r.line_no <= 1 or text == "":
            continue
        fields = _py_fields(text)
        first = fields[0]
        body = first[1:] if first[:1] in "+-" else first
        ok_id = body.isascii() and body.isdigit() and -2**63 <= int(first) < 2**63
        if len(fields) != 5:
            bad.append((r.file, r.line_no, text, "field_count"))
        elif not ok_id:
            bad.append((r.file, r.line_no, text, "bad_id"))
        else:
            good.append((r.file, r.line_no, int(first), *[f if f != "" else None for f in fields[1:]]))
    assert_same_rows(roster.roster_csv_ingest(spark, base).collect(), good)
    assert_same_rows(roster.roster_csv_quarantine(spark, base).collect(), bad)


def test_name_keys_follow_unicode_rules(spark, tiny):
    got = roster.name_normalize(spark, tiny).collect()
    s = table(tiny, "students")[["student_id", "name", "email"]].drop_duplicates()
    want = []
    for r in s.itertuples():
        name, email = _nn(r.name), _nn(r.email)
        key = " ".join(unicodedata.normalize("NFC", name).split()).lower() if name else None
        key = key or None
        init = "".join(w[0].upper() for w in key.split(" ")) if key else None
        import hashlib
        h = hashlib.sha256(email.strip().lower().encode()).hexdigest() if email is not None else None
        want.append((r.student_id, name, email, key, init, h))
    assert_same_rows(got, want)


def test_identity_groups_match_union_find(spark, small):
    got = {r["student_id"]: (r["group_id"], r["group_size"]) for r in
           roster.student_identity_resolution(spark, small).collect()}
    s = table(small, "students")
    parent = {i: i for i in s["student_id"].dropna().astype(int)}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    keys = defaultdict(set)
    for r in s.itertuples():
        if isinstance(r.email, str):
            keys[("e", r.email.strip().lower())].add(r.student_id)
        if isinstance(r.name, str) and r.enrolled_at is not pd.NaT and not pd.isna(r.enrolled_at):
            k = " ".join(unicodedata.normalize("NFC", r.name).split()).lower()
            if k:
                keys[("n", k, r.enrolled_at)].add(r.student_id)
    for ids in keys.values():
        ids = sorted(ids)
        for i in ids[1:]:
            union(ids[0], i)
    comp = {i: find(i) for i in parent}
    size = Counter(comp.values())
    assert got == {i: (c, size[c]) for i, c in comp.items()}


def test_heavy_badges_within_bounds(spark, small):
    got = {r["student_id"]: r["approx_scans"] for r in attendance.heavy_badges_approx(spark, small).collect()}
    a = table(small, "attendance")
    d = a[a.student_id.notna()][["scan_id", "student_id"]].drop_duplicates()
    total = d.scan_id.nunique()
    c = d.groupby("student_id").size()
    for sid, n in c.items():
        if n > 0.01 * total:
            assert sid in got
        if n < 0.009 * total:
            assert sid not in got
    for sid, n in got.items():
        assert abs(n - c[sid]) <= 0.001 * total
    assert 1 in got


def test_daily_badge_estimates_within_error(spark, small):
    rows = attendance.daily_badges_approx(spark, small).collect()
    errs = [abs(r["approx_students"] - r["exact_students"]) / r["exact_students"] for r in rows]
    assert all(e <= 0.15 for e in errs)
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)
    a = table(small, "attendance")
    exact = a[a.student_id.notna()].groupby(a.scanned_at.dt.date).student_id.nunique()
    assert {r["day"]: r["exact_students"] for r in rows if r["exact_students"]} == {
        k: v for k, v in exact.items() if v}


def test_quartiles_are_close_in_rank(spark, small):
    v = valid_results(spark.read.parquet(f"{small}/scores.parquet")).toPandas()
    for r in results.subject_quantiles_approx(spark, small).collect():
        vals = sorted(v[v.subject == r["subject"]].pct)
        n = len(vals)
        assert r["n"] == n
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            x = r[name]
            assert x in vals
            lo, hi = vals.index(x), n - vals[::-1].index(x)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_stratified_sample_bounds(spark, small):
    got = roster.class_stratified_sample(spark, small).collect()
    pop = current_students(spark.read.parquet(f"{small}/students.parquet")).toPandas()
    ids = [r["student_id"] for r in got]
    assert len(ids) == len(set(ids)) and set(ids) <= set(pop.student_id)
    from batchflow.functions import class_key
    keyed = current_students(spark.read.parquet(f"{small}/students.parquet")).select(
        "student_id", class_key("class").alias("k")).toPandas()
    n = Counter(keyed.k.where(keyed.k.notna(), None))
    k = Counter(r["class_key"] for r in got)
    for stratum, size in n.items():
        assert abs(k.get(stratum, 0) - 0.1 * size) <= 4 * math.sqrt(0.09 * size) + 1


def test_payload_parse_matches_python_json(spark, odd):
    got = attendance.attendance_json_ingest(spark, odd).collect()
    a = table(odd, "attendance")
    want = []
    for r in a.itertuples():
        obj = None
        if isinstance(r.payload, str):
            try:
                obj = json.loads(r.payload)
            except ValueError:
                obj = None
        ok = isinstance(obj, dict)
        o = obj if ok else {}
        b = o.get("battery")
        battery = int(b) if (isinstance(b, int) and not isinstance(b, bool)) or (
            isinstance(b, str) and b.isascii() and b.isdigit()) else None
        t = o.get("temp_c")
        temp = float(t) if isinstance(t, (int, float)) and not isinstance(t, bool) else None
        tags = o.get("tags")
        dev, note = o.get("device"), o.get("note")
        want.append((r.scan_id, _nn(r.student_id), r.scanned_at.to_pydatetime(), ok,
                     dev if ok else None, battery if ok else None, temp if ok else None,
                     tuple(tags) if ok and tags is not None else None, note if ok else None))
    assert_same_rows(got, want)


def test_comment_words_match_python_split(spark, tiny):
    got = user_functions.comment_words(spark, tiny).collect()
    cur = results.current_results(spark.read.parquet(f"{tiny}/scores.parquet")).select(
        "score_id", "comment").where("comment is not null").collect()
    want = [(r["score_id"], i, w.lower()) for r in cur for i, w in enumerate(r["comment"].split(), 1)]
    assert_same_rows(got, want)


def test_absence_streaks_match_python(spark, small):
    got = attendance.absence_streaks(spark, small).collect()
    a = table(small, "attendance")
    k = a.kind.str.strip().str.lower()
    a = a[(k == "absent") & a.student_id.notna() & (a.student_id != 1)]
    want = []
    for sid, g in a.groupby("student_id"):
        days = sorted(set(g.scanned_at.dt.date))
        run = [days[0]]
        for d in days[1:]:
            prev = run[-1]
            nxt = prev + timedelta(days=3 if prev.weekday() == 4 else (2 if prev.weekday() == 5 else 1))
            if d == nxt:
                run.append(d)
            else:
                if len(run) >= 2:
                    want.append((int(sid), run[0], run[-1], len(run)))
                run = [d]
        if len(run) >= 2:
            want.append((int(sid), run[0], run[-1], len(run)))
    assert_same_rows(got, want)


def test_subject_map_matches_pandas(spark, tiny):
    got = results.student_subject_map(spark, tiny).collect()
    v = valid_results(spark.read.parquet(f"{tiny}/scores.parquet")).where("student_id is not null").toPandas()
    want = []
    for sid, g in v.groupby("student_id"):
        means = g.groupby("subject").pct.mean()
        best = sorted(means.items(), key=lambda kv: (-kv[1], kv[0]))[0]
        want.append((sid, dict(means.items()), (best[0], best[1])))
    assert_same_rows(got, want)


def test_risk_report_matches_pandas(spark, tiny):
    got = attendance.student_risk_report(spark, tiny).collect()
    cur = current_students(spark.read.parquet(f"{tiny}/students.parquet")).toPandas()
    a = table(tiny, "attendance").sort_values("received_at").drop_duplicates("scan_id")
    a["k"] = a.kind.str.strip().str.lower()
    v = valid_results(spark.read.parquet(f"{tiny}/scores.parquet")).toPandas()
    want = []
    for sid in cur.student_id:
        if sid == 1:
            continue
        s = a[a.student_id == sid]
        n = len(s)
        ar = (s.k == "absent").sum() / n if n else None
        lr = (s.k == "late").sum() / n if n else None
        p = v[v.student_id == sid].pct
        avg = p.mean() if len(p) else None
        flags = [x for x in (None if ar is None else ar > 0.1, None if avg is None else avg < 60)]
        risk = True if True in flags else (False if flags == [False, False] else None)
        want.append((sid, n, ar, lr, avg, risk))
    assert_same_rows(got, want)


def test_union_distinct_matches_python(spark, tiny):
    got = roster.roster_union_distinct(spark, tiny).collect()
    exported = {tuple(r) for r in roster.roster_csv_ingest(spark, tiny).select(
        "student_id", "name", "class", "age", "email").collect()}
    s = table(tiny, "students")
    cols = s[["student_id", "name", "class", "age", "email"]].itertuples(index=False, name=None)
    listed = {(int(i), *map(_nn, rest)) for i, *rest in cols}
    assert_same_rows(got, sorted(exported | listed, key=repr))


def test_format_round_trips_are_lossless(spark, tiny):
    rows = {r["format"]: (r["rows_read"], r["same"]) for r in results.format_roundtrip(spark, tiny).collect()}
    n = pq.ParquetFile(f"{tiny}/scores.parquet").metadata.num_rows
    assert rows == {f: (n, True) for f in ("parquet", "orc", "json", "csv")}


def test_clustered_export_layout(spark, tiny):
    rows = attendance.clustered_scan_export(spark, tiny).collect()
    a = table(tiny, "attendance")
    assert {r["day"]: r["n_rows"] for r in rows} == dict(a.groupby(a.scanned_at.dt.date).size())
    assert all(r["sorted"] and r["n_files"] >= 1 for r in rows)


def test_table_profile_matches_pandas(spark, tiny):
    got = {(r["table"], r["column"]): (r["rows"], r["nulls"], r["distinct"]) for r in
           quality.table_profile(spark, tiny).collect()}
    for t in quality.RAW_TABLES:
        df = table(tiny, t)
        for c in df.columns:
            col = df[c]
            assert got[(t, c)] == (len(df), int(col.isna().sum()), int(col.dropna().nunique())), (t, c)


def test_two_level_partitions_count_every_student(spark, tiny):
    rows = roster.partitioned_sink_two_levels(spark, tiny).collect()
    cur = current_students(spark.read.parquet(f"{tiny}/students.parquet")).toPandas()
    assert sum(r["n_rows"] for r in rows) == len(cur)
    want = Counter((c if c not in ("", None) else None, a if a not in ("", None) else None)
                   for c, a in zip(cur["class"].map(_nn), cur.age.map(_nn)))
    assert {(r["class"], r["age"]): r["n_rows"] for r in rows} == dict(want)


def test_withdrawal_model_ranks_held_out_students(spark, small):
    scored = learning.withdrawal_model(spark, small).withColumn("label", F.col("label").cast("double"))
    ids = [r["student_id"] for r in scored.select("student_id").collect()]
    assert all(i % 5 == 0 for i in ids)
    assert all(0.0 <= r["prob"] <= 1.0 for r in scored.select("prob").collect())
    auc = BinaryClassificationEvaluator(rawPredictionCol="prob", labelCol="label").evaluate(scored)
    assert auc >= 0.60


def test_forecast_beats_the_mean(spark, small):
    pred = learning.result_forecast(spark, small).toPandas()
    v = valid_results(spark.read.parquet(f"{small}/scores.parquet")).where("student_id is not null").toPandas()
    assert set(pred.score_id) == set(v[v.score_id % 5 == 0].score_id)
    train_mean = v[v.score_id % 5 != 0].pct.mean()
    rmse = math.sqrt(((pred.predicted - pred.actual) ** 2).mean())
    base = math.sqrt(((train_mean - pred.actual) ** 2).mean())
    assert rmse <= 0.9 * base


@pytest.mark.parametrize("job", ["result_forecast", "withdrawal_model", "student_clusters"])
def test_training_reads_stored_features(spark, tiny, monkeypatch, job):
    trained_on = []
    fit = learning.Pipeline.fit

    def noting_fit(pipeline, data, *args):
        trained_on.extend(data.inputFiles())
        return fit(pipeline, data, *args)
    monkeypatch.setattr(learning.Pipeline, "fit", noting_fit)
    getattr(learning, job)(spark, tiny)
    assert trained_on and not [f for f in trained_on if f"{tiny}/" in f]


def test_clusters_cover_current_students(spark, tiny):
    rows = learning.student_clusters(spark, tiny).collect()
    cur = current_students(spark.read.parquet(f"{tiny}/students.parquet")).where("student_id <> 1").count()
    assert len(rows) == cur == len({r["student_id"] for r in rows})
    assert {r["cluster"] for r in rows} <= set(range(learning.CLUSTER_COUNT))


def test_catalog_tables_are_replaced_on_rerun(spark, tiny):
    first = results.catalog_table_ctas(spark, tiny).count()
    again = results.catalog_table_ctas(spark, tiny)
    assert again.count() == first == again.select("score_id").distinct().count()
    snap = sorted(tuple(r) for r in roster.student_current_snapshot(spark, tiny).collect())
    assert sorted(tuple(r) for r in roster.student_current_snapshot(spark, tiny).collect()) == snap
    assert spark.table(roster.SNAPSHOT_TABLE).count() == len(snap)

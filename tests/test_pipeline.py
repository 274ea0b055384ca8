"""The pipeline itself: job files, validation, sources, steps, sinks and settings,
on small frames built by each test (names and values are made up for the tests)."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from batchflow.jobfile import fill_placeholders, job_from_dict, job_from_yaml
from batchflow.pipeline import engine_settings, run
from batchflow.plans.roster import PIPE_CSV, ROSTER_CSV_READ, roster_class_job, with_byte_order_marks
from batchflow.sources.files import load, project
from batchflow.spec import CodeStep, Job, JobError, Sink, Source, SqlStep, is_disabled, option_map, split_names, validate
from tests.conftest import assert_same_rows

STUDENTS = [("Ines", "4b", "11"), ("Omar", "4b", "9"), ("Wanda", "7a", "14"), ("Yuki", "none", "12")]
CLASSES = [("4b", "Ferrari", "71.5"), ("7a", "Okafor", "64"), ("9c", "Lind", "80")]


def _csv(spark, rows, schema, path, sep=","):
    spark.createDataFrame(rows, schema).coalesce(1).write.options(**{**PIPE_CSV, "delimiter": sep}).csv(path)
    return path


def _files(path):
    out = []
    for root, _, names in os.walk(path):
        out += [os.path.join(root, n) for n in names if not n.startswith((".", "_"))]
    return out


def test_names_options_and_disabled_values():
    assert split_names(" a , b,,c ") == ("a", "b", "c")
    assert split_names(["x", " y "]) == ("x", "y")
    assert option_map([{"header": True}, {"delimiter": "|"}, {"header": "false"}]) == {
        "header": "false", "delimiter": "|"}
    assert [is_disabled(v) for v in (True, "true", "YES", "Yes")] == [True] * 4
    assert [is_disabled(v) for v in (False, "false", "1", None, "no")] == [False] * 5


def test_placeholders_fill_only_named_values():
    assert fill_placeholders("p: ${a} r: ^x$", {"a": "/d"}) == "p: /d r: ^x$"
    with pytest.raises(JobError):
        fill_placeholders("p: ${missing}", {})


def test_sample_job_end_to_end(spark, scratch):
    students = _csv(spark, STUDENTS, "name string, class string, age string", f"{scratch}/student")
    classes = _csv(spark, CLASSES, "class string, teacher string, average string", f"{scratch}/class")
    run(spark, roster_class_job(students, classes, f"{scratch}/out/student", f"{scratch}/out/joined"))
    joined = spark.read.options(**PIPE_CSV).csv(f"{scratch}/out/joined")
    assert joined.columns == ["class", "name", "age", "teacher", "average"]
    assert sorted(map(tuple, joined.collect())) == [
        ("4b", "Ines", "11", "Ferrari", "71.5"), ("7a", "Wanda", "14", "Okafor", "64"), ("none", "Yuki", "12", None, None)]
    roster = spark.read.options(**PIPE_CSV).csv(f"{scratch}/out/student")
    assert roster.count() == 4
    header = open([f for f in _files(f"{scratch}/out/joined") if f.endswith(".csv")][0]).readline().strip()
    assert header == "class|name|age|teacher|average"


@pytest.mark.parametrize("multi_line", [True, False])
def test_sample_job_has_the_plan_of_hand_written_code(spark, scratch, multi_line):
    students = _csv(spark, STUDENTS, "name string, class string, age string", f"{scratch}/student")
    classes = _csv(spark, CLASSES, "class string, teacher string, average string", f"{scratch}/class")
    job = roster_class_job(students, classes, f"{scratch}/out/student", f"{scratch}/out/joined", multi_line)
    by_job = run(spark, job)["with_class"]
    with engine_settings(spark, job.settings):
        read = spark.read.options(**{**ROSTER_CSV_READ, "multiLine": str(multi_line).lower()})
        by_hand = read.csv(students).where("CAST(age AS INT) > 9").join(read.csv(classes), "class", "left")
        plans = [re.sub(r"#\d+", "", df._jdf.queryExecution().optimizedPlan().toString()) for df in (by_job, by_hand)]
    assert plans[0] == plans[1]


def test_a_connector_needs_options_but_no_path():
    validate(Job(sources=(Source(format="jdbc", options={"url": "jdbc:x", "dbtable": "t"}, output_df="t"),)))
    with pytest.raises(JobError, match="path"):
        validate(Job(sources=(Source(format="parquet", output_df="t"),)))


def test_dirty_ages_filter_with_legacy_casts(spark, scratch):
    ages = ["10", "9", "9.5", "10.5", "abc", " 12 ", None, "", "١٣"]
    rows = [(f"s{i}", "1", a) for i, a in enumerate(ages)]
    students = _csv(spark, rows, "name string, class string, age string", f"{scratch}/student")
    classes = _csv(spark, CLASSES, "class string, teacher string, average string", f"{scratch}/class")
    run(spark, roster_class_job(students, classes, f"{scratch}/o/s", f"{scratch}/o/j"))
    kept = sorted(r["age"] for r in spark.read.options(**PIPE_CSV).csv(f"{scratch}/o/j").collect())
    assert kept == [" 12 ", "10", "10.5"]
    # The job's settings were restored afterwards.
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"


def test_strict_casts_raise_on_dirty_age(spark, scratch):
    students = _csv(spark, [("a", "1", "abc")], "name string, class string, age string", f"{scratch}/student")
    job = Job(sources=(Source(path=students, format="csv", options=ROSTER_CSV_READ, output_alias="student"),),
              processors=(SqlStep(text="select * from student where age > 9", output_df="out"),),
              settings={"spark.sql.ansi.enabled": "true"})
    with pytest.raises(Exception):
        run(spark, job)["out"].collect()


def test_unknown_frame_fails_before_any_write(spark, scratch):
    src = _csv(spark, STUDENTS, "name string, class string, age string", f"{scratch}/student")
    job = Job(sources=(Source(path=src, format="csv", options=ROSTER_CSV_READ, output_df="s"),),
              sinks=(Sink(frame="s", target=f"{scratch}/first"), Sink(frame="typo", target=f"{scratch}/second")))
    with pytest.raises(JobError, match="unknown frame"):
        run(spark, job)
    assert not os.path.exists(f"{scratch}/first")


def test_unknown_code_input_fails(spark, scratch):
    job = Job(processors=(CodeStep(inputs=("nothing",), fn=lambda d: d, output_df="x"),))
    with pytest.raises(JobError, match="unknown input"):
        run(spark, job)


def test_missing_frame_can_be_skipped(spark, scratch):
    job = Job(sinks=(Sink(frame="absent", target=f"{scratch}/t", if_missing="skip"),))
    run(spark, job)
    assert not os.path.exists(f"{scratch}/t")


def test_overwriting_a_source_is_refused(spark, scratch):
    src = f"{scratch}/data"
    spark.range(5).write.parquet(src)
    for target in (src, f"{src}/", scratch, f"{src}/inner"):
        job = Job(sources=(Source(path=src, output_df="d"),), sinks=(Sink(frame="d", target=target),))
        with pytest.raises(JobError, match="overlaps source"):
            run(spark, job)
    assert spark.read.parquet(src).count() == 5


def test_overwriting_a_file_read_inside_code_is_refused(spark, scratch):
    src = f"{scratch}/data"
    spark.range(5).write.parquet(src)
    job = Job(processors=(CodeStep(fn=lambda spark: spark.read.parquet(src), output_df="d"),),
              sinks=(Sink(frame="d", target=src),))
    with pytest.raises(JobError, match="holds files that this job reads"):
        run(spark, job)
    assert spark.read.parquet(src).count() == 5


@pytest.mark.parametrize("persist", [False, True])
def test_overwriting_what_a_later_sink_reads_is_refused(spark, scratch, persist):
    """The first sink targets a folder that a code step reads for the second one."""
    src = f"{scratch}/data"
    spark.range(20).write.parquet(src)
    job = Job(processors=(CodeStep(fn=lambda spark: spark.range(5), output_df="new"),
                          CodeStep(fn=lambda spark: spark.range(3).where(F.col("id") < spark.read.parquet(src).agg(F.max("id")).scalar()), output_df="inner", persist=persist),
                          CodeStep(fn=lambda spark: spark.read.parquet(src), output_df="old", persist=persist)),
              sinks=(Sink(frame="new", target=src), Sink(frame="old", target=f"{scratch}/copy")))
    for frame in ("old", "inner"):
        with pytest.raises(JobError, match="holds files that this job reads"):
            run(spark, Job(processors=job.processors, sinks=(job.sinks[0], Sink(frame=frame, target=f"{scratch}/copy"))))
        assert spark.read.parquet(src).count() == 20 and not os.path.exists(f"{scratch}/copy")


def test_large_folder_is_written_by_several_tasks(spark, scratch):
    """A third of the rows share a folder; the others have one file each."""
    rows = spark.range(3000).select("id", F.when(F.col("id") < 1000, "hot").when(F.col("id") < 2000, None).otherwise((F.col("id") % 9).cast("string")).alias("class"))
    job = Job(processors=(CodeStep(fn=lambda: rows, output_df="rows"),),
              sinks=(Sink(frame="rows", target=f"{scratch}/out", partition_by=("class",), one_file_per_partition=True, rows_per_file=250),))
    run(spark, job)
    files = {}
    for f in _files(f"{scratch}/out"):
        if f.endswith(".parquet"):
            files[f.split("class=")[1].split("/")[0]] = files.get(f.split("class=")[1].split("/")[0], 0) + 1
    assert files["hot"] > 1 and files["__HIVE_DEFAULT_PARTITION__"] > 1 and all(files[str(i)] == 1 for i in range(9))
    assert_same_rows(spark.read.option("basePath", f"{scratch}/out").parquet(f"{scratch}/out").select("id", F.col("class").cast("string")).collect(), rows.collect())


def test_large_text_file_is_split_and_keeps_its_mark(spark, scratch):
    """Made-up files: with and without a byte-order mark and a final line end, and one read by several tasks."""
    texts = {"a": "\ufeffid,name\n1,é\n\n", "b": "plain\nonly\rmid\nno end", "c": "\ufeffno end", "d": "\ufeff" + "".join(f"line {i}\n" for i in range(20_000)), "e": "\n\ufeffinside\r\n", "f": ""}
    os.mkdir(f"{scratch}/texts")
    for name, text in texts.items():
        with open(f"{scratch}/texts/{name}", "w", encoding="utf-8", newline="") as f:
            f.write(text)
    with engine_settings(spark, {"spark.sql.files.maxPartitionBytes": "20000", "spark.sql.files.openCostInBytes": "0"}):
        lines = spark.read.option("lineSep", "\n").text(f"{scratch}/texts")
        assert lines.rdd.getNumPartitions() > 5
        got = with_byte_order_marks(spark, lines).collect()
    want = [(line,) for text in texts.values() for line in text.removesuffix("\n").split("\n") if text]
    assert_same_rows(got, want)


def test_disabled_sink_leaves_target_alone(spark, scratch):
    target = f"{scratch}/t"
    spark.range(3).write.parquet(target)
    for flag in ("true", "YES"):
        doc = {"sources": [], "processors": [{"type": "sql", "text": "select 1 as x", "outputDf": "one"}],
               "sinks": [{"type": "hdfs", "persiteDf": "one", "target": target, "format": "parquet", "disabled": flag}]}
        run(spark, job_from_dict(doc))
        assert spark.read.parquet(target).count() == 3
    for flag in ("false", "1", None):
        doc["sinks"][0]["disabled"] = flag
        run(spark, job_from_dict(doc))
        assert spark.read.parquet(target).count() == 1


def test_processor_alias_is_a_global_view(spark):
    job = Job(processors=(SqlStep(text="select 7 as v", output_alias="seven"),
                          SqlStep(text="select v + 1 as w from global_temp.seven", output_df="out")))
    assert run(spark, job)["out"].first()["w"] == 8
    with pytest.raises(Exception):
        run(spark, Job(processors=(SqlStep(text="select * from seven_missing_view", output_df="x"),)))


def keep_even(df):
    """A step function referred to by name from a job."""
    return df.where(F.col("id") % 2 == 0)


def test_code_step_text_function_and_callable(spark):
    base = SqlStep(text="select id from range(4)", output_df="r")
    text = CodeStep(inputs=("r",), text="n = 2\nr.where(F.col('id') >= n)", output_df="a")
    ref = CodeStep(inputs=("r",), function="tests.test_pipeline:keep_even", output_df="b")
    fn = CodeStep(inputs=("r",), fn=lambda r, dfs: dfs["a"].union(r), output_df="c")
    frames = run(spark, Job(processors=(base, text, ref, fn)))
    assert frames["a"].count() == 2 and frames["b"].count() == 2 and frames["c"].count() == 6


def test_projection_reorders_and_reads_struct_fields(spark):
    df = spark.createDataFrame([(1, (2, 3), "z")], "id int, p struct<x:int,y:int>, s string")
    assert project(df, " s , id ").columns == ["s", "id"]
    assert project(df, "p.x, id").columns == ["x", "id"]
    assert project(df, "*").columns == df.columns
    assert project(df, "").columns == df.columns
    assert project(df, "p.*").columns == ["x", "y"]


def test_partitioned_sink_uses_every_column_and_reruns_replace(spark, scratch):
    rows = [("Ines", "4b", "11"), ("Omar", "4b", "9"), ("Wanda", "7a", "9")]
    df = spark.createDataFrame(rows, "name string, class string, age string")
    df.createOrReplaceTempView("roster_rows")
    target = f"{scratch}/parts"
    job = job_from_yaml(f"""
sources: []
processors:
  - type: sql
    text: select * from roster_rows
    outputDf: rows
sinks:
  - type: file
    persiteDf: rows
    target: {target}
    format: parquet
    partitionby: "class, age"
""")
    run(spark, job)
    folders = sorted(os.path.relpath(os.path.dirname(f), target) for f in _files(target))
    assert sorted(set(folders)) == ["class=4b/age=11", "class=4b/age=9", "class=7a/age=9"]
    spark.createDataFrame([("Wanda", "7a", "9")], df.schema).createOrReplaceTempView("roster_rows")
    run(spark, job)
    assert sorted(set(os.path.relpath(os.path.dirname(f), target) for f in _files(target))) == ["class=7a/age=9"]


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    # Invented values covering null, empty, the delimiter, padding and quotes.
    rows = [(1, None), (2, ""), (3, "a|b"), (4, " pad "), (5, 'say "hi"'), (6, "two\nlines")]
    df = spark.createDataFrame(rows, "id int, v string")
    job = Job(sources=(), processors=(CodeStep(fn=lambda spark: df, output_df="d"),),
              sinks=(Sink(frame="d", target=f"{scratch}/csv", format="csv", options=PIPE_CSV),))
    run(spark, job)
    back = load(spark, Source(path=f"{scratch}/csv", format="csv", options=PIPE_CSV, schema="id int, v string"))
    got = dict(map(tuple, back.collect()))
    assert got == {1: None, 2: None, 3: "a|b", 4: " pad ", 5: 'say "hi"', 6: "two\nlines"}


def test_malformed_csv_modes(spark, scratch):
    path = f"{scratch}/bad.csv"
    with open(path, "w") as fh:
        fh.write("id,v\n1,10\n2,abc\n3,30,extra\n4,40\n")
    opts = {"header": "true"}
    permissive = load(spark, Source(path=path, format="csv", options={**opts, "mode": "PERMISSIVE"},
                                    schema="id int, v int")).collect()
    assert len(permissive) == 4 and {r["id"]: r["v"] for r in permissive}[2] is None
    dropped = load(spark, Source(path=path, format="csv", options={**opts, "mode": "DROPMALFORMED"},
                                 schema="id int, v int")).collect()
    assert sorted(r["id"] for r in dropped) == [1, 4]
    with pytest.raises(Exception):
        load(spark, Source(path=path, format="csv", options={**opts, "mode": "FAILFAST"},
                           schema="id int, v int")).collect()


def test_failed_sink_leaves_no_visible_files(spark, scratch):
    def boom(it):
        for pdf in it:
            if len(pdf):
                raise RuntimeError("stop")
            yield pdf

    df = spark.range(100).repartition(4)
    job = Job(processors=(CodeStep(fn=lambda spark: df.mapInPandas(boom, df.schema), output_df="d"),),
              sinks=(Sink(frame="d", target=f"{scratch}/t"),))
    with pytest.raises(JobError):
        run(spark, job)
    assert not any(f.endswith(".parquet") for f in _files(f"{scratch}/t"))


def test_engine_settings_are_restored(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with engine_settings(spark, {"spark.sql.shuffle.partitions": "3", "spark.master": "ignored"}):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_step_errors_name_the_step(spark):
    with pytest.raises(JobError, match="broken"):
        run(spark, Job(processors=(SqlStep(text="select * from no_such_table_anywhere", output_df="broken"),)))
    with pytest.raises(AnalysisException):
        spark.sql("select * from no_such_table_anywhere")


def test_command_line_checks_a_job_file(tmp_path, capsys):
    from batchflow.__main__ import main, session_builder, session_settings
    from batchflow.jobs import job_file

    args = ["run", job_file("roster_class_report.yml"), "--check"]
    for name in ("students_csv", "classes_csv", "roster_target", "joined_target"):
        args += ["--var", f"{name}=/data/{name}"]
    assert main(args) == 0
    assert "2 sources, 2 steps, 2 sinks" in capsys.readouterr().out
    assert main(["run", job_file("roster_class_report.yml"), "--check"]) == 1
    app = tmp_path / "app.yml"
    app.write_text("spark:\n  - spark.sql.shuffle.partitions: 16\n  - app.name: ignored\nelastic:\n  - a: b\n")
    assert session_settings(str(app)) == {"spark.sql.shuffle.partitions": "16"}
    assert session_builder("job", {}, hive=True)._options["spark.sql.catalogImplementation"] == "hive"
    assert "spark.sql.catalogImplementation" not in session_builder("job", {})._options


def test_persisted_frame_feeds_two_sinks_and_is_released(spark, scratch):
    doc = {"sources": [],
           "processors": [{"type": "sql", "text": "select id, id % 3 as g from range(30)", "outputDf": "rows",
                           "persist": "true"}],
           "sinks": [{"persiteDf": "rows", "target": f"{scratch}/a", "format": "parquet"},
                     {"persiteDf": "rows", "target": f"{scratch}/b", "format": "json"}]}
    job = job_from_dict(doc)
    assert job.processors[0].persist
    frames = run(spark, job)
    assert spark.read.parquet(f"{scratch}/a").count() == spark.read.json(f"{scratch}/b").count() == 30
    assert not frames["rows"].is_cached


def test_one_file_per_partition_folder(spark, scratch):
    df = spark.range(200).selectExpr("id", "id % 4 AS g", "id % 3 AS h").repartition(7)
    job = Job(processors=(CodeStep(fn=lambda spark: df, output_df="d"),),
              sinks=(Sink(frame="d", target=f"{scratch}/t", partition_by=("g", "h"), one_file_per_partition=True),))
    run(spark, job)
    per_folder = {}
    for f in _files(f"{scratch}/t"):
        if f.endswith(".parquet"):
            folder = os.path.relpath(os.path.dirname(f), f"{scratch}/t")
            per_folder[folder] = per_folder.get(folder, 0) + 1
    assert len(per_folder) == 12 and set(per_folder.values()) == {1}
    assert spark.read.parquet(f"{scratch}/t").count() == 200

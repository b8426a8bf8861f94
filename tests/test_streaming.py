"""Streaming state: stream equals batch, restarts and retried batches."""

from __future__ import annotations

from pyspark.sql import functions as F

from streamtally.streaming import jobs
from streamtally.streaming.state import ChangelogTable


def _write_batches(spark, folder, batches):
    for i, lines in enumerate(batches):
        spark.createDataFrame([(line,) for line in lines], "line string").coalesce(1) \
            .write.mode("overwrite").parquet(f"{folder}/{i:04d}")


def _stream(spark, folder):
    return (spark.readStream.schema("line string").option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def _counts(stream):
    return stream.select(F.explode(F.split("line", " ")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def test_stream_equals_batch_across_restart(spark, scratch):
    batches = [["a b", "a"], ["b c"], ["a c c"], ["d"]]
    folder = f"{scratch}/in"
    _write_batches(spark, folder, batches[:2])
    state = ChangelogTable(f"{scratch}/state", ["word"], ["count"])
    jobs.persist_aggregate(_counts(_stream(spark, folder)), state, f"{scratch}/cp")
    first = {r["word"]: r["count"] for r in jobs.word_state(state, spark).collect()}
    assert first == {"a": 2, "b": 2, "c": 1}
    # New input after a stop: the restarted query resumes from its checkpoint.
    for i, lines in enumerate(batches[2:], 2):
        spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1).write.parquet(f"{folder}/{i:04d}")
    jobs.persist_aggregate(_counts(_stream(spark, folder)), state, f"{scratch}/cp")
    final = {r["word"]: (r["count"], r["batch_id"]) for r in jobs.word_state(state, spark).collect()}
    assert final == {"a": (3, 2), "b": (2, 1), "c": (3, 2), "d": (1, 3)}
    assert state.committed(spark).count() == 4


def test_retried_batch_overwrites_itself(spark, scratch):
    state = ChangelogTable(f"{scratch}/state", ["word"], ["count"])
    one = spark.createDataFrame([("a", 1), ("b", 1)], "word string, count long")
    state.write_batch(one, 0)
    state.write_batch(spark.createDataFrame([("a", 2)], "word string, count long"), 1)
    state.write_batch(spark.createDataFrame([("a", 3)], "word string, count long"), 1)
    got = {r["word"]: r["count"] for r in jobs.word_state(state, spark).collect()}
    assert got == {"a": 3, "b": 1}


def test_uncommitted_folder_is_ignored_and_compaction_is_neutral(spark, scratch):
    state = ChangelogTable(f"{scratch}/state", ["word"], ["count"])
    for b in range(5):
        state.write_batch(spark.createDataFrame([("w", b + 1), (f"x{b}", 1)], "word string, count long"), b)
    # A batch whose data landed but whose commit marker did not.
    spark.createDataFrame([("w", 99)], "word string, count long").write.parquet(f"{state.changes_path}/batch_id=5")
    before = sorted(tuple(r) for r in jobs.word_state(state, spark).collect())
    state.compact(spark, jobs.WORD_STATE, 2)
    after = sorted(tuple(r) for r in jobs.word_state(state, spark).collect())
    assert before == after
    assert ("w", 5, 4) in after


def test_replay_files_carry_whole_batches(spark, scratch):
    df = spark.createDataFrame([(i, f"r{i}") for i in range(25)], "seq long, record string")
    jobs.replay_to_folder(df.repartition(5), ["seq"], 4, f"{scratch}/replay")
    files = spark.read.parquet(f"{scratch}/replay/batches").groupBy("batch_id").agg(F.count_distinct("_metadata.file_path").alias("files"))
    assert {tuple(r) for r in files.collect()} == {(i, 1) for i in range(7)}
    seen = []

    def collect(batch, batch_id):
        seen.append(sorted((r["batch_id"], r["seq"]) for r in batch.collect()))

    stream = jobs.replay_stream(spark, f"{scratch}/replay", df.schema)
    jobs.run_until_drained(stream.writeStream.foreachBatch(collect), f"{scratch}/cp")
    assert seen == [[(i // 4, i) for i in range(25)]]


def test_batch_counts_continue_and_compact(spark, scratch):
    """Counts of later replays go on from earlier ones, also when a micro-batch is repeated."""
    words = [(b, w) for b in range(14) for w in ["the", "the", f"w{b % 5}"]]
    schema = "batch_id long, word string"
    table = ChangelogTable(f"{scratch}/state", ["word"], ["count"], compact_every=4)
    # The last part comes again to a job that has lost its checkpoint.
    for folder, checkpoint, part in [("a", "cp", words[:18]), ("a", "cp", words[18:30]), ("a", "cp", words[30:]), ("b", "new", words[30:])]:
        spark.createDataFrame(part, schema).write.mode("append").parquet(f"{scratch}/{folder}")
        jobs.persist_batch_counts(spark.readStream.schema(schema).parquet(f"{scratch}/{folder}"), table, f"{scratch}/{checkpoint}")
    want = {(b, w, sum(x == w for c, x in words if c <= b)) for b, w in words}
    assert {(r.batch_id, r.word, r["count"]) for r in table.changes(spark, jobs.WORD_STATE).collect()} == want
    last = {w: max(b for b, x in words if x == w) for _, w in words}
    assert {tuple(r) for r in jobs.word_state(table, spark).collect()} == {(w, n, b) for b, w, n in want if last[w] == b}


def test_persistent_spend_with_rejects(spark, scratch):
    rows = [(i, r) for i, r in enumerate(["1_1_3.0", "1_1_4.0", "bad", "1_1_5.0", "1_1_6.0", None])]
    df = spark.createDataFrame(rows, "seq long, record string")
    jobs.replay_to_folder(df, ["seq"], 3, f"{scratch}/replay")
    state = ChangelogTable(f"{scratch}/state", ["key"], ["total", "count"])
    jobs.persistent_spend(jobs.replay_stream(spark, f"{scratch}/replay", df.schema), state,
                          f"{scratch}/rejects", f"{scratch}/cp")
    assert [tuple(r) for r in jobs.spend_state(state, spark).collect()] == [("1_1", 18.0, 4)]
    rejects = {r["error"] for r in spark.read.parquet(f"{scratch}/rejects").collect()}
    assert rejects == {"too few parts", "null record"}


def test_running_tally_stream_equals_batch(spark, scratch):
    from streamtally.operators.ordering import running_counts
    from streamtally.streaming.running import running_tally_stream, tallied_rows

    words = ["nathan", "mike", "nathan", "golda", "nathan", "mike", "x", "nathan"]
    rows = [(i, 1 + i % 2, w) for i, w in enumerate(words * 3)]
    schema = "seq long, stream_id int, word string"
    folder = f"{scratch}/ticks"
    for b in range(3):
        spark.createDataFrame(rows[b * 8:(b + 1) * 8], schema).coalesce(1).write.parquet(f"{folder}/{b:04d}")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(folder)
    running_tally_stream(stream, "seq", ["word"], "count", "global_count", f"{scratch}/out", f"{scratch}/cp")
    got = sorted(tuple(r) for r in tallied_rows(spark, f"{scratch}/out").select(
        "seq", "word", "count", "global_count").collect())
    batch = running_counts(spark.createDataFrame(rows, schema), "seq", ["word"], "count", "global_count")
    want = sorted(tuple(r) for r in batch.select("seq", "word", "count", "global_count").collect())
    assert got == want
    assert [g for _, _, _, g in got] == list(range(1, 25))


def test_compaction_during_stream_keeps_the_state(spark, scratch):
    lines = [f"w{i % 7} x{i % 3} y" for i in range(60)]
    folder = f"{scratch}/in"
    _write_batches(spark, folder, [lines[i:i + 5] for i in range(0, 60, 5)])
    plain = ChangelogTable(f"{scratch}/plain", ["word"], ["count"])
    packed = ChangelogTable(f"{scratch}/packed", ["word"], ["count"], compact_every=4)
    jobs.persist_aggregate(_counts(_stream(spark, folder)), plain, f"{scratch}/cp1")
    jobs.persist_aggregate(_counts(_stream(spark, folder)), packed, f"{scratch}/cp2")
    snaps = spark.read.parquet(f"{packed.snapshots_path}/done/*").select("upto").collect()
    assert sorted(r["upto"] for r in snaps) == [3, 7, 11]
    want = sorted(tuple(r) for r in jobs.word_state(plain, spark).collect())
    assert sorted(tuple(r) for r in jobs.word_state(packed, spark).collect()) == want
    assert dict((w, c) for w, c, _ in want)["y"] == 60


def test_assign_batches_cycles_do_not_share_batches(spark):
    df = spark.createDataFrame([(i, f"r{i}") for i in range(7)], "seq long, record string")
    got = sorted((r["cycle"], r["batch_id"], r["seq"]) for r in jobs.assign_batches(df, ["seq"], 3, cycles=2).collect())
    want = sorted((c, c * 3 + i // 3, i) for c in range(2) for i in range(7))
    assert got == want


def test_location_stream_latest_arrival_wins(spark, scratch):
    schema = "seq long, userid long, location string"
    batches = [[(0, 1, "Oslo"), (1, 2, "Lima")],
               [(2, 1, "Rome"), (2, 1, "Rome"), (3, 3, None)],
               [(4, 2, "lima "), (5, 3, "")]]
    folder = f"{scratch}/updates"
    for b, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{b:04d}")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(folder)
    state = ChangelogTable(f"{scratch}/state", ["userid"], ["location", "seq"])
    jobs.persistent_locations(stream, state, f"{scratch}/cp")
    got = {r["userid"]: r["location"] for r in state.current(spark, jobs.LOCATION_STATE).collect()}
    assert got == {1: "Rome", 2: "lima ", 3: ""}
    assert state.committed(spark).count() == 3


def test_landing_resumes_without_landing_twice(spark, scratch):
    import datetime as dt

    from streamtally.sources import topics as T

    ts = dt.datetime(2026, 5, 4)

    def records(lo, hi):
        # Made-up records of one partition, for the test.
        return spark.createDataFrame([(b"k", f"v{i}".encode(), "t", 0, i, ts, 0) for i in range(lo, hi)],
                                     T.TOPIC_SCHEMA)

    folder = f"{scratch}/topic"
    records(0, 5).coalesce(1).write.parquet(f"{folder}/0000")

    def stream():
        return spark.readStream.schema(T.TOPIC_SCHEMA).option("recursiveFileLookup", "true").parquet(folder)

    jobs.land_records(stream(), f"{scratch}/land", "g", f"{scratch}/cp")
    records(5, 9).coalesce(1).write.parquet(f"{folder}/0001")
    jobs.land_records(stream(), f"{scratch}/land", "g", f"{scratch}/cp")
    landed = jobs.landed(spark, f"{scratch}/land")
    assert sorted(r["offset"] for r in landed.collect()) == list(range(9))
    raw = spark.read.option("basePath", f"{scratch}/land/landed").parquet(f"{scratch}/land/landed/batch_id=*")
    assert raw.count() == 9
    positions = spark.read.parquet(f"{scratch}/land/positions/batch_id=*").agg({"next_offset": "max"}).first()[0]
    assert positions == 9


def test_state_as_of_an_earlier_batch(spark, scratch):
    state = ChangelogTable(f"{scratch}/state", ["word"], ["count"])
    for b, n in enumerate([1, 4, 9]):
        state.write_batch(spark.createDataFrame([("w", n)], "word string, count long"), b)
    assert state.current(spark, jobs.WORD_STATE, before=2).first()["count"] == 4
    assert state.current(spark, jobs.WORD_STATE, before=0).count() == 0


def test_state_before_any_commit_is_empty(spark, scratch):
    state = ChangelogTable(f"{scratch}/never", ["word"], ["count"])
    assert state.committed(spark).count() == 0
    assert jobs.word_state(state, spark).count() == 0

"""Document collections: find, page, count and ordered change logs."""

from __future__ import annotations

from pyspark.sql import functions as F

from streamtally.operators import tables as TB

SCHEMA = "id string, name string, school string, interests struct<game:string,ball:string>"
CHANGES = ("change_seq long, action string, id string, name string, school string, "
           "interests struct<game:string,ball:string>, set_fields array<string>")


def hid(i):
    return f"{i:024x}"


def four(spark):
    return spark.createDataFrame(
        [(hid(i), "jack", f"NEFU{i}", (f"game{i}", f"ball{i}")) for i in range(1, 5)], SCHEMA)


def docs(df):
    return {r["id"]: (r["name"], r["school"], None if r["interests"] is None else tuple(r["interests"]))
            for r in df.collect()}


def test_find_count_page(spark):
    t = four(spark)
    assert TB.count(t).first()["count"] == 4
    assert [r["id"] for r in TB.find(t, F.col("interests.game") == "game2").collect()] == [hid(2)]
    assert [r["id"] for r in TB.page(t, None, 2, 3).collect()] == [hid(4)]
    assert TB.page(t, F.col("name") == "nobody", 1, 3).count() == 0


def test_find_by_ids_ignores_case_and_malformed(spark):
    ids = spark.createDataFrame([(hid(2).upper(),), ("xyz",), (" " + hid(3),), (hid(2),), (hid(99),)], "id string")
    assert [r["id"] for r in TB.find_by_ids(four(spark), ids).collect()] == [hid(2)]


def test_patch_and_report(spark):
    t = four(spark)
    patches = spark.createDataFrame([
        (1, "patch", hid(1), "rose", None, None, ["name"]),
        (2, "patch", "xyz", "bad", None, None, ["name"]),
        (3, "patch", hid(2), None, None, None, ["interests"]),
        (4, "patch", hid(2), None, None, ("chess", None), ["interests.game"]),
        (5, "patch", hid(3), None, "NEFU3", None, ["school"]),
        (6, "patch", hid(4), None, None, None, []),
        (7, "patch", hid(9), "ghost", None, None, ["name"]),
    ], CHANGES)
    patched, report = TB.patch(t, patches)
    got = docs(patched)
    assert got[hid(1)] == ("rose", "NEFU1", ("game1", "ball1"))
    assert got[hid(2)] == ("jack", "NEFU2", ("chess", None))
    assert got[hid(3)] == ("jack", "NEFU3", ("game3", "ball3"))
    assert len(got) == 4
    rep = {r["change_seq"]: (r["matched"], r["modified"]) for r in report.collect()}
    assert rep == {1: (True, True), 2: (False, False), 3: (True, True), 4: (True, True),
                   5: (True, False), 6: (True, False), 7: (False, False)}


def test_upsert_insert_delete(spark):
    t = four(spark)
    ch = spark.createDataFrame([
        (1, "upsert", hid(1), "rose", None, None, None),
        (2, "upsert", hid(7).upper(), "new", "S", ("g", "b"), None),
        (3, "upsert", hid(7), "newer", "S", None, None),
    ], CHANGES)
    got = docs(TB.upsert(t, ch))
    assert got[hid(1)] == ("rose", None, None)
    assert got[hid(7)] == ("newer", "S", None)
    ins = spark.createDataFrame([
        (1, "insert", hid(1), "dup", None, None, None),
        (2, "insert", hid(8), "first", None, None, None),
        (3, "insert", hid(8), "second", None, None, None),
    ], CHANGES)
    got = docs(TB.insert(t, ins))
    assert got[hid(1)][0] == "jack" and got[hid(8)][0] == "first" and len(got) == 5
    dels = spark.createDataFrame([(1, "delete", hid(3), None, None, None, None),
                                  (2, "delete", hid(3).upper(), None, None, None, None),
                                  (3, "delete", "xyz", None, None, None, None)], CHANGES)
    remaining, report = TB.delete(t, dels)
    assert sorted(docs(remaining)) == [hid(1), hid(2), hid(4)]
    assert {r["change_seq"]: r["deleted"] for r in report.collect()} == {1: 1, 2: 0, 3: 0}


def _fold(start, changes):
    """Sequential model: apply the log one change at a time."""
    coll = dict(start)
    for seq, action, i, name, school, inter, fields in sorted(changes):
        if len(i) != 24 or any(c not in "0123456789abcdefABCDEF" for c in i):
            continue
        i = i.lower()
        if action == "insert" and i not in coll:
            coll[i] = (name, school, inter)
        elif action == "upsert":
            coll[i] = (name, school, inter)
        elif action == "delete":
            coll.pop(i, None)
        elif action == "patch" and i in coll:
            n, s, it = coll[i]
            it = None if it is None else list(it)
            for f in fields or []:
                if f == "name":
                    n = name
                elif f == "school":
                    s = school
                elif f == "interests":
                    it = None if inter is None else list(inter)
                else:
                    it = it or [None, None]
                    it[0 if f.endswith("game") else 1] = None if inter is None else inter[0 if f.endswith("game") else 1]
            coll[i] = (n, s, None if it is None else tuple(it))
    return coll


def test_apply_changes_matches_sequential_fold(spark):
    import random

    rnd = random.Random(7)
    start = {hid(i): (f"n{i}", f"s{i}", (f"g{i}", None) if i % 3 else None) for i in range(6)}
    fields = [["name"], ["school"], ["interests"], ["interests.game"], ["interests.ball"], [], ["name", "school"]]
    changes = []
    for seq in range(300):
        i = hid(rnd.randrange(9))
        if rnd.random() < 0.1:
            i = i.upper()
        if rnd.random() < 0.05:
            i = "xyz"
        action = rnd.choice(["insert", "upsert", "patch", "patch", "delete"])
        inter = rnd.choice([None, ("g", None), (None, "b"), ("g2", "b2")])
        changes.append((seq, action, i, rnd.choice([None, f"N{seq}"]), rnd.choice([None, "S"]), inter,
                        rnd.choice(fields) if action == "patch" else None))
    table = spark.createDataFrame([(k, *v) for k, v in start.items()], SCHEMA)
    got = docs(TB.apply_changes(table, spark.createDataFrame(changes, CHANGES)))
    assert got == _fold(start, changes)


def test_patch_naming_whole_and_nested_field_applies_whole_first(spark):
    t = four(spark)
    ch = spark.createDataFrame([
        (1, "patch", hid(1), None, None, None, ["interests.game", "interests"]),
        (2, "patch", hid(2), None, None, ("chess", "golf"), ["interests", "interests.ball"]),
    ], CHANGES)
    got = docs(TB.apply_changes(t, ch))
    # The whole struct is set first (here to null), then the nested field on a new struct.
    assert got[hid(1)][2] == (None, None)
    assert got[hid(2)][2] == ("chess", "golf")
    patched, _ = TB.patch(t, ch)
    assert docs(patched)[hid(1)][2] == (None, None)


def test_changes_leave_other_documents_as_stored(spark):
    # Two stored ids that differ only in case stay two documents, and keep their spelling.
    i = "ab" * 12
    t = spark.createDataFrame([(i, "low", None, None), (i.upper(), "up", None, None), (hid(1), "x", "s", ("g", None))], SCHEMA)
    ch = spark.createDataFrame([(1, "patch", hid(1), "y", None, None, ["name"])], CHANGES)
    for result in (TB.apply_changes(t, ch), TB.patch(t, ch)[0]):
        assert docs(result) == {i: ("low", None, None), i.upper(): ("up", None, None), hid(1): ("y", "s", ("g", None))}


def test_changes_do_not_take_stored_documents_apart(spark, tmp_path):
    four(spark).write.parquet(f"{tmp_path}/stored")
    t = spark.read.parquet(f"{tmp_path}/stored")
    ch = spark.createDataFrame([(1, "patch", hid(1), "y", None, None, ["name"])], CHANGES)
    plan = TB.apply_changes(t, ch)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depth = {n: len(line) - len(line.lstrip(" :+-")) for n, line in enumerate(plan)}
    scans = [n for n, line in enumerate(plan) if "parquet" in line]
    assert scans
    for n in scans:
        above, level = [], depth[n]
        for m in range(n - 1, -1, -1):
            if depth[m] < level:
                above.append(plan[m])
                level = depth[m]
        assert not [line for line in above if "Aggregate" in line or "Generate" in line]

"""Transformations: templates, typos, swaps, lookups and ordered batches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerforge.functions.generators import ColumnSpec, Choice, Constant, Sequence, TableSpec, generate
from ledgerforge.operators import transforms as X
from ledgerforge.plans import generation_jobs as G
from ledgerforge.plans import scenarios as S


def one_edit(before: str, after: str) -> bool:
    """True when ``after`` is ``before`` with one char replaced by X, one deleted, or one X inserted."""
    if len(after) == len(before):
        diff = [i for i in range(len(before)) if before[i] != after[i]]
        return len(diff) <= 1 and all(after[i] == "X" for i in diff)
    if len(after) == len(before) - 1:
        return any(before[:i] + before[i + 1:] == after for i in range(len(before)))
    if len(after) == len(before) + 1:
        return any(before[:i] + "X" + before[i:] == after for i in range(len(before) + 1))
    return False


def test_template_reads_any_column_type(spark, sf_medium):
    staff = spark.read.parquet(f"{sf_medium}/employees.parquet")
    out = staff.select("*", X.template_expr("No. {id} ({first_name}) in {department_id}", staff.columns).alias("t"))
    for r in out.collect():
        parts = (r["id"], r["first_name"], r["department_id"])
        assert r["t"] == (None if None in parts else "No. {} ({}) in {}".format(*parts))


def test_template_null_and_unknown_column(spark):
    df = spark.createDataFrame([(1, "Ann", None), (2, " ÉVA", "Őz")], "id long, a string, b string")
    out = df.select(X.template_expr("{a}-{b}!", df.columns, lowercase=True).alias("t")).collect()
    assert out[0]["t"] is None and out[1]["t"] == " éva-őz!"
    plain = df.select(X.template_expr("fixed", df.columns).alias("t")).collect()
    assert all(r["t"] == "fixed" for r in plain)
    with pytest.raises(ValueError):
        X.template_expr("{nope}", df.columns)


def test_mutate_is_one_edit_at_rate(spark):
    people = spark.range(1, 100001).select(
        F.col("id"), F.concat(F.lit("Name"), (F.col("id") % 97).cast("string")).alias("last_name"))
    out = people.withColumn("m", X.mutate_expr("last_name", 0.1, ("replace", "delete", "insert"), 7, "s",
                                               F.col("id"))).collect()
    changed = [r for r in out if r["m"] != r["last_name"]]
    assert abs(len(changed) / len(out) - 0.1) <= 0.01
    assert all(one_edit(r["last_name"], r["m"]) for r in changed)


def test_mutate_edges(spark):
    df = spark.createDataFrame([(1, ""), (2, None), (3, "A")], "id long, v string")
    for op, empty in (("replace", "X"), ("insert", "X"), ("delete", "")):
        rows = {r["id"]: r["m"] for r in df.select("id", X.mutate_expr("v", 1.0, (op,), 1, "e", F.col("id"))
                                                    .alias("m")).collect()}
        assert rows[1] == empty and rows[2] is None
    growth = {"replace": 0, "delete": -1, "insert": 1}
    stones = spark.range(300).select("id", F.substring(F.lit("feldspar, mica, quartz"), 1, F.col("id").cast("int") % 22 + 1)
                                     .alias("v"))
    for op, longer in growth.items():
        for r in stones.select("v", X.mutate_expr("v", 1.0, (op,), 2, op, F.col("id")).alias("m")).collect():
            assert len(r["m"]) == len(r["v"]) + longer and r["m"] != r["v"] and one_edit(r["v"], r["m"])


def test_swap_stays_in_its_row(spark):
    df = spark.range(60000).select("id", (F.col("id") * 2).alias("even"), (F.col("id") * 2 + 1).alias("odd"))
    out = X.swap_columns(df, "even", "odd", 0.3, 3, "swap", "id").collect()
    assert all({r["even"], r["odd"]} == {2 * r["id"], 2 * r["id"] + 1} for r in out)
    assert abs(sum(r["even"] % 2 for r in out) / len(out) - 0.3) <= 0.01


def test_lookup_equals_a_dictionary(spark, sf_medium):
    staff = spark.read.parquet(f"{sf_medium}/employees.parquet")
    departments = spark.read.parquet(f"{sf_medium}/departments.parquet")
    names = {r["id"]: r["name"] for r in departments.collect()}
    old = {r["id"]: r for r in staff.collect()}
    columns = ("department_name", "name", "department_id", "id")
    for r in X.lookup(staff, departments, *columns).collect():
        assert r["department_name"] == names.get(r["department_id"])
    for r in X.lookup(staff, departments, *columns, on_miss="keep").collect():
        assert r["department_name"] == names.get(r["department_id"], old[r["id"]]["department_name"])
    with pytest.raises(ValueError):
        X.lookup(staff, departments.unionByName(departments.where("id = 3")), *columns)


def test_assignments_of_one_batch_read_the_values_before_it(spark):
    berths = spark.createDataFrame([(10, "north quay"), (20, "south quay")], "berth long, quay string")
    boats = spark.createDataFrame([("Alba", 10, "yard"), ("Brisa", 20, "sea"), ("Cala", 30, "dock")],
                                  "id string, berth long, place string").withColumn("log", F.lit(None).cast("string"))
    batch = [X.Lookup("place", "berths", "quay", "berth", "berth"), X.Template("log", "{id} left {place}")]
    out, _ = X.apply_batches(boats, [batch], 1, key="id", lookups={"berths": berths})
    assert sorted((r["place"] or "", r["log"]) for r in out.collect()) == [
        ("", "Cala left dock"), ("north quay", "Alba left yard"), ("south quay", "Brisa left sea")]


def test_batches_equal_one_at_a_time_and_skip_empty(spark, sf_medium):
    people = spark.read.parquet(f"{sf_medium}/people.parquet")
    together, applied = G.corrupt_people(people, seed=5)
    assert applied == 2
    b1, _ = X.apply_batches(people, [[X.Template("email", G.PEOPLE_TEMPLATE, lowercase=True)]], 5)
    swap_then = X.swap_columns(b1, "first_name", "last_name", 0.05, 5, "batch1.swap0.first_name.last_name", "id")
    step = swap_then.withColumn("last_name", X.mutate_expr("last_name", 0.1, ("replace", "delete", "insert"), 5,
                                                           "batch1.mutate1.last_name", F.col("id")))
    assert together.exceptAll(step).count() == 0
    _, applied = X.apply_batches(people, [[], [X.Template("email", "x")], []], 5)
    assert applied == 1
    with pytest.raises(ValueError):
        X.apply_batches(people, [[X.Template("email", "a"), X.Mutate("email", 0.1)]], 5)


def test_corrupt_people_laws(spark, sf_medium):
    people = spark.read.parquet(f"{sf_medium}/people.parquet")
    out, _ = G.corrupt_people(people, seed=5)
    before = {r["id"]: r for r in people.collect()}
    for r in out.collect():
        b = before[r["id"]]
        if b["first_name"] is None or b["last_name"] is None:
            assert r["email"] is None
        else:
            assert r["email"] == f"{b['first_name']}.{b['last_name']}@example.com".lower()
        pair = (r["first_name"], r["last_name"])
        options = []
        for first, last in ((b["first_name"], b["last_name"]), (b["last_name"], b["first_name"])):
            options.append(pair[0] == first and (pair[1] == last or (
                last is not None and pair[1] is not None and one_edit(last, pair[1]))))
        assert any(options)


def test_update_where_and_delete_ids(spark):
    df = spark.createDataFrame([("a", 1, None), ("b", 2, None), ("a", 3, None), (None, 4, None)],
                               "id string, amount int, cancelled boolean")
    out = X.update_where(df, F.col("id") == "a", {"cancelled": True, "amount": 0}).collect()
    assert sorted((r["id"] or "", r["amount"], r["cancelled"]) for r in out) == [
        ("", 4, None), ("a", 0, True), ("a", 0, True), ("b", 2, None)]
    left = X.delete_ids(df, ["a"]).collect()
    assert sorted(r["amount"] for r in left) == [2, 4]
    again = X.delete_ids(X.delete_ids(df, ["a"]), ["a"]).count()
    assert again == 2
    ids = spark.createDataFrame([("b",), (None,)], "id string")
    assert sorted(r["amount"] for r in X.delete_ids(df, ids).collect()) == [1, 3, 4]


def test_scenario_lookup_demo(spark, sf_medium, scratch):
    names = spark.read.parquet(f"{sf_medium}/name_dictionary.parquet")
    out = S.scenario_lookup_demo(spark, names, 500, seed=3, target_dir=scratch)
    depts = {r["id"]: r["name"] for r in spark.read.parquet(f"{scratch}/departments").collect()}
    rows = out.collect()
    assert len(depts) == 10000 and len(rows) == 500
    assert all(r["department_name"] == depts[r["department_id"]] for r in rows)
    assert sorted(r["id"] for r in rows) == list(range(1, 501))


def test_scenario_transforms_a_table_with_rows_of_a_later_one(spark, scratch):
    parcels = TableSpec("parcels", (ColumnSpec("id", "bigint", Sequence()), ColumnSpec("depot", "int", Choice((1, 2))),
                                    ColumnSpec("town", "string", Constant("?"))))
    depots = TableSpec("depots", (ColumnSpec("id", "bigint", Sequence()), ColumnSpec("town", "string", Constant("Lund"))))
    steps = [S.GenerateStep("parcels", parcels, 12), S.GenerateStep("depots", depots, 1),
             S.TransformStep("parcels", [[X.Lookup("town", "depots", "town", "depot", "id")]])]
    report = [(r["table"], r["kind"], r["rows"]) for r in S.run_scenario(spark, steps, 1, scratch).collect()]
    assert report == [("parcels", "generate", 12), ("depots", "generate", 1), ("parcels", "transform", 12)]
    rows = spark.read.parquet(f"{scratch}/parcels").collect()
    assert len(rows) == 12 and all(r["town"] == ("Lund" if r["depot"] == 1 else None) for r in rows)


def test_scenario_steps_continue_tables(spark, scratch):
    items = TableSpec("items", (ColumnSpec("id", "bigint", Sequence()), ColumnSpec("tag", "string", Constant("x"))))
    S.run_scenario(spark, [S.GenerateStep("items", items, 4), S.GenerateStep("items", items, 3)], 1, scratch)
    assert sorted(r["id"] for r in spark.read.parquet(f"{scratch}/items").collect()) == list(range(1, 8))
    S.run_scenario(spark, [S.GenerateStep("items", items, 2)], 1, scratch)
    S.generate_table(spark, items, 2, 1, target=f"{scratch}/items")
    assert sorted(r["id"] for r in spark.read.parquet(f"{scratch}/items").collect()) == list(range(1, 12))


def test_grow_staff_names_departments_from_the_grown_table(spark, sf_medium, scratch):
    names = spark.read.parquet(f"{sf_medium}/name_dictionary.parquet")
    spark.createDataFrame([(1, "Harbour", 5.0), (2, "Quarry", 6.0)], "id bigint, name string, budget double") \
        .write.parquet(f"{scratch}/departments")
    old = [(1, "Ida", "Moss", 2, "", 1.0), (2, "Ole", "Fenn", 4, "", 2.0), (7, "Una", None, None, "old", 3.0)]
    spark.createDataFrame(old, "id bigint, first_name string, last_name string, department_id bigint, "
                               "department_name string, salary double") \
        .withColumn("hire_date", F.lit("2025-01-01").cast("timestamp_ntz")).write.parquet(f"{scratch}/employees")
    report = S.grow_staff(spark, names, scratch, 3, 40, seed=9).collect()
    assert [r["rows"] for r in report] == [3, 40, 43]
    departments = {r["id"]: r["name"] for r in spark.read.parquet(f"{scratch}/departments").collect()}
    assert sorted(departments) == [1, 2, 3, 4, 5] and departments[1] == "Harbour"
    staff = {r["id"]: r for r in spark.read.parquet(f"{scratch}/employees").collect()}
    assert sorted(staff) == [1, 2, 7, *range(8, 48)]
    assert all(r["department_name"] == departments.get(r["department_id"]) for r in staff.values())
    assert {r["department_id"] for i, r in staff.items() if i > 7} == {1, 2, 3, 4, 5}
    assert [(i, staff[i]["first_name"], staff[i]["salary"]) for i in (1, 2, 7)] == [
        (1, "Ida", 1.0), (2, "Ole", 2.0), (7, "Una", 3.0)]

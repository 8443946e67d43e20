"""Numbers within groups that fill several tasks."""

from __future__ import annotations

from fleetkpi.operators.numbering import numbered


def test_numbers_are_consecutive_across_tasks(spark):
    rows = [("hot", i % 501) for i in range(2000)] + [("small", None), ("small", 3)] + [(f"g{i}", i) for i in range(50)]
    df = spark.createDataFrame(rows, "name string, value int").repartition(7)
    found = sorted(map(tuple, numbered(df, ["name"], ["value"], "place", "size").collect()), key=lambda r: (r[0], r[2]))
    expected = sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0))
    assert [r[:2] for r in found] == expected
    sizes = {name: sum(r[0] == name for r in rows) for name, _ in rows}
    assert all(size == sizes[name] for name, _, _, size in found)
    assert [r[2] for r in found if r[0] == "hot"] == list(range(2000))


def test_without_a_group_all_rows_are_numbered(spark):
    found = numbered(spark.range(100).repartition(5), [], ["id"]).collect()
    assert sorted((r.number, r.id) for r in found) == [(i, i) for i in range(100)]
    assert numbered(spark.range(0), [], ["id"]).collect() == []

"""Loads and streams write rows that lie by month already as they come.  All rows are made up for the tests."""

from pyspark.sql import functions as F
from tillroll.plans import loads, runs
from tillroll.plans.star import Layers


def lines(spark, *rows):
    return spark.createDataFrame(rows, "id string, day string, amount int").withColumn("day", F.to_date("day"))


def test_a_load_stores_only_what_it_must(spark, tmp_path, monkeypatch):
    stored, store = [], runs.materialise
    monkeypatch.setattr(runs, "materialise", lambda df: stored.append(df) or store(df))
    path = f"{tmp_path}/fact"
    load = lambda new, current: runs.load_fact(spark, path, new, current, ["id"], "day")
    read = lambda: {(r.id, str(r.day), r.amount) for r in spark.read.parquet(path).collect()}

    first = lines(spark, ("a", "2026-01-05", 1), ("b", "2026-01-06", 1), ("c", "2026-02-01", 1), ("d", "2026-03-01", 1))
    assert load(first, first) == 4 and not stored
    # All of February is replaced, so its old rows are not read again.
    again = lines(spark, ("c", "2026-02-01", 2))
    assert load(again, first) == 1 and len(stored) == 1
    # In January one line moves in from March and one is withdrawn.
    moved = lines(spark, ("d", "2026-01-07", 3))
    assert load(moved, first.where("id != 'b'")) == 1
    assert read() == {("a", "2026-01-05", 1), ("c", "2026-02-01", 2), ("d", "2026-01-07", 3)}


def test_loaded_sales_are_not_arranged_again(spark, data_root, tmp_path, monkeypatch):
    stored, store = [], loads.materialise
    monkeypatch.setattr(loads, "materialise", lambda df: stored.append(df) or store(df))
    loads.load_new_files(Layers(spark, f"{data_root}/sf0.001"), f"{tmp_path}/star")
    facts_stored = [df for df in stored if "gross_margin_usd" in df.columns]
    assert facts_stored
    assert not any("Rebalance" in df._jdf.queryExecution().analyzed().toString() for df in facts_stored)

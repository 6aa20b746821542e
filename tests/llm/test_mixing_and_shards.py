"""Mixing to target weights and shards along the curve, on small invented tables."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm.curve_shards import curve_shards, hilbert_index, write_shards
from tillroll.llm.mixing import cyclic_weights, mixed, with_copies

COLUMNS = "doc_id long, text string, source string, lang string"


def invented(spark):
    rows = [(i, "word " * (1 + i % 7), f"s{i % 5}" if i % 5 else None, "en" if i % 3 else None) for i in range(3000)]
    rows += [(5000 + i, "few words", "tiny", "de") for i in range(3)] + [(6000, None, "none", "en"), (6001, None, None, None)]
    return spark.createDataFrame(rows, COLUMNS).withColumn("size", F.lit("x")).withColumn("copies", F.lit(None).cast("int"))


def test_sources_reach_their_targets(spark):
    docs = invented(spark)
    weights = cyclic_weights(docs, [3, 1, 2])
    assert [r.weight for r in weights.orderBy(F.col("source").asc_nulls_last()).collect()] == [3, 1, 2, 3, 1, 2, 3]
    rows = with_copies(docs, weights, share=1.5, most=2.0).collect()
    assert len(rows) == docs.count()
    sizes, target, taken = {}, {}, {}
    for r in rows:
        source = r.doc.source
        sizes[source], target[source] = r.source_size, r.target
        taken[source] = taken.get(source, 0) + r["size"] * r.copies
        assert r.copies <= 2
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, size in sizes.items():
        assert target[source] <= 2 * size
        assert taken[source] == pytest.approx(target[source], rel=0.1, abs=1)
    open_rates = {target[s] / w for s, w in weights.collect() if target[s] < 2 * sizes[s] - 1e-6}
    assert max(open_rates) == pytest.approx(min(open_rates))
    out = mixed(docs, weights, share=1.5, most=2.0)
    assert out.columns == docs.columns
    assert out.count() == sum(r.copies for r in rows)


def test_rows_without_an_id_are_drawn_one_by_one(spark):
    docs = spark.createDataFrame([(None, f"text {i} of many", "a", "en") for i in range(2000)], COLUMNS)
    taken = with_copies(docs, cyclic_weights(docs, [1]), share=1.5, most=2.0).agg(F.sum(F.col("size") * F.col("copies"))).first()[0]
    assert taken == pytest.approx(1.5 * 8000, rel=0.05)


def test_the_curve_visits_neighbours_in_turn():
    for dimensions, bits in ((2, 4), (3, 3)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
        index = hilbert_index(list(cells.T), bits)
        assert sorted(index) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_shards_are_even_gapless_and_hold_every_row(spark, tmp_path):
    docs = invented(spark).withColumn("n", F.length("text"))
    docs = docs.union(docs.limit(7))
    placed = curve_shards(docs, 40, ["source", "lang"], ["n"])
    slots = {}
    for r in placed.select("shard", "slot").collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(slots) == list(range(40))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    boxes = placed.groupBy("shard").agg(F.countDistinct("doc.source").alias("n")).agg(F.avg("n")).first()[0]
    assert boxes < 4
    write_shards(placed.limit(50), str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 50


def test_empty_tables(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert mixed(none, cyclic_weights(none, [1])).count() == 0
    assert curve_shards(none, 4, ["source"], []).count() == 0
    few = curve_shards(spark.createDataFrame([(None, None, None, None)] * 2, COLUMNS), 4, ["source"], []).collect()
    assert sorted((r.shard, r.slot) for r in few) == [(0, 0), (2, 0)]

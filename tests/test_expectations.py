"""Tables built under rules, with made-up rows and expected counts written out."""

from pyspark.sql import functions as F

from tillroll import queries
from tillroll.plans.expectations import DROP, FAIL, WARN, Expectation, build_table


def test_rules_warn_drop_and_refuse(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (2, None), (None, "b"), (None, None)], "n int, s string")
    path = f"{tmp_path}/table"
    rules = [Expectation("named", F.col("s").isNotNull(), WARN), Expectation("numbered", F.col("n") > 0, DROP),
             Expectation("small", F.col("n") < 2, DROP)]
    counts = {r.expectation: tuple(r)[2:] for r in build_table(rows, rules, path).collect()}
    assert counts == {"named": (2, 2, False), "numbered": (2, 2, False), "small": (1, 1, False)}
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(1, "a")]
    refused = build_table(rows, [Expectation("named", F.col("s").isNotNull(), FAIL)], path).first()
    assert tuple(refused) == ("named", "fail", 2, 2, True)
    assert spark.read.parquet(path).count() == 1
    assert build_table(rows.limit(0), rules, path).where("passed_rows + failed_rows > 0").count() == 0


def test_till_line_rules_follow_each_other(spark, data_root):
    for name in ("sf0.001", "odd"):
        folder = f"{data_root}/{name}"
        rules = queries.build_expectations(spark, folder).collect()
        till = [r for r in rules if r.table_name == "pos_sales_line"]
        assert len(rules) == 8
        assert all(a.passed_rows == b.passed_rows + b.failed_rows for a, b in zip(till, till[1:]))
        assert till[-1].passed_rows == queries.pos_sales_line(spark, folder).count()
        assert sum(r.failed_rows for r in till) == queries.quarantine_pos_sales_line(spark, folder).count()

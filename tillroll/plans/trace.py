"""Lineage and comparison views: one receipt traced, result sets compared, dictionary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.contracts import CONTRACTS, GOLD_ORDER
from tillroll.functions.columns import norm_id, try_num
from tillroll.operators.dedup import number_copies
from tillroll.plans import gold, silver


def default_receipt(pos_raw: DataFrame, store_id: str = "999") -> DataFrame:
    """One-row frame: the receipt of a store with most raw lines, ties to the smallest number."""
    rows = pos_raw.where(norm_id("str_nbr") == store_id).groupBy(norm_id("trx_id").alias("transaction_id")).agg(
        F.count(F.lit(1)).alias("__n"))
    return rows.orderBy(F.col("__n").desc(), F.col("transaction_id").try_cast("bigint").asc_nulls_last(),
                        F.col("transaction_id").asc()).limit(1).select(F.lit(store_id).alias("store_id"),
                                                                       "transaction_id")


def receipt_trace(layers, store_id: str | None = None, transaction_id: str | None = None) -> DataFrame:
    """Every raw row of one receipt with where it ended up: fact, silver, quarantine or duplicate."""
    raw = layers.raw["pos_tlog"]
    if store_id is None or transaction_id is None:
        receipt = default_receipt(raw, store_id or "999")
    else:
        receipt = raw.sparkSession.range(1).select(F.lit(store_id).alias("store_id"),
                                                   F.lit(transaction_id).alias("transaction_id"))
    mine = raw.join(F.broadcast(receipt), (norm_id("str_nbr") == F.col("store_id"))
                    & (norm_id("trx_id") == F.col("transaction_id")), "left_semi")
    # Only this receipt goes through the layers; copies of a line share its store and receipt number.
    layers = layers.over(pos_tlog=mine, ecom_orders=layers.raw["ecom_orders"].limit(0))
    numbered = number_copies(mine, silver.POS_NATURAL_KEY, [F.col("_source_file"), F.col("_row_number")], "__copy")
    checked = layers.pos_checked.select("_source_file", "_row_number", "failure_reason")
    # Lines of two registers can share an id, so each goes by the place of its raw row instead of the receipt number.
    place = F.concat_ws(":", "_row_number", "_source_file")
    lines = silver.pos_sales_line(layers.pos_checked.withColumn("transaction_id", place))
    fact = gold.fct_sales_line(gold.kept_sales_lines(lines, layers.online_sales_line), layers.dim_store, layers.dim_product,
                               layers.dim_promotion, layers.product_cost)
    fact = fact.select(F.col("transaction_id").alias("__place"), "product_id", "store_id", "promotion_id", "net_sales_amount_usd",
                       "gross_margin_usd", F.lit(True).alias("__in_fact"))
    fact = (fact.join(layers.dim_product.select("product_id", "product_name"), "product_id", "left")
            .join(layers.dim_store.select("store_id", "store_name"), "store_id", "left")
            .join(layers.dim_promotion.select("promotion_id", "promotion_name"), "promotion_id", "left"))
    j = (numbered.join(checked, ["_source_file", "_row_number"], "left")
         .join(fact, place == F.col("__place"), "left"))
    stage = (F.when(F.col("__copy") > 1, F.lit("duplicate"))
             .when(F.col("failure_reason").isNotNull(), F.lit("quarantine"))
             .when(F.col("__in_fact"), F.lit("fact"))
             .otherwise(F.lit("silver")))
    in_fact = stage == "fact"
    return j.select("_source_file", "_row_number", try_num("ln_nbr", "int").alias("line_number"),
                    stage.alias("stage_kept"),
                    F.when(in_fact, F.col("product_name")).alias("product_name"),
                    F.when(in_fact, F.col("store_name")).alias("store_name"),
                    F.when(in_fact, F.col("promotion_name")).alias("promotion_name"),
                    F.when(in_fact, F.col("net_sales_amount_usd")).alias("net_sales"),
                    F.when(in_fact, F.col("gross_margin_usd")).alias("gross_margin"))


def compare_results(expected: DataFrame, actual: DataFrame, keys: Sequence[str],
                    tolerance: float = 0.011, relative: float = 1e-6) -> DataFrame:
    """Compare two result sets of one query cell by cell.

    Numbers are compared after rounding to cents with a tolerance of
    max(``tolerance``, ``relative`` x |value|); booleans as 0/1; other values as text.
    Each key gets one row: status 'same', 'missing' (only in expected), 'extra'
    (only in actual) or 'different', with the names of the differing columns.
    """
    values = [c for c in expected.columns if c not in keys and c in actual.columns]
    numeric = {f.name for f in expected.schema.fields
               if f.dataType.typeName() in ("decimal", "double", "float", "long", "integer", "short")}

    def norm(df: DataFrame, side: str) -> DataFrame:
        cols = [F.col(k).cast("string").alias(k) for k in keys]
        for c in values:
            if c in numeric:
                cols.append(F.round(F.col(c).cast("double"), 2).alias(f"{side}{c}"))
            elif df.schema[c].dataType.typeName() == "boolean":
                cols.append(F.col(c).cast("int").cast("string").alias(f"{side}{c}"))
            else:
                cols.append(F.col(c).cast("string").alias(f"{side}{c}"))
        return df.select(*cols, F.lit(True).alias(f"{side}present"))

    e, a = norm(expected, "e__"), norm(actual, "a__")
    j = e.join(a, [e[k].eqNullSafe(a[k]) for k in keys], "full")
    key_cols = [F.coalesce(e[k], a[k]).alias(k) for k in keys]
    diffs = []
    for c in values:
        ev, av = F.col(f"e__{c}"), F.col(f"a__{c}")
        if c in numeric:
            tol = F.greatest(F.lit(tolerance), F.lit(relative) * F.abs(ev))
            same = (ev.isNull() & av.isNull()) | (F.abs(ev - av) <= tol)
        else:
            same = ev.eqNullSafe(av)
        diffs.append(F.when(~F.coalesce(same, F.lit(False)), F.lit(c)))
    differing = F.concat_ws(",", *diffs) if diffs else F.lit("")
    status = (F.when(F.col("a__present").isNull(), F.lit("missing"))
              .when(F.col("e__present").isNull(), F.lit("extra"))
              .when(differing != "", F.lit("different")).otherwise(F.lit("same")))
    return j.select(*key_cols, status.alias("status"),
                    F.when(status == "different", differing).alias("differing_columns"))


def data_dictionary(star) -> DataFrame:
    """Each gold column with type, nullability, comment, and its filled-value count.

    Types and nullability come from the contracts; ``non_null_values`` is measured
    on the built tables (one aggregate per table).
    """
    parts = []
    for table in GOLD_ORDER:
        contract = CONTRACTS[table]
        df = getattr(star, table)
        counts = df.agg(*[F.count(F.col(c.name)).alias(c.name) for c in contract.columns if c.name in df.columns])
        n = len(counts.columns)
        stacked = counts.select(F.expr("stack({}, {})".format(
            n, ", ".join(f"'{c}', `{c}`" for c in counts.columns))).alias("column_name", "non_null_values"))
        meta = df.sparkSession.createDataFrame(
            [(i, c.name, c.dtype, not (c.required or c.name in contract.keys), c.comment)
             for i, c in enumerate(contract.columns)],
            "ordinal int, column_name string, data_type string, nullable boolean, comment string")
        parts.append(meta.join(stacked, "column_name", "left").select(
            F.lit(table).alias("table_name"), "ordinal", "column_name", "data_type", "nullable", "comment",
            "non_null_values"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

"""Round trips of the sinks and refusal of incomplete snapshots."""

import json
import os
import zipfile

import pytest

from tests.shop_builder import small_shop, write_shop
from trolley.plans import baskets, prep
from trolley.sources import schemas
from trolley.sources.csv_io import read_csv, write_csv
from trolley.sources.shop import SchemaMismatch, read_table
from trolley.sources.snapshot import IncompleteSnapshot, restore_table, save_snapshot
from trolley.sources.tables import RunFolder, list_dir
from trolley.sources.zipped_csv import read_zipped_table

# Made-up product names with the awkward characters real catalogs carry.
ODD_PRODUCTS = [(1, '9" Pie, Deep', 4, 3), (2, "Trailing blank ", 1, 1), (3, "double  space", 1, 1),
                (4, None, None, 2), (5, "Crème brûlée", 2, None), (6, "", 3, 3),
                (7, 'say ""hi""', 1, 1), (8, "NA", 1, 1)]


def test_csv_round_trip_keeps_text_exactly(spark, scratch):
    df = spark.createDataFrame(ODD_PRODUCTS, schemas.PRODUCTS)
    path = write_csv(df, f"{scratch}/products")
    back = read_csv(spark, path, schemas.PRODUCTS)
    assert sorted(back.collect(), key=lambda r: r.product_id) == \
        sorted(df.collect(), key=lambda r: r.product_id)


def test_export_table_csv_reads_back_the_products(spark, data_root):
    sf = f"{data_root}/sf0.001"
    exported = prep.export_table_csv(spark, sf)
    original = read_table(spark, sf, "products")
    assert exported.exceptAll(original).count() == 0
    assert original.exceptAll(exported).count() == 0


def test_basket_file_round_trip(spark, data_root, scratch):
    sf = f"{data_root}/sf0.01"
    written = baskets.write_basket_file(spark, sf, out_dir=scratch)
    text_dir = [d for d in list_dir(spark, f"{scratch}/runs")][0]
    folder = f"{scratch}/runs/{text_dir}/baskets"
    attempt = [d for d in list_dir(spark, folder) if d.startswith("attempt-")][0]
    lines = [r.value for r in spark.read.text(f"{folder}/{attempt}").collect()]
    parsed = {r.basket_no: sorted(r.items) for r in baskets.read_basket_file(spark, sf).collect()}
    assert len(lines) == written.count() == len(parsed)
    from pyspark.sql import functions as F
    from trolley.functions.baskets import basket_items
    reread = spark.createDataFrame([(line,) for line in lines], "line string").select(
        basket_items("line").alias("items"))
    assert sorted(tuple(r.items) for r in reread.collect()) == \
        sorted(tuple(v) for v in parsed.values())


def test_zipped_csv_reads_only_the_named_member(spark, scratch):
    archive = f"{scratch}/products.csv.zip"
    csv_text = ('product_id,product_name,aisle_id,department_id\n'
                '1,"9"" Pie, Deep",4,3\n2,Plain,,NA\n3,NA,1,1\n')
    with zipfile.ZipFile(archive, "w") as zf:
        zf.writestr("products.csv", csv_text)
        zf.writestr("notes.csv", "a,b\n1,2\n")
    df = read_zipped_table(spark, archive, schemas.PRODUCTS, f"{scratch}/staged")
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [(1, '9" Pie, Deep', 4, 3), (2, "Plain", None, None), (3, None, 1, 1)]


def test_declared_schema_is_enforced(spark, scratch):
    spark.createDataFrame([(1, "x")], "product_id int, product_name string") \
        .write.parquet(f"{scratch}/products.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "products")


def test_snapshot_restore_and_refusal(spark, scratch):
    root = f"{scratch}/snap"
    with pytest.raises(IncompleteSnapshot):
        restore_table(spark, root, "t")
    first = spark.createDataFrame([(1, None), (2, 0.1 + 0.2)], "k long, v double")
    save_snapshot(spark, root, {"t": first})
    # a later save that stops before publishing its marker stays invisible
    unfinished = RunFolder.open(spark, root)
    unfinished.table("t", lambda: spark.createDataFrame([(9, 9.0)], "k long, v double"))
    restored = restore_table(spark, root, "t")
    assert sorted(restored.collect(), key=lambda r: r.k) == sorted(first.collect(),
                                                                   key=lambda r: r.k)


def test_restore_refuses_a_snapshot_missing_rows(spark, scratch):
    root = f"{scratch}/snap"
    save_snapshot(spark, root, {"t": spark.createDataFrame([(1,), (2,)], "k long")})
    run = [r for r in list_dir(spark, f"{root}/runs")][-1]
    marker = f"{root}/runs/{run}/_COMMITTED"
    meta = json.load(open(marker))
    meta["tables"][0]["n_rows"] = 3
    with open(marker, "w") as fh:
        json.dump(meta, fh)
    # the local file system keeps a checksum beside each file; drop the stale one
    os.remove(f"{root}/runs/{run}/._COMMITTED.crc")
    with pytest.raises(IncompleteSnapshot):
        restore_table(spark, root, "t")


def test_build_demand_reports_writes_every_report(spark, scratch, tmp_path):
    folder = small_shop(spark, str(tmp_path))
    report = {r.report: r.n_rows for r in
              prep_reports(spark, folder, scratch).collect()}
    assert len(report) == 11 and report["department_volume"] == 3
    again = {r.report: r.n_rows for r in prep_reports(spark, folder, scratch).collect()}
    assert again == report


def prep_reports(spark, folder, out):
    from trolley.plans.demand import build_demand_reports
    return build_demand_reports(spark, folder, out_dir=out)


def test_materialize_writes_a_fresh_table_and_reads_it_back(spark):
    from trolley.session import shared_dir
    from trolley.sources.tables import materialize
    df = spark.createDataFrame([(1, "a"), (2, None), (2, None)], "k long, v string")
    first, second = materialize(df, "probe"), materialize(df, "probe")
    assert sorted(first.collect(), key=str) == sorted(df.collect(), key=str)
    assert first.inputFiles() and not set(first.inputFiles()) & set(second.inputFiles())
    assert len(list_dir(spark, f"{shared_dir(spark)}/trolley/materialized/probe")) == 2


def test_dedupe_keeps_pruning_and_filters_at_the_scan(spark, data_root):
    from trolley.sources.shop import load_shop
    shop = load_shop(spark, os.path.join(data_root, "sf0.001"))
    lines_plan = shop.prior_lines.select("order_id", "product_id")._jdf.queryExecution() \
        .executedPlan().toString()
    # only the two columns read are scanned, not the whole row
    assert "ReadSchema: struct<order_id:bigint,product_id:bigint>" in lines_plan
    orders_plan = shop.orders_in("prior").select("order_id")._jdf.queryExecution() \
        .optimizedPlan().toString()
    # the eval_set filter sits below the deduplicating aggregate
    assert orders_plan.index("Aggregate") < orders_plan.index("Filter")


def test_lines_are_shuffled_once_to_be_joined_to_their_orders(spark, data_root):
    from trolley.sources.shop import load_shop
    folder = os.path.join(data_root, "sf0.001")
    orders = read_table(spark, folder, "shop_orders").select("order_id").hint("merge")
    joined = load_shop(spark, folder).prior_lines.select("order_id", "product_id").join(orders, "order_id")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    # one for the lines, one for the orders
    assert plan.count("Exchange hashpartitioning") == 2


def test_validation_reads_the_lines_once(spark, tmp_path, scratch):
    from trolley.sources.shop import load_shop
    from trolley.sources.tables import latest_committed
    orders = [(1, 1, "prior", 1, 0, 10, None), (2, 1, "train", 2, 0, 10, 1.0)]
    folder = write_shop(spark, str(tmp_path), orders, [(1, 1, 2, 0), (1, 1, 2, 0), (1, 7, 3, 0), (9, 1, 1, 0)],
                        [(2, 1, 1, 1), (2, 8, 2, 0)], [(1, "Apple", 1, 1)], [(1, "fruit", 1)], [(1, "produce")])
    found = {r.check: r.n_bad for r in prep.validate_shop_tables(spark, folder, out_dir=scratch).collect()}
    assert {name: n for name, n in found.items() if n} == {"orphan_line": 1, "unknown_product": 2, "no_first_line": 1}
    run = latest_committed(spark, scratch)
    assert run.read("valid/order_lines_prior").collect() == [(1, 1, 2, 0)]
    assert run.read("valid/order_lines_train").collect() == [(2, 1, 1, 1)]
    raw = [read_table(spark, folder, f"order_lines_{table}") for table in ("prior", "train")]
    checked = prep.materialize(prep.checked_lines(load_shop(spark, folder), *raw), "checked_lines")
    checks = prep.violations(load_shop(spark, folder), checked)
    assert not [path for bad in checks.values() for path in bad.inputFiles() if "order_lines" in path]

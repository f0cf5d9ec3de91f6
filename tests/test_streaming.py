"""Streams that arrive in batches, repeat lines late and restart midway."""

import os

from pyspark.sql import functions as F

from trolley.sources import schemas
from trolley.streaming import counts, upserts


def _landing(spark, folder, products, aisles, departments, orders):
    spark.createDataFrame(products, schemas.PRODUCTS).write.parquet(f"{folder}/products.parquet")
    spark.createDataFrame(aisles, schemas.AISLES).write.parquet(f"{folder}/aisles.parquet")
    spark.createDataFrame(departments, schemas.DEPARTMENTS) \
        .write.parquet(f"{folder}/departments.parquet")
    spark.createDataFrame(orders, schemas.ORDERS).write.parquet(f"{folder}/shop_orders.parquet")


def _drop_batch(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append") \
        .parquet(f"{folder}/{name}.parquet")


def test_counts_survive_restart_and_late_repeats(spark, scratch):
    data, state = f"{scratch}/data", f"{scratch}/state"
    _landing(spark, data, [(1, "a", 1, 1), (2, "b", 2, 1)], [(1, "fruit", 1), (2, "milk", 1)],
             [(1, "produce")], [(10, 1, "prior", 1, 0, 9, None)])
    _drop_batch(spark, data, "order_lines_prior",
                [(10, 1, 1, 0), (10, 2, 2, 1), (11, 1, 1, 1)], schemas.ORDER_LINES)
    first = {r.aisle: (r.n_lines, r.n_reordered) for r in
             counts.stream_aisle_reorder_counts(spark, data, state_dir=state).collect()}
    assert first == {"fruit": (2, 1), "milk": (1, 1)}
    # a new batch repeats two earlier lines exactly and adds one unknown product
    _drop_batch(spark, data, "order_lines_prior",
                [(10, 1, 1, 0), (11, 1, 1, 1), (12, 99, 1, 0)], schemas.ORDER_LINES)
    second = {r.aisle: (r.n_lines, r.n_reordered) for r in
              counts.stream_aisle_reorder_counts(spark, data, state_dir=state).collect()}
    assert second == {"fruit": (2, 1), "milk": (1, 1), None: (1, 0)}
    # a restart with nothing new changes nothing
    third = {r.aisle: (r.n_lines, r.n_reordered) for r in
             counts.stream_aisle_reorder_counts(spark, data, state_dir=state).collect()}
    assert third == second


def test_purchase_counts_merge_batches_idempotently(spark, scratch):
    data, state = f"{scratch}/data", f"{scratch}/state"
    orders = [(10, 1, "prior", 1, 0, 9, None), (11, 1, "prior", 2, 0, 9, 3.0),
              (12, 1, " Prior", 3, 0, 9, 3.0), (13, 1, "train", 4, 0, 9, 3.0)]
    _landing(spark, data, [(1, "a", 1, 1)], [(1, "fruit", 1)], [(1, "produce")], orders)
    _drop_batch(spark, data, "order_lines_prior", [(10, 1, 1, 0), (11, 1, 1, 1)],
                schemas.ORDER_LINES)
    upserts.upsert_purchase_counts(spark, data, state_dir=state)
    _drop_batch(spark, data, "order_lines_prior", [(11, 1, 1, 1), (12, 1, 1, 1), (13, 1, 1, 1)],
                schemas.ORDER_LINES)
    table = upserts.upsert_purchase_counts(spark, data, state_dir=state).collect()
    assert [tuple(r) for r in table] == [(1, 1, 3, 1, 3)]


def test_orders_table_keeps_one_row_per_order(spark, scratch):
    data, state = f"{scratch}/data", f"{scratch}/state"
    rows = [(1, 1, " TRAIN", 2, 0, 9, 1.0), (2, 1, "prior", 1, 0, 9, None)]
    _drop_batch(spark, data, "shop_orders", rows, schemas.ORDERS)
    upserts.upsert_orders_table(spark, data, state_dir=state)
    _drop_batch(spark, data, "shop_orders", rows, schemas.ORDERS)
    table = upserts.upsert_orders_table(spark, data, state_dir=state)
    got = sorted(tuple(r) for r in table.collect())
    assert got == [(1, 1, "train", 2, 0, 9, 1.0), (2, 1, "prior", 1, 0, 9, None)]
    assert table.groupBy("order_id").count().filter(F.col("count") > 1).count() == 0


def test_purchase_counts_compact_and_keep_merging(spark, scratch):
    data, state = f"{scratch}/data", f"{scratch}/state"
    orders = [(10, 1, "prior", 1, 0, 9, None), (11, 1, "prior", 2, 0, 9, 3.0),
              (12, 1, "prior", 3, 0, 9, 3.0), (20, 2, "prior", 1, 0, 9, None)]
    _landing(spark, data, [(1, "a", 1, 1), (2, "b", 1, 1)], [(1, "fruit", 1)], [(1, "produce")],
             orders)
    batches = [[(10, 1, 1, 0)], [(11, 1, 1, 1), (20, 2, 1, 0)], [(10, 1, 1, 0)], [(12, 1, 1, 1)]]
    for rows in batches[:3]:
        _drop_batch(spark, data, "order_lines_prior", rows, schemas.ORDER_LINES)
        upserts.upsert_purchase_counts(spark, data, state_dir=state, compact_after=2)
    # the second run found batches 0 and 1 after no base and folded them
    assert [b for b, _ in upserts.committed_bases(spark, f"{state}/base")] == [1]
    _drop_batch(spark, data, "order_lines_prior", batches[3], schemas.ORDER_LINES)
    table = upserts.upsert_purchase_counts(spark, data, state_dir=state, compact_after=2)
    # batches 2 and 3 followed the base, so the fourth run folded them too
    assert [b for b, _ in upserts.committed_bases(spark, f"{state}/base")] == [1, 3]
    assert sorted(tuple(r) for r in table.collect()) == [(1, 1, 3, 1, 3), (2, 2, 1, 1, 1)]


def test_running_jobs_remember_earlier_batches_in_tables_not_in_memory(spark, scratch):
    data = f"{scratch}/data"
    _landing(spark, data, [(1, "a", 1, 1), (2, "b", 2, 1)], [(1, "fruit", 1), (2, "milk", 1)], [(1, "produce")],
             [(10, 1, "prior", 1, 0, 9, None), (11, 1, "prior", 2, 0, 9, 3.0)])
    for rows in ([(10, 1, 1, 0), (10, 1, 1, 0), (11, 2, 1, 1)], [(11, 2, 1, 1), (11, 1, 2, 1)], [(10, 1, 1, 0)]):
        _drop_batch(spark, data, "order_lines_prior", rows, schemas.ORDER_LINES)
    jobs = {"stream_department_volume": [("produce", 3)], "stream_aisle_reorder_counts": [("fruit", 2, 1), ("milk", 1, 1)],
            "upsert_purchase_counts": [(1, 1, 2, 1, 2), (1, 2, 1, 2, 2)]}
    for name, expected in jobs.items():
        job = getattr(counts, name, None) or getattr(upserts, name)
        got = job(spark, data, state_dir=f"{scratch}/{name}", max_files_per_trigger=1)
        assert sorted(tuple(r) for r in got.collect()) == expected
        # a state store would hold every line ever seen
        assert not os.path.exists(f"{scratch}/{name}/progress/state")
        assert len(os.listdir(f"{scratch}/{name}/seen")) == 3


def test_seen_lines_lie_by_order(spark, scratch):
    data, state, coalesce = f"{scratch}/data", f"{scratch}/state", "spark.sql.adaptive.coalescePartitions.enabled"
    _landing(spark, data, [(1, "a", 1, 1)], [(1, "fruit", 1)], [(1, "produce")], [(1, 1, "prior", 1, 0, 9, None)])
    lines = [(order, product, product, 0) for order in range(1, 9) for product in range(1, 9)]
    _drop_batch(spark, data, "order_lines_prior", lines + lines[:9], schemas.ORDER_LINES)
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        got = counts.stream_department_volume(spark, data, state_dir=state)
    finally:
        spark.conf.set(coalesce, before)
    assert {tuple(r) for r in got.collect()} == {("produce", 8), (None, 56)}
    seen = spark.read.parquet(f"{state}/seen/*/*").select("order_id", F.input_file_name().alias("file"))
    assert seen.count() == 64 and seen.select("file").distinct().count() > 1
    assert seen.distinct().count() == 8

"""Feature runs that stop and start again, on the small shop."""

import pytest

from tests.shop_builder import small_shop
from trolley.plans import features
from trolley.sources import tables


def test_stopped_run_goes_on_from_its_tables_unless_inputs_changed(spark, tmp_path, scratch, monkeypatch):
    shop_dir = small_shop(spark, str(tmp_path))
    written, write = [], tables.write_attempt

    def until(last):
        """Write tables up to ``last``, then fail as a lost driver would."""
        def attempt(df, table_dir, *rest, **options):
            name = table_dir.rsplit("/", 1)[1]
            if name == last:
                raise KeyboardInterrupt
            written.append(name)
            return write(df, table_dir, *rest, **options)
        monkeypatch.setattr(tables, "write_attempt", attempt)

    until("reorder_labels")
    with pytest.raises(KeyboardInterrupt):
        features.build_reorder_features_run(spark, shop_dir, out_dir=scratch)
    assert tables.latest_committed(spark, scratch) is None
    until("reorder_features")
    with pytest.raises(KeyboardInterrupt):
        features.build_reorder_features_run(spark, shop_dir, out_dir=scratch)
    until(None)
    counts = {r.table_name: r.n_rows for r in features.build_reorder_features_run(spark, shop_dir, out_dir=scratch).collect()}
    first = ["cart_start_report", "labelled_history", "order_timeline", "product_periodicity"]
    assert written == [*first, "reorder_labels", "reorder_features"]
    assert counts["reorder_features"] == counts["reorder_labels"] == 6
    assert tables.latest_committed(spark, scratch).read("order_timeline").count() == 5

    # a run that stopped before its inputs changed lends nothing
    written.clear()
    until("reorder_labels")
    with pytest.raises(KeyboardInterrupt):
        features.build_reorder_features_run(spark, shop_dir, out_dir=scratch)
    orders = spark.read.parquet(f"{shop_dir}/shop_orders.parquet")
    orders.filter("user_id = 1").write.mode("append").parquet(f"{shop_dir}/shop_orders.parquet")
    until(None)
    features.build_reorder_features_run(spark, shop_dir, out_dir=scratch)
    assert written == [*first, *first, "reorder_labels", "reorder_features"]

"""Building blocks against plain single-window or brute-force versions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from trolley.functions.calendar import day_rank, weekday_name
from trolley.functions.scores import attractiveness, effective_periodicity
from trolley.operators.grouping import cross_table
from trolley.operators.quantiles import histogram, quantiles_from_histogram
from trolley.operators.scans import previous_value, running_sum


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((x is None, x or 0) for x in r))


@pytest.fixture(scope="module")
def series(spark):
    rng = random.Random(7)
    rows = []
    for user in range(1, 30):
        # one large key spanning many blocks, others short; some tied positions
        n = 300 if user == 1 else rng.randint(1, 12)
        for pos in range(1, n + 1):
            step = pos if rng.random() > 0.1 else max(1, pos - 1)
            gap = None if rng.random() < 0.1 else float(rng.randint(0, 30))
            rows.append((user, step, gap))
    return spark.createDataFrame(rows, "user_id long, order_number int, gap double")


def test_running_sum_equals_range_window(series):
    expected = series.withColumn("day", F.sum("gap").over(
        Window.partitionBy("user_id").orderBy("order_number")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    got = running_sum(series, ["user_id"], "order_number", "gap", "day", block_size=4)
    assert _sorted(got.collect()) == _sorted(expected.collect())


def test_previous_value_equals_lag(spark):
    rng = random.Random(3)
    rows = [(k, pos, float(rng.randint(0, 99))) for k in range(5)
            for pos in rng.sample(range(1, 500), 60 if k == 0 else 5)]
    df = spark.createDataFrame(rows, "k long, pos int, v double")
    expected = df.withColumn("prev", F.lag("v").over(Window.partitionBy("k").orderBy("pos")))
    got = previous_value(df, ["k"], "pos", "v", "prev", block_size=8)
    assert _sorted(got.collect()) == _sorted(expected.collect())


def test_cross_table_fills_zero_cells(spark):
    df = spark.createDataFrame([(0, "a"), (0, "a"), (1, "b"), (None, "a"), (2, None)],
                               "code int, name string")
    got = {(r.code, r.name): r.n for r in cross_table(df, "code", "name").collect()}
    assert got == {(0, "a"): 2, (0, "b"): 0, (1, "a"): 0, (1, "b"): 1}


def test_quantiles_interpolate_between_order_statistics(spark):
    import numpy as np
    values = [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5]
    df = spark.createDataFrame([(v,) for v in values], "x long")
    row = quantiles_from_histogram(histogram(df, "x"), "x", {"a": 0.25, "b": 0.5, "c": 0.9}).first()
    assert (row.a, row.b, row.c) == tuple(np.quantile(values, [0.25, 0.5, 0.9]))


def test_weekday_names_and_ranks(spark):
    df = spark.createDataFrame([(0,), (5,), (6,), (7,), (9,), (None,)], "order_dow int")
    rows = df.select(weekday_name("order_dow").alias("w")).select(
        "w", day_rank("w").alias("r")).collect()
    assert [(r.w, r.r) for r in rows] == [("Sunday", 1), ("Friday", 6), ("Saturday", 7),
                                          ("Saturday", 7), ("Saturday", 7), (None, None)]


def test_attractiveness_is_not_clamped(spark):
    df = spark.createDataFrame([(0.0, 7.0), (7.0, 7.0), (28.0, 7.0), (35.0, 7.0), (None, 7.0)],
                               "d double, p double")
    got = [r[0] for r in df.select(attractiveness("d", "p")).collect()]
    assert got[:3] == [0.0, 1.0, 0.0] and got[3] < 0 and got[4] is None
    periods = spark.createDataFrame([(None,), (3.0,), (12.5,)], "periodicity double")
    assert [r[0] for r in periods.select(effective_periodicity()).collect()] == [7.0, 7.0, 12.5]


def test_range_split_quantiles_match_numpy_per_group(spark):
    import numpy as np
    rng = random.Random(11)
    rows = []
    for g in range(4):
        for _ in range(rng.randint(1, 600)):
            # group 0 is nearly all one value; the others spread or repeat
            v = 5 if g == 0 and rng.random() < 0.95 else rng.choice(
                [rng.randint(0, 10), rng.randint(0, 10 ** 6)])
            rows.append((g, v))
    rows.append((9, 42))
    # a group whose key is NULL keeps its own quantiles
    rows += [(None, 7), (None, 9), (None, 9), (None, 30)]
    df = spark.createDataFrame(rows, "g int, x long")
    qs = {"a": 0.0, "b": 0.25, "c": 0.5, "d": 0.9, "e": 1.0}
    for n_buckets in (2, 5, 256):
        got = {r.g: (r.a, r.b, r.c, r.d, r.e) for r in quantiles_from_histogram(
            histogram(df, "x", ["g"]), "x", qs, group=["g"], n_buckets=n_buckets).collect()}
        for g in {r[0] for r in rows}:
            values = [v for k, v in rows if k == g]
            expected = tuple(np.quantile(values, list(qs.values())))
            assert got[g] == pytest.approx(expected), (n_buckets, g)


def test_quantiles_of_nothing_are_one_null_row(spark):
    df = spark.createDataFrame([(None,)], "x long")
    rows = quantiles_from_histogram(histogram(df, "x"), "x", {"m": 0.5}).collect()
    assert [r.m for r in rows] == [None]

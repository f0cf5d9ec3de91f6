"""Writes small hand-made shop tables (with the declared schemas) to a folder."""

from trolley.sources import schemas


def write_shop(spark, folder, orders, lines_prior, lines_train, products, aisles, departments,
               baskets=None):
    tables = {
        "shop_orders": (orders, schemas.ORDERS),
        "order_lines_prior": (lines_prior, schemas.ORDER_LINES),
        "order_lines_train": (lines_train, schemas.ORDER_LINES),
        "products": (products, schemas.PRODUCTS),
        "aisles": (aisles, schemas.AISLES),
        "departments": (departments, schemas.DEPARTMENTS),
        "basket_text": (baskets or [], schemas.BASKET_TEXT),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def small_shop(spark, folder):
    """The small shop: three users, six products (ids 1 and 6 share a name).

    Orders 12 and 11 are out of id order on purpose; user 3 is not labelled.
    """
    orders = [
        (12, 1, "prior", 1, 0, 10, None), (11, 1, "prior", 2, 3, 14, 10.0),
        (13, 1, "prior", 3, 2, 14, 20.0), (14, 1, "train", 4, 0, 14, 12.0),
        (21, 2, "prior", 1, 1, 9, None), (22, 2, "prior", 2, 5, 9, 4.0),
        (23, 2, "train", 3, 0, 10, 2.0),
        (31, 3, "prior", 1, 6, 8, None), (32, 3, "test", 2, 6, 8, 7.0),
    ]
    baskets = {12: [1, 2], 11: [1, 3], 13: [1, 2], 14: [1, 3, 5], 21: [1, 4], 22: [4, 3],
               23: [4, 6], 31: [2]}
    user_of = {o[0]: o[1] for o in orders}
    number_of = {o[0]: o[3] for o in orders}
    seen = set()
    prior, train = [], []
    for order_id in sorted(baskets, key=lambda o: (user_of[o], number_of[o])):
        for pos, product in enumerate(baskets[order_id], start=1):
            reordered = int((user_of[order_id], product) in seen)
            seen.add((user_of[order_id], product))
            row = (order_id, product, pos, reordered)
            (train if order_id in (14, 23) else prior).append(row)
    products = [(1, "Apple", 1, 1), (2, "Milk", 2, 2), (3, "Pear", 1, 1), (4, "Yogurt", 3, 2),
                (5, '9" Pie, Deep', 4, 3), (6, "Apple", 1, 1)]
    aisles = [(1, "fruit", 1), (2, "milk", 2), (3, "yogurt", 2), (4, "pies", 3)]
    departments = [(1, "produce"), (2, "dairy"), (3, "bakery")]
    return write_shop(spark, folder, orders, prior, train, products, aisles, departments)

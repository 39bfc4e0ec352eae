"""Recommendations against a count of all partners, on made-up baskets."""

from collections import Counter, defaultdict

import numpy as np

from lens.plans.baskets import recommended


def every_partner_scored(baskets, owned, k):
    held, bought, both = defaultdict(set), Counter(), defaultdict(Counter)
    for order, product in baskets:
        held[order].add(product)
    for products in held.values():
        for p in products:
            bought[p] += 1
            both[p].update(products - {p})
    own = defaultdict(set)
    for person, product in owned:
        own[person].add(product)
    result = set()
    for person, products in own.items():
        scores = Counter()
        for p in products:
            for q, n in both[p].items():
                scores[q] += n / bought[p]
        best = sorted((-round(s, 12), q) for q, s in scores.items() if q not in products)[:k]
        result |= {(person, i + 1, q, -s) for i, (s, q) in enumerate(best)}
    return result


def test_few_partners_of_popular_products_are_looked_up(spark, tmp_path):
    rng = np.random.default_rng(5)
    draw = lambda n: np.minimum(rng.zipf(1.4, n), 900).tolist()
    baskets = {(order, p) for order in range(4000) for p in draw(rng.integers(1, 7))}
    owned = {(f"person {i}", p) for i in range(400) for p in draw(rng.integers(1, 6))}

    def staged(name, df):
        df.write.parquet(f"{tmp_path}/{name}")
        return spark.read.parquet(f"{tmp_path}/{name}")

    got = recommended(spark.createDataFrame(sorted(baskets), "order_id long, product_id long"),
                      spark.createDataFrame(sorted(owned), "person string, product_id long"), 10, staged).collect()
    assert {(r.person, r["rank"], r.product_id, r.score) for r in got} == every_partner_scored(baskets, owned, 10)
    partners = spark.read.parquet(f"{tmp_path}/tastes").join(spark.read.parquet(f"{tmp_path}/shares"), "product_id").count()
    assert spark.read.parquet(f"{tmp_path}/candidates").count() < partners / 10

"""Product pairs equal a plain count, also for an order with very many products."""

from collections import Counter
from itertools import combinations

from martkit.plans.baskets import TILE_PRODUCTS, products_ordered_together
from martkit.sources.schemas import ITEM_SNAPSHOTS


def test_equals_plain_count(spark, scratch_dir):
    large = [(9, p) for p in range(2 * TILE_PRODUCTS + 40)]
    orders = [(1, 5), (1, 7), (1, 5), (1, None), (2, 7), (2, 5), (2, 300), (3, 5), (4, None), *large]
    lines = [(2, o, i, p, 1, 1, None, None) for i, (o, p) in enumerate(orders)] + [(1, 1, 1, 900, 1, 1, None, None)]
    got = products_ordered_together(spark.createDataFrame(lines, ITEM_SNAPSHOTS), scratch_dir).collect()
    baskets = {o: {p for q, p in orders if q == o and p is not None} for o, p in orders if p is not None}
    together = Counter(pair for basket in baskets.values() for pair in combinations(sorted(basket), 2))
    alone = Counter(p for basket in baskets.values() for p in basket)
    assert {tuple(r[:5]) for r in got} == {(a, b, n, alone[a], alone[b]) for (a, b), n in together.items()} and len(got) == len(together)
    assert {r.lift for r in got if (r.product_a, r.product_b) == (5, 7)} == {3 * 4 / (4 * 3)}

"""Price audits checked against direct Python computations, including pair-by-pair overlap counts."""

import os
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from martkit.plans import pricing
from martkit.sources.tables import read_table


def key_of(text):
    if text is None or not re.fullmatch(r"[0-9]+(\.[0-9]{1,2})?", text):
        return None
    return int(Decimal(text) * 100)


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    prices = read_table(spark, d, "price_history")
    # Made-up extra versions: an inverted period, duplicates and unreadable bounds.
    extra = spark.createDataFrame(
        [(100001, "x", Decimal(1), "2021.3", "2021.06"), (100001, "x", Decimal(1), "2021.04", "2021.05"),
         (100001, "x", Decimal(1), "2021.04", "2021.05"), (100002, "y", None, "2021-01", "2021.12"),
         (100003, "z", Decimal(2), "2020.01", None), (None, "n", Decimal(2), "2020.01", "2020.12")],
        prices.schema)
    prices = prices.unionByName(extra)
    facts = read_table(spark, d, "sales_facts")
    return prices, facts, [tuple(r) for r in prices.collect()], [tuple(r) for r in facts.collect()]


def test_overlaps_match_pairwise_count(inputs):
    prices, _, prows, _ = inputs
    by_product = defaultdict(list)
    for p, _, _, f, t in prows:
        fk, tk = key_of(f), key_of(t)
        if p is not None and fk is not None and tk is not None:
            by_product[p].append((fk, tk))
    want = {}
    for p, iv in by_product.items():
        pairs = sum(1 for i in range(len(iv)) for j in range(i + 1, len(iv))
                    if iv[i][0] <= iv[j][1] and iv[j][0] <= iv[i][1])
        if pairs:
            want[p] = (len(iv), pairs)
    got = {r.product_code: (r.priced_rows, r.overlapping_pairs)
           for r in pricing.price_interval_overlaps(prices).collect()}
    assert got == want and 100001 in got


def test_unpriced_and_fanout(inputs):
    prices, facts, prows, frows = inputs
    versions = defaultdict(list)
    known = {r[0] for r in prows if r[0] is not None}
    for p, _, _, f, t in prows:
        fk, tk = key_of(f), key_of(t)
        if p is not None and fk is not None and tk is not None:
            versions[p].append((fk, tk))
    want_unpriced = Counter()
    fanout = defaultdict(lambda: [0, 0])
    for r in frows:
        region, p, y, m = r[:4]
        k = None if y is None or m is None else y * 100 + m
        hits = sum(1 for fk, tk in versions.get(p, []) if k is not None and fk <= k <= tk)
        if p is not None:
            fanout[(p, y, m)][0] += 1
            fanout[(p, y, m)][1] = hits
        if hits == 0:
            reason = "no_product" if p is None else ("unknown_product" if p not in known else "no_period")
            want_unpriced[r + (reason,)] += 1
    got = Counter(tuple(r) for r in pricing.unpriced_facts(facts, prices).collect())
    assert got == want_unpriced
    want_fan = {k: (m, n, n * (m - 1)) for k, (n, m) in fanout.items() if m >= 2}
    got_fan = {(r.product_code, r.year, r.month): (r.matched_price_rows, r.fact_rows, r.extra_rows)
               for r in pricing.fact_price_fanout(facts, prices).collect()}
    assert got_fan == want_fan


def test_period_parse_and_as_of(inputs):
    prices, _, prows, _ = inputs
    got = Counter((r.product_code, r.valid_from, r.valid_to, r.from_key, r.to_key, r.period_ok)
                  for r in pricing.price_period_parse(prices).collect())
    want = Counter()
    for p, _, _, f, t in prows:
        fk, tk = key_of(f), key_of(t)
        ok = fk is not None and tk is not None and 1 <= fk % 100 <= 12 and 1 <= tk % 100 <= 12 and fk <= tk
        want[(p, f, t, fk, tk, ok)] += 1
    assert got == want
    k = 202112
    cover = defaultdict(list)
    for p, name, price, f, t in prows:
        fk, tk = key_of(f), key_of(t)
        if p is not None and fk is not None and tk is not None and fk <= k <= tk:
            cover[p].append((fk, price, name))
    want_as_of = {}
    for p, rs in cover.items():
        prices_ = [x[1] for x in rs if x[1] is not None]
        best = max(rs, key=lambda x: tuple((v is not None, v) for v in x))
        want_as_of[p] = (best[2], len(rs), min(prices_, default=None), max(prices_, default=None))
    got_as_of = {r.product_code: (r.product_name, r.matched_rows, r.min_price, r.max_price)
                 for r in pricing.price_as_of(prices, "2021.12").collect()}
    assert got_as_of == want_as_of


def test_coverage_gaps(spark):
    prices = spark.createDataFrame(
        [(1, "a", None, "2020.01", "2020.03"), (1, "a", None, "2020.06", "2020.12"),
         (1, "a", None, "2020.02", "2020.04"), (1, "a", None, "2021.02", "2021.05"),
         (2, "b", None, "2020.01", "2020.12"), (2, "b", None, "2021.01", "2021.12"),
         (3, "c", None, "2020.01", "2020.30"), (3, "c", None, "2021.01", "2021.12"),
         (4, "d", None, "2020.01", "2020.12"), (4, "d", None, "2021", "2022"), (4, "d", None, "2022.03", "2023"),
         (5, "e", None, "2020.01", "2020.12"), (5, "e", None, "2021", "2021"), (5, "e", None, "2021.04", "2021.12")],
        "product_code int, product_name string, unit_price decimal(12,2), valid_from string, valid_to string")
    got = sorted(tuple(r) for r in pricing.price_coverage_gaps(prices).collect())
    assert got == [(1, 202005, 202005), (1, 202101, 202101), (4, 202201, 202202), (5, 202101, 202103)]

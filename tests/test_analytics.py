"""Approximate answers within their tolerances; exact medians and fits against direct computation."""

import math
import os
import random
from collections import defaultdict

import numpy as np

from martkit.operators.quantiles import lower_median


def test_lower_median_with_a_hot_group(spark):
    rng = random.Random(5)
    data = [("hot", float(rng.randint(0, 3000))) for _ in range(30_000)]
    data += [("small", float(v)) for v in (5, 1, 3, 3)] + [("one", 7.0)]
    data += [("dups", 2.0)] * 9 + [("dups", 1.0)] * 8
    df = spark.createDataFrame(data, "k string, v double").repartition(8)
    got = {r.k: (r.n, r.median) for r in lower_median(df, "k", "v").collect()}
    groups = defaultdict(list)
    for k, v in data:
        groups[k].append(v)
    want = {k: (len(vs), sorted(vs)[math.ceil(len(vs) / 2) - 1]) for k, vs in groups.items()}
    assert got == want

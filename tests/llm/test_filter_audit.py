from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from martkit.llm.filter_audit import filter_audit, text_failures
from martkit.llm.text_tries import TextTrie, duplicate_flags, parting_prefix, shared_length

DOC = "doc_id long, text string, source string, id string, other0 int"
LABEL = "doc_id long, quality int, toxic int, text string"


def made_documents():
    """Copies, shared beginnings, markup, capitals and odd rows, made up for the test."""
    long = "alpha beta gamma " * 3000
    varied = " ".join(f"word{i}" for i in range(60))
    texts = [None, "", "a", "A B", "a b c", "a b c d", "a b c", long, long + "x", long, varied, varied + " #", varied.upper(), varied, "été b"]
    return [(i * 7 % 41, t, [None, "", "x"][i % 3], "clash", 1) for i, t in enumerate(texts * 3)]


def test_shared_length():
    assert [shared_length(a, b) for a, b in [(b"", b"a"), (b"abc", b"abd"), (b"ab", b"abab"), (b"xy", b"ab")]] == [0, 2, 2, 0]


def test_terminals_hold_the_least_number_and_survive_splits():
    texts = [b"", b"abcd", b"ab", b"abxy", b"abcd", b"b", b"ab", b""]
    trie = TextTrie()
    ends = [trie.insert(text, 9 - i) for i, text in enumerate(texts)]
    assert [end.least for end in ends] == [min(9 - j for j, t in enumerate(texts) if t == text) for text in texts]


def test_duplicates_equal_a_plain_search(spark):
    rows = made_documents() + [(None, "a", "x", "clash", 1), (50, "a b c", None, "clash", 2), (50, "a b c", None, "clash", 2)]
    got = duplicate_flags(spark.createDataFrame(rows, DOC).repartition(5), others=["id", "source"]).collect()
    want = [(i, "clash", s, i is not None and any(j is not None and j < i and (u or "") == (t or "") for j, u, *_ in rows)) for i, t, s, *_ in rows]
    assert Counter(map(tuple, got)) == Counter(want)


def test_a_beginning_that_most_texts_share_is_parted(spark):
    texts = spark.createDataFrame([(f"{'x' * 5000}{i % 700}" if i % 4 else "same",) for i in range(2000)], "text string")
    keys = texts.select("text", parting_prefix(texts, 16).alias("key"))
    assert keys.distinct().count() == texts.distinct().count()
    sizes = [r["count"] for r in keys.where("text <> 'same'").groupBy("key").count().collect()]
    assert max(sizes) <= 2000 / 16


def test_audit_counts_every_order(spark):
    docs, labels = made_documents(), [(i, i % 2, i % 3 == 0 or None, "clash") for i in range(0, 41, 2)] + [(4, 1, 1, None), (None, 1, 1, None)]
    frame = spark.createDataFrame(docs, DOC).withColumn("text", F.coalesce("text", F.lit("")))
    conditions = {k: v for k, v in text_failures(F.col("text")).items() if k in "AD"}
    got = filter_audit(frame, spark.createDataFrame([(i, q, x and int(x), t) for i, q, x, t in labels], LABEL), conditions, "E").collect()
    good, toxic = {i for i, q, *_ in labels if q == 1}, {i for i, _, x, _ in labels if x}
    want, shapley = {}, Counter()
    for i, text, source, *_ in docs:
        text = text or ""
        fails = {"A": len(text.replace(" ", "_").split()) < 50, "D": "#" in text, "E": any(j < i and (t or "") == text for j, t, *_ in docs)}
        for order in permutations("ADE"):
            gone = False
            for step, name in enumerate(order, 1):
                row = want.setdefault((source or "", "".join(order), step), [0] * 6)
                removed = fails[name] and not gone
                redundant, unique = fails[name] and gone, fails[name] and sum(fails.values()) == 1
                gone = gone or removed
                for place, counts in enumerate([not gone, removed, redundant, unique, removed and i in good, removed and i in toxic]):
                    row[place] += counts
                shapley[source or "", name] += removed
    assert {tuple(r) for r in got} == {(*key, *row, shapley[key[0], key[1][key[2] - 1]]) for key, row in want.items()}


@pytest.mark.parametrize("text, failed", [
    ("", "A"), ("w " * 50, "B"), (" ".join(map(str, range(50))), ""), ("a" * 19 + "A", "A"), ("a" * 18 + "A", "AC"), ("É|", "AD"),
    ("\t" + "\n".join(f"x{i % 33}" for i in range(50)), ""), ("\n".join(f"x{i % 32}" for i in range(50)), "B")])
def test_text_failures(spark, text, failed):
    row = spark.createDataFrame([(text,)], "text string").select(*[c.alias(n) for n, c in text_failures(F.col("text")).items()]).first()
    assert "".join(n for n, fails in row.asDict().items() if fails) == failed


def test_no_documents_give_no_rows(spark):
    assert filter_audit(spark.createDataFrame([], DOC), spark.createDataFrame([], LABEL), {"A": F.lit(True)}, "E").collect() == []

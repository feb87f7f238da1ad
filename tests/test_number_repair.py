"""Candidates for mistyped numbers against the edit distance of all pairs."""

from __future__ import annotations

import random

from vantage.plans.insurance.number_repair import repair_numbers


def one_edit(a, b):
    """True if one added, removed or replaced character turns ``a`` into ``b``, by trying all of them."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long))) if len(long) - len(short) == 1 else False


def test_candidates_equal_all_pairs(spark):
    rng = random.Random(4)
    text = lambda: "".join(rng.choice("01a -é") for _ in range(rng.randrange(6)))
    known, feed = {text() for _ in range(60)}, [text() for _ in range(200)] + ["11223344"]
    got = repair_numbers(
        spark.createDataFrame([(x,) for x in [*feed, None]], "feed_number string"),
        spark.createDataFrame([(x,) for x in [*known, *known, None]], "cpz string"),
    )
    want = set()
    for number in set(feed) - known:
        zeros = [k for k in known if k.lstrip("0") == number.lstrip("0")]
        near = [(k, "zeros") for k in zeros] or [(k, "character") for k in known if one_edit(number, k)]
        want |= {(number, k, d, len(near), feed.count(number)) for k, d in near or [(None, None)]}
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))

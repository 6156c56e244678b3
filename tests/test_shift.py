"""The distance of two distributions against a plain calculation over all values."""

import random

import pytest

from botsift.operators.shift import distribution_distance


def plain_distance(one, two):
    one, two = ([v for v in side if v is not None] for side in (one, two))
    if not one or not two:
        return None
    return max(abs(sum(v <= x for v in one) / len(one) - sum(v <= x for v in two) / len(two)) for x in {*one, *two})


def test_equals_plain_distance(spark, workdir):
    rng = random.Random(4)
    draw = lambda hot, n: [
        (rng.choice([hot, None, rng.randrange(50)]), rng.choice([0.0, rng.gauss(hot / 10, 1)]), 2**53 + hot % 2, None) for _ in range(n)
    ]
    one, two = draw(7, 700), draw(30, 400)
    schema = "a bigint, b double, near bigint, gone double"
    find = lambda x, y, name: dict(
        map(tuple, distribution_distance(
            spark.createDataFrame(x, schema), spark.createDataFrame(y, schema), f"{workdir}/{name}", ["a", "b", "near", "gone"]
        ).collect())
    )
    found = find(one, two, "both")
    for k, name in enumerate(["a", "b", "near", "gone"]):
        assert found[name] == pytest.approx(plain_distance([r[k] for r in one], [r[k] for r in two]), abs=1e-12)
    assert found["near"] == 1.0
    assert find(two, one, "exchanged") == found
    assert find(one, one, "same") == {"a": 0.0, "b": 0.0, "near": 0.0, "gone": None}
    assert set(find(one, [], "empty").values()) == {None}

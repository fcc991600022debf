"""Hard negatives against brute force, with NULL, broken, short, tied and repeated vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ballotline.llm.hard_negatives import bit_planes, hard_negatives, products, subset_sums

SCHEMA = "vec_id long, label int, embedding array<float>, planes string, rank int"


def _rows(count: int) -> list[tuple]:
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 13)) / 3
    label = rng.integers(0, 6, count)
    x = centres[label] + 0.25 * rng.normal(size=(count, 13))
    x[count // 2:count * 3 // 4] = x[1]  # a very common vector, so many scores tie
    label[count // 3:count * 2 // 3] = 0  # and a very common label
    return [(i, int(label[i]), [float(np.float32(v)) for v in x[i]], "x", 1) for i in range(count)]


ODD = [(5000, None, [1.0] * 13, "x", 1), (5100, 1, None, "x", 1), (5200, 1, [float("inf")] * 13, "x", 1),
       (5300, 1, [None] + [1.0] * 12, "x", 1), (5400, 2, [0.5, 0.25], "x", 1), (None, 1, [1.0] * 13, "x", 1),
       (5500, 3, [0.0] * 13, "x", 1)]


def _brute(rows: list[tuple], every: int) -> list[tuple]:
    usable = {i: (label, [int(np.floor(256 * v)) for v in vector] + [0] * (13 - len(vector)))
              for i, label, vector, *_ in rows if None not in (i, label, vector)
              and all(v is not None and np.isfinite(v) for v in vector)}
    out = []
    for anchor, (label, a) in usable.items():
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, b)), i, other) for i, (other, b) in usable.items() if i != anchor)
        for cost, positive, _ in [row for row in scored if row[2] == label][:5]:
            near = [row for row in scored if row[2] != label and -30 * cost <= -100 * row[0] <= -90 * cost][:10]
            out += [(anchor, positive, rank, i, -cost, -other) for rank, (other, i, _) in enumerate(near, 1)]
    return sorted(out)


def test_lookups_give_the_inner_products():
    rng = np.random.default_rng(6)
    anchors, rows = rng.integers(-300, 300, (7, 24)), rng.integers(-300, 300, (50, 24))
    assert (products(subset_sums(anchors), bit_planes(rows, 10)) == rows @ anchors.T).all()


def test_hard_negatives_equal_brute_force(spark):
    rows = _rows(700) + ODD
    df = spark.createDataFrame(rows + rows[:40], SCHEMA).repartition(5)
    found = hard_negatives(df, F.col("vec_id") % 20 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == _brute(rows, 20)


def test_few_rows_and_none(spark):
    df = spark.createDataFrame(_rows(700), SCHEMA)
    assert hard_negatives(df.limit(0), F.col("vec_id") % 20 == 0).count() == 0
    assert hard_negatives(df.filter("vec_id = 20"), F.col("vec_id") % 20 == 0).count() == 0
    assert hard_negatives(df, F.lit(False)).count() == 0


def test_large_components_need_64_bits(spark):
    rows = [(i, i % 2, [1e5 + i, -1e5] + [0.5] * 11, "x", 1) for i in range(30)]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, band=(30, 100))
    best = max(row.positive_score for row in found.filter("anchor_id = 0").collect())
    assert best == sum(
        int(np.floor(256 * x)) * int(np.floor(256 * y)) for x, y in zip(rows[0][2], rows[28][2]))

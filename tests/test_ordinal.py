"""Dense numbering in sort order does not depend on how the input is split."""

from __future__ import annotations

import random

from policy_mart.operators.ordinal import number_in_order


def test_numbering_is_dense_and_in_order(spark):
    rng = random.Random(3)
    rows = [(f"f{rng.randrange(5)}", n) for n in rng.sample(range(1, 5000), 1200)]
    df = spark.createDataFrame(rows, "file_name string, line_no int")
    expected = {key: i for i, key in enumerate(sorted(rows))}
    for parts in (1, 7, 23):
        got = number_in_order(df.repartition(parts), "file_name", "line_no", block_size=97)
        assert {(r.file_name, r.line_no): r.ordinal for r in got.collect()} == expected


def test_one_huge_file_spans_many_blocks(spark):
    df = spark.range(0, 3000).selectExpr("'big' AS file_name", "CAST(id * 3 AS INT) AS line_no")
    got = number_in_order(df, "file_name", "line_no", block_size=50)
    assert sorted((r.line_no, r.ordinal) for r in got.collect()) == [(3 * i, i) for i in range(3000)]

"""Recursive forecast steps run for every series and period, so they must avoid unnecessary copies and allocations."""

from dataclasses import replace
from statistics import mean

import pytest
from pyspark.sql import functions as F
from millcast.functions.arrays import array_stddev, tail
from tests.rows import make_df, collect_tuples


def test_array_stddev_does_not_build_intermediate_array(spark):
    stddev_expr = array_stddev(F.col("tons"))
    df = make_df(
        spark,
        "tons array<double>",
        [([],), ([4.0],), ([1.0, 3.0, 5.0],), ([1.0, None],), (None,)],
    )
    assert [value for (value,) in df.select(stddev_expr).collect()] == [
        None,
        None,
        2.0,
        None,
        None,
    ]
    assert "transform(tons" not in str(stddev_expr)


def test_tail_slices_without_copying_whole_array(spark):
    tail_expr = tail(F.col("tons"), F.col("count"))
    cases = [
        ([1.0, None, 3.0], 2),
        ([1.0], 2),
        ([1.0], 0),
        ([], 2),
        (None, 2),
        ([1.0], None),
    ]
    result = (
        make_df(spark, "tons array<double>, count int", cases)
        .select(tail_expr)
        .collect()
    )
    assert [values for (values,) in result] == [[None, 3.0], [1.0], [], [], None, None]
    assert "reverse" not in str(tail_expr)

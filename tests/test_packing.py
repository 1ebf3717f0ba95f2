"""Test the packed encoding used to shuffle weather data."""

import math
import re

from pyspark.sql import functions as F

from sillon.execution import materialize, create_local_dataframe
from sillon.functions.packing import pack, unpack

COLUMN_GROUPS = ("a", "b", "c", "d"), ("e",)
EDGE_CASE_VALUES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -0.0,
    0.0,
    327.67,
    327.68,
    -327.67,
    -327.68,
    0.005,
    0.1 * 3,
    1e308,
    5e-324,
]


def test_pack_round_trip_is_lossless(spark):
    rows = [
        (i, *(EDGE_CASE_VALUES * 2)[i : i + 5]) for i in range(len(EDGE_CASE_VALUES))
    ]
    df = materialize(
        create_local_dataframe(
            spark, rows, "n int, a double, b double, c double, d double, e double"
        )
    )
    unpacked_df = unpack(materialize(pack(df, *COLUMN_GROUPS)), *COLUMN_GROUPS)
    assert repr([tuple(row) for row in unpacked_df.orderBy("n").collect()]) == repr(
        rows
    )


def test_in_range_two_decimal_values_pack_without_fallback_columns(spark):
    df = spark.range(-32767, 32768).withColumns(
        dict.fromkeys("abcde", F.col("id") / 100)
    )
    packed_df = materialize(pack(df, *COLUMN_GROUPS))
    assert packed_df.where(F.coalesce(*"abcde").isNotNull()).isEmpty()
    assert unpack(packed_df, *COLUMN_GROUPS).exceptAll(df).isEmpty()

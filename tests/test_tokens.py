"""Line splitting and token reading, case by case."""

import pytest
from pyspark.sql import functions as F

from softcluster.functions.tokens import parse_tokens, split_fields

# Made-up lines covering every rule: blanks, trailing separators, letters, padding, Java suffixes.
CASES = [
    ("1,2.5,-3e2", ",", [1.0, 2.5, -300.0]),
    ("1,,3", ",", [1.0, 0.0, 3.0]),
    (",2,3", ",", [0.0, 2.0, 3.0]),
    ("1,2,,", ",", [1.0, 2.0]),
    ("", ",", [0.0]),
    (",,", ",", []),
    ("NA,Mr.,null", ",", [0.0, 0.0, 0.0]),
    ("NaN,Infinity,inf", ",", [0.0, 0.0, 0.0]),
    ("1, 2 ,3", ",", [1.0, 2.0, 3.0]),
    ("1.5f,2d,0x1p3", ",", [1.5, 2.0, 8.0]),
    ("-Infinity,1", ",", [float("-inf"), 1.0]),
    ("1 2 3", " ", [1.0, 2.0, 3.0]),
    ("1;2;3", ";", [1.0, 2.0, 3.0]),
    ("1|2|3", r"\|", [1.0, 2.0, 3.0]),
    ("1\t2", "\t", [1.0, 2.0]),
    ("4.5\r", ",", [4.5]),
]
BAD = ["a1,2", "N/A,2", '"1",2', "1, ,3", "−1.5,2", "1.5 ,2", "﻿1,2", "-inf,2", "1_0,2", "0.1.2,3"]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [(i, v, s) for i, (v, s, _) in enumerate(CASES)] + [(100 + i, v, ",") for i, v in enumerate(BAD)]
    df = spark.createDataFrame(rows, "i int, value string, sep string")
    tokens = split_fields(F.col("value"), F.col("sep"))
    values, valid = parse_tokens(tokens)
    return {r.i: r for r in df.select("i", values.alias("values"), valid.alias("valid")).collect()}


def test_valid_lines(parsed):
    for i, (_, _, expected) in enumerate(CASES):
        assert parsed[i].valid, CASES[i]
        assert parsed[i].values == expected, CASES[i]


def test_invalid_lines(parsed):
    for i, line in enumerate(BAD):
        assert not parsed[100 + i].valid, line

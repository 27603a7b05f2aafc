"""Lines of plain numbers read a batch at a time."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from softcluster.functions.tokens import parse_tokens, split_fields
from softcluster.sources import lines
from softcluster.sources.plain import _numbers, literal

# Made-up lines; the second value says whether the line is plain.
LINES = [
    ("1,-2.5,3e-2", ",", True),
    ("7", ",", True),
    ("-0,007", ",", True),
    ("1|2.25", r"\|", True),
    ("1\t2", "\t", True),
    ("1 2 3", " ", True),
    ("1,2,", ",", False),
    ("1, 2", ",", False),
    ("+1,2", ",", False),
    ("1e999,2", ",", False),
    ("1,2\n", ",", False),
    ("", ",", False),
    ("1--2", "-", False),
    ("1,2", "[,]", False),
    (None, ",", False),
]


def test_plain_lines_are_told_apart_and_read_like_tokens(spark):
    found = _numbers(pa.array([v for v, _, _ in LINES]), pa.array([s for _, s, _ in LINES])).to_pylist()
    assert [x is not None for x in found] == [plain for _, _, plain in LINES]
    df = spark.createDataFrame([(i, v, s) for i, (v, s, _) in enumerate(LINES)], "i int, value string, sep string")
    by_token = df.select("i", parse_tokens(split_fields(F.col("value"), F.col("sep")))[0].alias("v")).collect()
    for r in by_token:
        assert found[r.i] is None or repr(found[r.i]) == repr(r.v)


@pytest.mark.parametrize("sep, mark", [(",", ","), (r"\|", "|"), ("|", None), (".", None), ("e", None), (r"\d", None), (r"\s+", None), ("", None), (None, None)])
def test_separators_of_one_character(sep, mark):
    assert literal(sep) == mark


def test_points_read_each_line_once(spark):
    """A filter on the numbers of a line must not have it read again."""
    raw = spark.createDataFrame([(1, 7, "f", 1, "1,2")], "line_id long, dataset_id long, file_path string, line_no long, value string")
    datasets = spark.createDataFrame([(7, ",", False, 2)], "dataset_id long, sep string, has_header boolean, declared_dim int")
    points = lines.points_table(raw, datasets)
    assert [tuple(r) for r in points.collect()] == [(1, 7, [1.0, 2.0])]
    plan = points._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1

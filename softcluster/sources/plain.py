"""Reading lines of plain numbers a batch at a time.

Most lines of a point file are plain decimal numbers between a separator of
one character.  Arrow splits and reads those for a whole batch of lines; any
other line is left to the token rules of :mod:`softcluster.functions.tokens`,
which give the same values for plain ones.
"""

from __future__ import annotations

import re
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# The task code is shipped by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# So few digits can neither overflow a double nor vanish in it.
NUMBER = r"-?[0-9]{1,40}(?:\.[0-9]{1,40})?(?:[eE][+-]?[0-9]{1,2})?"


def literal(sep: str | None) -> str | None:
    """The one character that the regular expression ``sep`` stands for, if it is so and cannot be part of a number."""
    if not sep or not sep.isascii():
        return None
    if len(sep) == 2 and sep[0] == "\\" and not sep[1].isalnum():
        mark = sep[1]
    elif len(sep) == 1 and sep not in r".$|()[{^?*+\\":
        mark = sep
    else:
        return None
    return None if mark.isalnum() or mark in "+-." else mark


def _numbers(values: pa.Array, seps: pa.Array) -> pa.Array:
    """The numbers of each plain line; null for any other line."""
    places = np.full(len(values), -1)
    found, n = [], 0
    for sep in pc.unique(seps).to_pylist():
        mark = literal(sep)
        if mark is None:
            continue
        own = np.nonzero(pc.equal(seps, sep).fill_null(False).to_numpy(zero_copy_only=False))[0]
        lines = values.take(pa.array(own))
        plain = pc.match_substring_regex(lines, rf"\A{NUMBER}(?:{re.escape(mark)}{NUMBER})*\z").fill_null(False)
        rows = own[plain.to_numpy(zero_copy_only=False)]
        parts = pc.split_pattern(lines.filter(plain), mark)
        borders = np.concatenate([[0], np.cumsum(parts.value_lengths().to_numpy(zero_copy_only=False))])
        found.append(pa.ListArray.from_arrays(pa.array(borders, pa.int32()), parts.flatten().cast(pa.float64())))
        places[rows] = np.arange(n, n + len(rows))
        n += len(rows)
    if not n:
        return pa.nulls(len(values), pa.list_(pa.float64()))
    return pa.concat_arrays(found).take(pa.array(places, mask=places < 0))


def plain_numbers(value: Column, sep: Column) -> Column:
    """The numbers of ``value`` split by the regular expression ``sep`` where the line is plain, else null.

    Declared as nondeterministic for Spark to read each line once, not again for every filter on its numbers.
    """
    return F.arrow_udf(_numbers, "array<double>").asNondeterministic()(value, sep)

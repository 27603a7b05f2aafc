"""Evaluating a sub-expression once and using it several times.

Catalyst inlines a column wherever it is referenced, so an expensive
expression used three times is computed three times.  ``let(expr, body)``
wraps the value in a one-element array and hands it to ``body`` as a lambda
variable: the expression is computed once per row and every use inside
``body`` is a cheap variable read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(expr: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` where ``value`` is ``expr`` computed once."""
    return F.get(F.transform(F.array(expr), body), 0)

"""Winning back rejected point lines whose numbers are clear.

Two kinds of damage lose good data: tokens dressed up by editors and
spreadsheets (byte-order marks, no-break spaces, quotes, a typographic minus,
``N/A``), and a declared width that the dataset's own lines contradict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from softcluster.functions.binding import let
from softcluster.functions.tokens import all_finite, token_value

#: White space at either end, no-break spaces included.
OUTER_SPACE = r"(?U)^\s+|\s+\z"


def repaired_token(token: Column) -> Column:
    """``token`` without byte-order marks, outer white space and quotes, with a plain minus; ``N/A`` is 0.0."""
    bare = F.regexp_replace(F.replace(token, F.lit("\ufeff"), F.lit("")), OUTER_SPACE, "")
    plain = F.replace(F.regexp_replace(bare, r'^"(.*)"\z', "$1"), F.lit("\u2212"), F.lit("-"))
    return let(plain, lambda t: F.when(F.upper(t) == "N/A", F.lit("0.0")).otherwise(t))


def true_widths(classified: DataFrame) -> DataFrame:
    """``dataset_id`` and ``width``: the most common width of its lines of finite numbers (the smallest on ties)."""
    sound = classified.where((F.col("reason").isNull() | (F.col("reason") == "wrong_width")) & (F.col("n_fields") > 0))
    sizes = sound.groupBy("dataset_id", "n_fields").count()
    return sizes.groupBy("dataset_id").agg(F.min(F.struct(-F.col("count"), F.col("n_fields")))["n_fields"].alias("width"))


def recover(classified: DataFrame, widths: DataFrame) -> DataFrame:
    """``classified`` lines judged anew, by their repaired tokens and the true width of their dataset.

    Adds ``n_repaired`` and ``sound``: whether all tokens are finite numbers and
    as many as ``width``.  ``features`` has the numbers after repair.
    """
    known = classified.join(F.broadcast(widths), "dataset_id", "left")
    values = F.zip_with("_tokens", "_values", lambda token, v: F.coalesce(v, token_value(repaired_token(token))))
    n_repaired = F.size(F.filter("_values", lambda v: v.isNull()))
    judged = known.withColumn("features", values).withColumn("n_repaired", n_repaired)
    finite = F.forall("features", lambda v: v.isNotNull()) & all_finite(F.col("features"))
    return judged.withColumn("sound", F.coalesce(finite & (F.col("n_fields") == F.col("width")), F.lit(False)))

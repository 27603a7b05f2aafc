"""Reading delimited point lines into validated points.

The input is a table of raw lines (``line_id``, ``dataset_id``, ``file_path``,
``line_no``, ``value``, ``loaded_at``) and a table of datasets that says how to
read them (``sep`` regular expression, ``has_header``, ``declared_dim``).

Counting rules shared by every job here:

* a line with ``line_no = 1`` of a dataset that has a header is skipped;
* a ``(file_path, line_no)`` loaded more than once counts once, as the copy
  with the smallest ``line_id``;
* a counted line is bad when a token is invalid (``bad_token``), a value is
  infinite or NaN (``non_finite``) or its width differs from the declared one
  (``wrong_width``), checked in that order.  Good lines are points, keyed by
  their ``line_id``.

The dataset table is small and joined by broadcast; the only shuffle is the
de-duplication of reloaded lines, keyed by ``(file_path, line_no)`` so a hot
file spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from softcluster.functions.binding import let
from softcluster.functions.tokens import (
    all_finite,
    any_infinite,
    parse_tokens,
    split_fields,
    token_is_valid,
)
from softcluster.sources.plain import plain_numbers

DATASET_COLUMNS = ["dataset_id", "sep", "has_header", "declared_dim"]


def with_dataset(lines: DataFrame, datasets: DataFrame) -> DataFrame:
    """Lines with their dataset's ``sep``, ``has_header`` and ``declared_dim``."""
    return lines.join(F.broadcast(datasets.select(*DATASET_COLUMNS)), ["dataset_id"], "inner")


def _parse_line(value: Column, sep: Column, declared_dim: Column | None) -> Column:
    """One struct per line: tokens, n_fields, values, valid, non-finite flags and reason.

    Everything is derived from one evaluation of the split and one of the token
    parsing, so filters that Catalyst pushes below this projection copy the
    struct expression once at most, never its parts.
    """

    def describe(tokens: Column) -> Column:
        values, _ = parse_tokens(tokens)

        def fields(vals: Column) -> Column:
            valid = F.forall(vals, lambda v: v.isNotNull())
            finite = all_finite(vals)
            n_fields = F.size(tokens).cast("int")
            reason = F.when(~valid, F.lit("bad_token")).when(~finite, F.lit("non_finite"))
            if declared_dim is not None:
                reason = reason.when(n_fields != declared_dim, F.lit("wrong_width"))
            return F.struct(
                tokens.alias("tokens"),
                n_fields.alias("n_fields"),
                vals.alias("values"),
                valid.alias("valid"),
                (valid & ~finite & any_infinite(vals)).alias("infinite"),
                reason.alias("reason"),
            )

        return let(values, fields)

    return let(split_fields(value, sep), describe)


def tokenize(lines: DataFrame, declared_dim: bool = False) -> DataFrame:
    """Add ``_tokens``, ``n_fields``, ``_values``, ``_valid``, ``_infinite`` and (with ``declared_dim``) ``reason``.

    Plain lines are read a batch at a time; only the others go through the token rules.
    """
    numbers, n_fields = F.col("_numbers"), F.size("_numbers").cast("int")
    wrong = n_fields != F.col("declared_dim") if declared_dim else F.lit(False)
    plain = {
        "tokens": F.split("value", F.col("sep"), -1),
        "n_fields": n_fields,
        "values": numbers,
        "valid": F.lit(True),
        "infinite": F.lit(False),
        "reason": F.when(wrong, F.lit("wrong_width")),
    }
    other = _parse_line(F.col("value"), F.col("sep"), F.col("declared_dim") if declared_dim else None)
    parsed = lines.withColumn("_numbers", plain_numbers(F.col("value"), F.col("sep"))).withColumn("_p", F.when(numbers.isNull(), other))
    names = {"tokens": "_tokens", "n_fields": "n_fields", "values": "_values", "valid": "_valid", "infinite": "_infinite"}
    if declared_dim:
        names["reason"] = "reason"
    cols = [F.when(numbers.isNull(), F.col(f"_p.{part}")).otherwise(plain[part]).alias(name) for part, name in names.items()]
    return parsed.select(*lines.columns, *cols)


def counted_lines(point_lines: DataFrame, datasets: DataFrame) -> DataFrame:
    """Lines that count: headers skipped, each reloaded ``(file_path, line_no)`` once."""
    joined = with_dataset(point_lines, datasets)
    body = joined.filter(~(F.col("has_header") & (F.col("line_no") == 1)))
    first = Window.partitionBy("file_path", "line_no").orderBy("line_id")
    return body.withColumn("_copy", F.row_number().over(first)).filter(F.col("_copy") == 1).drop("_copy")


def classify(counted: DataFrame) -> DataFrame:
    """Tokenized lines with ``features`` and the quarantine ``reason`` (null for a good line)."""
    parsed = tokenize(counted, declared_dim=True)
    return parsed.withColumn("features", F.when(F.col("_valid"), F.col("_values")))


def ingest(point_lines: DataFrame, datasets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(points, quarantine)`` from raw lines.

    ``points`` is ``(point_id, dataset_id, features)``, ``point_id`` being the
    line's ``line_id``; ``quarantine`` is ``(line_id, dataset_id, file_path,
    line_no, n_fields, reason)``.  Together they cover every counted line once.
    """
    return split_good(classify(counted_lines(point_lines, datasets)))


def split_good(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``(points, quarantine)`` of :func:`ingest` from classified lines."""
    points = classified.filter(F.col("reason").isNull()).select(
        F.col("line_id").alias("point_id"), "dataset_id", "features"
    )
    quarantine = classified.filter(F.col("reason").isNotNull()).select(
        "line_id", "dataset_id", "file_path", "line_no", "n_fields", "reason"
    )
    return points, quarantine


def points_table(point_lines: DataFrame, datasets: DataFrame) -> DataFrame:
    """The validated points ``(point_id, dataset_id, features)``."""
    return ingest(point_lines, datasets)[0]


def quarantine_table(point_lines: DataFrame, datasets: DataFrame) -> DataFrame:
    """The rejected lines with one reason each."""
    return ingest(point_lines, datasets)[1]


def raw_points(point_lines: DataFrame, datasets: DataFrame) -> DataFrame:
    """Every line read as a point, with no header handling, de-duplication or width check.

    ``features`` is null when a token is invalid; infinite values are kept.
    """
    parsed = tokenize(with_dataset(point_lines, datasets))
    return parsed.select(
        "line_id", "dataset_id", "n_fields", F.when(F.col("_valid"), F.col("_values")).alias("features")
    )


def token_errors(point_lines: DataFrame, datasets: DataFrame) -> DataFrame:
    """One row per invalid token of a counted line: ``line_id``, ``dataset_id``, ``position``, ``token``."""
    parsed = tokenize(counted_lines(point_lines, datasets)).filter(~F.col("_valid"))
    exploded = parsed.select("line_id", "dataset_id", F.posexplode_outer("_tokens").alias("position", "token"))
    return exploded.filter(~token_is_valid(F.col("token"))).withColumn(
        "position", F.col("position").cast("int")
    )


def profile(point_lines: DataFrame, datasets: DataFrame) -> DataFrame:
    """Per dataset: line, point, bad, empty and non-finite counts and the width range."""
    classified = classify(counted_lines(point_lines, datasets))
    return classified.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("reason").isNull()).alias("n_points"),
        F.count_if(F.col("reason").isNotNull()).alias("n_bad"),
        F.count_if(F.col("n_fields") == 0).alias("n_empty"),
        F.count_if(F.col("_infinite")).alias("n_nonfinite"),
        F.min("n_fields").cast("int").alias("min_width"),
        F.max("n_fields").cast("int").alias("max_width"),
        F.first("declared_dim").cast("int").alias("declared_dim"),
    )


def file_quality(point_lines: DataFrame, datasets: DataFrame) -> DataFrame:
    """Per source file: rows loaded, distinct lines, reloads, bad lines and load time range."""
    loads = point_lines.groupBy("file_path").agg(
        F.first("dataset_id").alias("dataset_id"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("line_no").alias("n_lines"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    bad = (
        quarantine_table(point_lines, datasets)
        .groupBy("file_path")
        .agg(F.count_distinct("line_no").alias("n_bad"))
    )
    out = loads.join(bad, ["file_path"], "left")
    return out.select(
        "file_path",
        "dataset_id",
        "n_rows",
        "n_lines",
        (F.col("n_rows") - F.col("n_lines")).alias("n_reloaded"),
        F.coalesce(F.col("n_bad"), F.lit(0)).cast("long").alias("n_bad"),
        "first_loaded_at",
        "last_loaded_at",
    )


def read_points(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    header: bool = False,
    on_error: str = "fail",
) -> DataFrame:
    """Read delimited text files into points ``(point_id, file_path, features)``.

    Every line is one point.  ``header=True`` skips the first line of each
    file: the first row of the split that starts at byte 0 of the file, found
    with one small aggregate per file rather than by numbering whole files in
    one task.  ``on_error='fail'`` raises on the first invalid token,
    ``'drop'`` leaves such lines out and ``'null'`` keeps them with null
    features.  ``point_id`` comes from ``monotonically_increasing_id``, so it is
    stable for the same files and split size.
    """
    if on_error not in ("fail", "drop", "null"):
        raise ValueError("on_error must be 'fail', 'drop' or 'null'")
    text = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("point_id"),
    )
    if header:
        firsts = (
            text.filter(F.col("_block") == 0)
            .groupBy("file_path")
            .agg(F.min("point_id").alias("point_id"))
        )
        text = text.join(firsts, ["file_path", "point_id"], "left_anti")
    parsed = tokenize(text.withColumn("sep", F.lit(sep)))
    if on_error == "fail":
        check = F.when(F.col("_valid"), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("invalid number in line: "), F.col("value"))).cast("boolean")
        )
        parsed = parsed.filter(check)
    elif on_error == "drop":
        parsed = parsed.filter(F.col("_valid"))
    return parsed.select(
        "point_id",
        "file_path",
        F.when(F.col("_valid"), F.col("_values")).alias("features"),
    )

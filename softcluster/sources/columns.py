"""Points from ordinary DataFrame columns."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from softcluster.functions.tokens import parse_tokens


def assemble_points(df: DataFrame, cols: list[str] | str, id_col: str | None = None) -> DataFrame:
    """``(point_id, features)`` from numeric columns, or from one array or ML vector column.

    Null coordinates become 0.0.  Without ``id_col`` the id comes from
    ``monotonically_increasing_id`` (stable for the same input layout).
    """
    if isinstance(cols, str):
        dtype = df.schema[cols].dataType
        if isinstance(dtype, VectorUDT):
            vec = vector_to_array(F.col(cols))
        elif isinstance(dtype, T.ArrayType):
            vec = F.col(cols).cast("array<double>")
        else:
            vec = F.array(F.col(cols).cast("double"))
        features = F.transform(vec, lambda v: F.coalesce(v, F.lit(0.0)))
    else:
        features = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols])
    ident = F.col(id_col).cast("long") if id_col else F.monotonically_increasing_id()
    return df.select(ident.alias("point_id"), features.alias("features"))


def parse_features(df: DataFrame, tokens_col: str, on_error: str = "fail", out: str = "features") -> DataFrame:
    """Read an ``array<string>`` column of tokens into doubles by the Java number rules.

    ``on_error='fail'`` raises naming the first invalid token, ``'drop'`` leaves
    such rows out, ``'null'`` keeps them with a null vector.
    """
    if on_error not in ("fail", "drop", "null"):
        raise ValueError("on_error must be 'fail', 'drop' or 'null'")
    values, valid = parse_tokens(F.col(tokens_col))
    parsed = df.withColumn("_values", values).withColumn("_ok", valid)
    if on_error == "fail":
        first_bad = F.get(F.filter(F.arrays_zip(F.col(tokens_col).alias("t"), F.col("_values").alias("v")), lambda z: z["v"].isNull()), 0)["t"]
        check = F.when(F.col("_ok"), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("invalid number token: "), F.coalesce(first_bad, F.lit("?")))).cast("boolean")
        )
        parsed = parsed.filter(check)
    elif on_error == "drop":
        parsed = parsed.filter(F.col("_ok"))
    return parsed.withColumn(out, F.when(F.col("_ok"), F.col("_values"))).drop("_values", "_ok")

"""CSV parsing of text lines held in a table ``(file_id, line_no, line)``, with built-in
Spark functions only.

A file's first line is its header. Fields are split on commas outside double quotes, trimmed,
and lose one pair of surrounding quotes. Data lines are matched to their file's header by an
equi-join on ``file_id``; AQE splits the join if one file is very large. Lines that do not
fit are quarantined with a reason instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.scalar import FLOAT_PATTERN, INT_PATTERN, NULL_TOKENS

# A comma followed by an even number of double quotes up to the end of the line lies outside quotes.
FIELD_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'

# Boolean words accepted in upload files, true forms then false forms.
UPLOAD_TRUE = ["true", "True", "TRUE", "t"]
UPLOAD_FALSE = ["false", "False", "FALSE", "f"]
# Words the type inference reads as booleans.
INFER_BOOL = ["t", "T", "true", "True", "TRUE", "f", "F", "false", "False", "FALSE"]


def split_fields(line: Column) -> Column:
    parts = F.split(line, FIELD_SPLIT, -1)
    return F.transform(parts, lambda f: F.regexp_replace(F.trim(f), r'^"(.*)"$', "$1"))


def cell(c: Column) -> Column:
    """Null for the null tokens, else the cleaned text."""
    return F.when(c.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def headers_and_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a lines table into headers ``(file_id, header)`` and data lines with their fields."""
    parsed = lines.select("file_id", "line_no", "line", split_fields(F.col("line")).alias("fields"))
    headers = parsed.filter(F.col("line_no") == 1).select("file_id", F.col("fields").alias("header"))
    data = parsed.filter(F.col("line_no") > 1)
    return headers, data


def typed_rows(data: DataFrame, headers: DataFrame, columns: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Typed fields of every data line, plus a quarantine ``reason`` (null when the line is good).

    ``columns`` maps output name -> (header name, kind), where kind is ``long``, ``double``,
    ``string`` or ``bool``. A column missing from a file's header is null. Non-numeric text in
    a ``double`` column, or an unknown word in a ``bool`` column, quarantines the line.
    """
    return typed_fields(data.join(headers, "file_id", "left"), columns)


def typed_fields(j: DataFrame, columns: Mapping[str, tuple[str, str]]) -> DataFrame:
    """As :func:`typed_rows`, for lines that already carry ``fields`` and their file's ``header``."""
    out = [F.col("file_id"), F.col("line_no"), F.col("line")]
    reasons = [F.when(F.col("header").isNull(), F.lit("missing header")),
               F.when(F.size("fields") != F.size("header"), F.lit("wrong field count"))]
    for name, (source, kind) in columns.items():
        idx = F.array_position(F.col("header"), source)
        raw = cell(F.when(idx > 0, F.try_element_at(F.col("fields"), idx.cast("int"))))
        if kind == "double":
            val = F.when(raw.rlike(FLOAT_PATTERN), raw.cast("double"))
            reasons.append(F.when(raw.isNotNull() & val.isNull(), F.lit(f"non-numeric {source}")))
        elif kind == "long":
            val = F.when(raw.rlike(INT_PATTERN), raw.try_cast("bigint"))
        elif kind == "bool":
            val = F.when(raw.isin(UPLOAD_TRUE), F.lit(True)).when(raw.isin(UPLOAD_FALSE), F.lit(False))
            reasons.append(F.when(raw.isNotNull() & val.isNull(), F.lit(f"unknown {source} word")))
        else:
            val = raw
        out.append(val.alias(name))
    reason = F.coalesce(*reasons)
    return j.select(*out, reason.alias("reason"))


def infer_types(data: DataFrame, headers: DataFrame) -> DataFrame:
    """Type of every header column of every file from its cells in well-formed data lines.

    int if every non-null cell is an integer, or if there are cells but all are null; float if
    all are numbers and at least one is not an integer; bool if all are boolean words; string
    otherwise, and also when the file has no well-formed data line.
    """
    good = data.join(headers, "file_id").filter(F.size("fields") == F.size("header"))
    cells = good.select("file_id", F.posexplode("fields").alias("pos", "v")).withColumn("v", cell(F.col("v")))
    kinds = cells.select(
        "file_id", "pos",
        F.when(F.col("v").isNull(), "null").when(F.col("v").rlike(INT_PATTERN), "int")
        .when(F.col("v").rlike(FLOAT_PATTERN), "float").when(F.col("v").isin(INFER_BOOL), "bool")
        .otherwise("string").alias("k"),
    )
    counts = kinds.groupBy("file_id", "pos").agg(
        *[F.count_if(F.col("k") == k).alias(k) for k in ("null", "int", "float", "bool", "string")]
    )
    names = headers.select("file_id", F.posexplode("header").alias("pos", "column_name"))
    j = names.join(counts, ["file_id", "pos"], "left").fillna(0, ["null", "int", "float", "bool", "string"])
    nn = F.col("int") + F.col("float") + F.col("bool") + F.col("string")
    t = (
        F.when((nn == 0) & (F.col("null") > 0), "int")
        .when(nn == 0, "string")
        .when(F.col("int") == nn, "int")
        .when(F.col("int") + F.col("float") == nn, "float")
        .when(F.col("bool") == nn, "bool")
        .otherwise("string")
    )
    return j.select("file_id", "column_name", t.alias("inferred_type"), nn.cast("bigint").alias("n_values"),
                    F.col("null").cast("bigint").alias("n_nulls"))


def infer_and_cast(df: DataFrame) -> DataFrame:
    """Type every text column as int, float, bool or string from all its cells.

    The null tokens are null. A column is int when every value is an integer (or all are
    null), float when all are numbers, bool when all are boolean words, else string. One
    aggregate decides every column, then one select casts them.
    """
    kinds = []
    for c in df.columns:
        v = cell(F.col(c))
        kinds += [
            F.bool_and(v.isNull() | v.rlike(INT_PATTERN)).alias(f"{c}__int"),
            F.bool_and(v.isNull() | v.rlike(FLOAT_PATTERN)).alias(f"{c}__float"),
            F.bool_and(v.isNull() | v.isin(INFER_BOOL)).alias(f"{c}__bool"),
        ]
    flags = df.agg(*kinds).first()
    out = []
    for c in df.columns:
        v = cell(F.col(c))
        if flags[f"{c}__int"] in (True, None):
            out.append(v.try_cast("bigint").alias(c))
        elif flags[f"{c}__float"]:
            out.append(v.try_cast("double").alias(c))
        elif flags[f"{c}__bool"]:
            out.append(F.when(v.isin(INFER_BOOL[:5]), True).when(v.isin(INFER_BOOL[5:]), False).alias(c))
        else:
            out.append(v.alias(c))
    return df.select(*out)

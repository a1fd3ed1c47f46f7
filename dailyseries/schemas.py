"""Schemas of the feed tables and of the tables the jobs produce."""

from __future__ import annotations

from pyspark.sql import types as T

BREAKDOWN = T.ArrayType(T.StructType([
    T.StructField("dose_type", T.StringType()),
    T.StructField("doses", T.LongType()),
]))

# Raw feeds as landed: every field is text and the jobs parse it.
CASE_FEED = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("uf", T.StringType()),
    T.StructField("unit_code", T.StringType()),
    T.StructField("day_text", T.StringType()),
    T.StructField("total_cases", T.StringType()),
    T.StructField("new_cases", T.StringType()),
    T.StructField("new_deaths", T.StringType()),
    T.StructField("extra", T.ArrayType(T.StringType())),
])

DOSE_FEED = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("uf", T.StringType()),
    T.StructField("unit_code", T.StringType()),
    T.StructField("day_text", T.StringType()),
    T.StructField("dose_label", T.StringType()),
    T.StructField("quantity", T.StringType()),
])

CASES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("uf", T.StringType()),
    T.StructField("unit_code", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("total_cases", T.LongType()),
    T.StructField("new_cases", T.LongType()),
    T.StructField("new_deaths", T.LongType()),
])

DOSES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("uf", T.StringType()),
    T.StructField("unit_code", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("dose_type", T.StringType()),
    T.StructField("doses", T.LongType()),
])

DAILY = T.StructType([
    T.StructField("unit_code", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("new_cases", T.LongType()),
    T.StructField("new_deaths", T.LongType()),
    T.StructField("total_doses", T.LongType()),
    T.StructField("breakdown", BREAKDOWN),
])

# The dose file layout as the publisher declares it: position, not header, binds the names.
DOSE_FILE_TYPED = T.StructType([
    T.StructField("data", T.StringType()),
    T.StructField("dose", T.StringType()),
    T.StructField("qtde", T.IntegerType()),
])

# The seven dose labels the publisher documents; 'º' is U+00BA.
CANONICAL_DOSE_LABELS = [
    "1º DOSE", "2º DOSE", "ÚNICA",
    "1º DOSE ADICIONAL", "2º DOSE ADICIONAL", "3º DOSE ADICIONAL", "4º DOSE ADICIONAL",
]

# Placeholder entry of a day without dose rows, kept so every day has a list entry.
NO_DOSES_TYPE = ""

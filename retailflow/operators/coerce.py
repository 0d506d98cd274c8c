"""Typing a batch that arrives as text.

``coerce_batch`` parses every column of a text batch into a declared
schema: integers (also written as '12.0'), exact decimals, and times with a
zone offset, converted to zone-less UTC.  A value that does not parse
becomes NULL instead of failing the batch.  One projection, all JVM-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailflow.operators.cleaning import coerce_number, coerce_time


def coerce_batch(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` with each column of ``schema`` parsed to its declared type.

    Numbers go through ``coerce_number``, zone-less times through
    ``coerce_time`` (text without an offset is read as UTC; the session zone
    must be UTC), strings are kept as given.  A missing column becomes NULL.
    """
    source = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for field in schema.fields:
        if field.name not in source:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        col = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.LongType, T.IntegerType, T.ShortType, T.DecimalType, T.DoubleType)):
            col = coerce_number(col, field.dataType, source[field.name])
        elif isinstance(field.dataType, T.TimestampNTZType):
            col = coerce_time(col, source[field.name])
        elif isinstance(field.dataType, T.TimestampType):
            col = col.try_cast(T.TimestampType())
        else:
            col = col.cast(field.dataType)
        out.append(col.alias(field.name))
    return df.select(*out)

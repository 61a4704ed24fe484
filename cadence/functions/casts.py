"""Type conversions used at load time.

``strict_cast`` makes a load fail on a value that does not fit its column,
independent of the session's ANSI setting, instead of silently writing NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_cast(c: Column | str, dtype: DataType | str, label: str = "value") -> Column:
    """Cast, keeping NULL as NULL, and raise on any non-null value the type cannot hold."""
    col = _col(c)
    target = dtype if isinstance(dtype, str) else dtype.simpleString()
    converted = col.try_cast(target)
    message = F.concat(F.lit(f"{label}: cannot load "), col.cast("string"), F.lit(f" as {target}"))
    return F.when(col.isNull(), F.lit(None).cast(target)).otherwise(
        F.coalesce(converted, F.raise_error(message).cast(target)))


def cast_field(df: DataFrame, name: str, dtype: DataType | str, label: str | None = None) -> Column:
    """Column ``name`` of ``df`` as ``dtype``: unchanged when it already has that type,
    a plain cast to text, and a strict cast otherwise.  Leaving columns untouched when no
    conversion is needed keeps filters on them eligible for pushdown into the scan."""
    target = dtype if isinstance(dtype, str) else dtype.simpleString()
    source = df.schema[name].dataType.simpleString()
    col = F.col(f"`{name}`")
    if source == target:
        return col
    if target == "string":
        return col.cast("string")
    return strict_cast(col, target, label or name)


def blank_to_null(c: Column | str) -> Column:
    """The empty string as NULL, other text unchanged."""
    return F.nullif(_col(c), F.lit(""))


def text_to_int(c: Column | str, label: str = "value") -> Column:
    """Integer text as ``int``; blank as NULL; anything else fails."""
    return strict_cast(blank_to_null(c), "int", label)


def text_to_float(c: Column | str, label: str = "value") -> Column:
    """Decimal text as a 32-bit ``float``; blank as NULL."""
    return strict_cast(blank_to_null(c), "float", label)


def text_to_epoch_long(c: Column | str, label: str = "value") -> Column:
    """Decimal text, scientific notation included (``1.75948E+12``), as ``bigint``; blank as NULL.

    The text goes through a wide decimal first, so the integer part is exact.
    """
    as_decimal = strict_cast(blank_to_null(c), "decimal(38,6)", label)
    return strict_cast(as_decimal, "bigint", label)


def truncate_to_whole(c: Column | str, label: str = "value") -> Column:
    """A number as ``decimal(18,0)`` with the fraction dropped toward zero (246.9 -> 246, -0.75 -> 0)."""
    as_double = strict_cast(c, "double", label)
    return strict_cast(strict_cast(as_double, "bigint", label), "decimal(18,0)", label)


def cast_text_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Convert text columns to the types of ``schema``: blanks become NULL for non-text
    targets, integers accept scientific notation, and unparsable values fail."""
    out = []
    for field in schema.fields:
        col = F.col(field.name)
        name = field.dataType.simpleString()
        if isinstance(field.dataType, StringType):
            out.append(col.alias(field.name))
        elif name in ("int", "bigint", "smallint", "tinyint"):
            out.append(strict_cast(text_to_epoch_long(col, field.name), name, field.name).alias(field.name))
        else:
            out.append(strict_cast(blank_to_null(col), name, field.name).alias(field.name))
    return df.select(*out)


def conform(df: DataFrame, schema: StructType, label: str = "load") -> DataFrame:
    """Select ``schema``'s columns from ``df`` by name, strictly cast to the declared types."""
    return df.select(*[cast_field(df, f.name, f.dataType, f"{label}.{f.name}").alias(f.name)
                       for f in schema.fields])

"""Cutting a CSV line into fields and reading numbers strictly."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear, and off the call stack, on very long fields.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf"({_QUOTED}|[^,]*+),"
_WELL_FORMED = rf'\A(?:(?:{_QUOTED}|(?!")[^,]*+),)*+\z'
# Groups: digits before the point, digits after it, exponent.
_DECIMAL = r"\A *+[+-]?(?=\.?[0-9])([0-9]*+)\.?+([0-9]*+)(?:[eE]([+-]?[0-9]++))? *+\z"
_PLAIN_INTEGER = r"\A-?[0-9]++\z"


def is_well_formed(line: Column) -> Column:
    """False for a line with an unclosed quote or with text after a closing quote."""
    return F.concat(line, F.lit(",")).rlike(_WELL_FORMED)


def split_fields(line: Column) -> Column:
    """The unquoted fields of a line. A quoted field may hold commas and doubled quotes."""

    def unquote(field: Column) -> Column:
        inner = F.substring(field, 2, F.length(field) - 2)
        return F.when(
            field.like('"%"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    return F.transform(
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD), 1), unquote
    )


def parse_double(text: Column) -> Column:
    """A finite decimal number, else null. A plain cast would also take ``NaN``, ``1f`` or hexadecimal."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL) & (F.abs(number) < float("inf")), number)


def parse_integer(text: Column) -> Column:
    """A decimal number that is exactly whole and fits a bigint, such as ``12.0`` or ``1.2e1``; else null."""
    before, after, exponent = (
        F.regexp_extract(text, _DECIMAL, group) for group in (1, 2, 3)
    )
    last_nonzero = F.length(F.rtrim(F.concat(before, after), F.lit("0")))
    point = F.length(before) + F.coalesce(exponent.try_cast("double"), F.lit(0.0))
    return (
        F.when(text.rlike(_PLAIN_INTEGER), text.try_cast("bigint"))
        .when(parse_double(text).isNull(), None)
        .when(last_nonzero == 0, 0)
        .when(last_nonzero <= point, text.try_cast("decimal(38, 0)").try_cast("bigint"))
    )


def parse_as(text: Column, kind: str) -> Column:
    """Text as a value of the named type, or null where it is not one."""
    if kind in ("int", "bigint"):
        return parse_integer(text).try_cast(kind)
    if kind == "double":
        return parse_double(text)
    return F.from_json(text, kind) if kind.startswith("array") else text.try_cast(kind)

"""Strict reading of JSON lines: what a line holds, before any type is forced on it."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once for each row however often
    it is used; Spark would compute a column anew in each place."""
    return F.transform(F.array(value), lambda found: use(found))[0]


def json_object(line: Column) -> Column:
    """The line as a variant if it is exactly one JSON object, else NULL.

    The parser stops after the first value, so the line is read inside an
    object and inside a list: only a single value fits both."""
    in_object = F.try_parse_json(F.concat(F.lit('{"line":'), line, F.lit(',"end":0}')))
    in_list = F.try_parse_json(F.concat(F.lit("["), line, F.lit(",0]")))

    def whole(read: Column) -> Column:
        single = (F.try_variant_get(read, "$.end", "int") == 0) & (F.size(F.try_variant_get(in_list, "$", "array<variant>")) == 2)
        return once(F.try_variant_get(read, "$.line", "variant"), lambda found: F.when(
            single & F.schema_of_variant(found).startswith("OBJECT"), found))
    return once(in_object, whole)


def _kinds(dtype: T.DataType) -> str:
    """Pattern of the JSON types that a declared type accepts; null always passes."""
    if isinstance(dtype, T.ArrayType):
        return rf"VOID|ARRAY<({_kinds(dtype.elementType)})>"
    if isinstance(dtype, T.StringType):
        return "VOID|STRING"
    if isinstance(dtype, T.DoubleType):
        return r"VOID|BIGINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\)"
    return "VOID|BIGINT"


def _holds(value: Column, dtype: T.DataType) -> Column:
    return once(value, lambda found: once(F.schema_of_variant(found), lambda kind: found.isNull() | (kind == "VOID") | _is_right(found, kind, dtype)))


def _is_right(value: Column, kind: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StructType):
        return kind.startswith("OBJECT") & holds_types(value, dtype)
    if isinstance(dtype, T.MapType):
        entries = F.map_values(F.try_variant_get(value, "$", "map<string,variant>"))
        return kind.startswith("OBJECT") & F.forall(entries, lambda v: v.isNull() | _holds(v, dtype.valueType))
    right = kind.rlike(f"^({_kinds(dtype)})$")
    if isinstance(dtype, T.IntegerType):
        right = right & F.try_variant_get(value, "$", "int").isNotNull()
    return right


def _fields(value: Column, schema: T.StructType) -> list[tuple[str, Column]]:
    """Each declared field and whether its value, if any, is of its type."""
    return [(f.name, _holds(F.try_variant_get(value, f"$.{f.name}", "variant"), f.dataType)) for f in schema.fields]


def holds_types(value: Column, schema: T.StructType) -> Column:
    """Every declared field that the object has is of its declared type."""
    return once(value, lambda found: reduce(Column.__and__, (right for _, right in _fields(found, schema))))


def wrong_fields(value: Column, schema: T.StructType) -> Column:
    """Sorted names of the declared fields whose value is not of their type."""
    return once(value, lambda found: F.array_sort(F.array_compact(F.array(*[F.when(~right, F.lit(name)) for name, right in _fields(found, schema)]))))

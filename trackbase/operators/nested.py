"""Splitting nested documents into flat tables, led by what the documents hold.

No field is named in advance.  One aggregate over the documents gives their common
structure; each array in it, at any depth, becomes a table of its own.  Rows are
keyed by document and position, so every table is a narrow pass over the documents:
they are not copied, and the tables agree on their keys whenever they are read.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackbase.functions.variants import described_type

OBJECT, ARRAY = "map<string,variant>", "array<variant>"


@dataclass
class Shape:
    """What stands at one place of the documents; documents may differ, so several parts can be set."""

    members: dict[str, Shape] = field(default_factory=dict)
    elements: Shape | None = None
    scalar: str | None = None


def member(value: Column, name: str) -> Column:
    """A member of an object, null where the value is no object or lacks it."""
    if '"' in name or "\\" in name:
        return F.try_element_at(F.try_variant_get(value, "$", OBJECT), F.lit(name))
    return F.try_variant_get(value, f'$["{name}"]', "variant")


def shape_of(rows: DataFrame, value: Column) -> Shape:
    """The structure of all values of a column of type variant.

    One pass, and one more for each place that holds different kinds of values.
    """
    text = rows.select(F.schema_of_variant_agg(value)).first()[0]
    return _shape(rows, value, described_type(text))


def _shape(rows: DataFrame, value: Column, kind: T.DataType) -> Shape:
    if isinstance(kind, T.StructType):
        return Shape({f.name: _shape(rows, member(value, f.name), f.dataType) for f in kind.fields})
    if isinstance(kind, T.ArrayType):
        return Shape(elements=_elements(rows, value, kind.elementType))
    if not isinstance(kind, T.VariantType):
        return Shape(scalar=None if isinstance(kind, T.NullType) else kind.simpleString())
    is_object, is_array = (F.try_variant_get(value, "$", t).isNotNull() for t in (OBJECT, ARRAY))
    is_scalar = ~is_object & ~is_array & ~F.is_variant_null(value)
    objects, arrays, scalars = rows.select(*(F.schema_of_variant_agg(F.when(part, value)) for part in (
        is_object, is_array)), F.bool_or(is_scalar)).first()
    out = Shape(scalar="string" if scalars else None)
    if objects.startswith("OBJECT"):
        out.members = _shape(rows, F.when(is_object, value), described_type(objects)).members
    if arrays.startswith("ARRAY"):
        out.elements = _elements(rows, value, described_type(arrays).elementType)
    return out


def _elements(rows: DataFrame, array: Column, kind: T.DataType) -> Shape:
    return _shape(rows.select(F.explode(F.try_variant_get(array, "$", ARRAY)).alias("value")), F.col("value"), kind)


def _columns(value: Column, shape: Shape, name: str, key: Column, arrays: dict) -> list[Column]:
    """The columns of a value; arrays are noted in ``arrays`` by column name."""
    out = []
    array = F.try_variant_get(value, "$", ARRAY)
    if shape.scalar is not None:
        plain = F.try_variant_get(value, "$", shape.scalar)
        if shape.members or shape.elements:
            plain = F.when(F.try_variant_get(value, "$", OBJECT).isNull() & array.isNull(), plain)
        if shape.elements:  # the same column holds keys of arrays and single values
            plain = F.coalesce(plain, F.when(array.isNotNull(), key))
        out.append(plain.alias(name))
    elif shape.elements:
        out.append(F.when(array.isNotNull(), key).alias(name))
    if shape.elements:
        arrays[name] = (array, shape.elements)
    for own, inner in shape.members.items():
        out += _columns(member(value, own), inner, f"{name}.{own}" if name else own, key, arrays)
    return out


def relationalize(documents: DataFrame, key: str, value: str, root: str = "root") -> dict[str, DataFrame]:
    """Flat tables for nested documents: ``root``, and one for each array at any depth.

    ``documents`` has one JSON value per row as a variant in ``value``, and a text in
    ``key`` that is unique per row.  Members of objects become columns with dotted
    names.  An array becomes a table named after the root and its column, with one
    row per element: ``id`` (the key that stands in the parent's column), ``index``
    (0-based) and the element's fields as ``<array>.val.<field>``, or ``<array>.val``
    for elements that are no objects.  A null or missing array has no key, an empty
    one has a key without rows.  Values of one column that differ in type become
    text.  Names that differ in case only need ``spark.sql.caseSensitive``.
    """
    tables = {}

    def add(table: str, rows: DataFrame, shape: Shape, name: str, own: list[str]) -> None:
        arrays: dict[str, tuple[Column, Shape]] = {}
        columns = _columns(F.col("value"), shape, name, F.col("key"), arrays)
        tables[table] = rows.select(*own, *columns)
        for array, (values, inner) in arrays.items():
            elements = (rows.select(F.col("key").alias("id"), F.posexplode(values).alias("index", "value"))
                        .withColumn("key", F.concat_ws(":", "id", "index")))
            add(f"{root}_{array}", elements, inner, f"{array}.val", ["id", "index"])

    rows = documents.select(F.col(key).alias("key"), F.col(value).alias("value"))
    add(root, rows, shape_of(rows, F.col("value")), "", [])
    return tables


def value_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, n_rows, n_values`` of each column with any value, one pass per table."""
    report = None
    for name, table in tables.items():
        quoted = ["`" + c.replace("`", "``") + "`" for c in table.columns]
        if not quoted:
            continue
        counts = table.agg(F.count(F.lit(1)).alias("n_rows"), F.array(*(F.struct(
            F.lit(c).alias("column_name"), F.count(q).alias("n_values")) for c, q in zip(table.columns, quoted))).alias("all"))
        rows = counts.select(F.lit(name).alias("table_name"), "n_rows", F.inline("all")).where("n_values > 0")
        report = rows if report is None else report.unionAll(rows)
    return report.select("table_name", "column_name", "n_rows", "n_values")

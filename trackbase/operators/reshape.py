"""Flattening nested playlist records: mapping, split into parent/child tables, rejoin."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackbase.functions.records import clean_rows
from trackbase.session import materialize


def _quoted(name: str) -> str:
    return name if name.startswith("`") else "`" + name.replace("`", "``") + "`"


def apply_mapping(df: DataFrame, mapping: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Select, rename and type columns from ``(source, target, type)`` triples.

    Unlisted columns are dropped.  Source names are taken literally, so dotted
    names such as ``tracks.val.track_uri`` address one flat column.  Casts run
    under the session's ANSI setting: a value that does not fit fails the job.
    """
    return df.select(*[F.col(_quoted(src)).cast(typ).alias(dst) for src, dst, typ in mapping])


def flatten_playlists(records: DataFrame) -> DataFrame:
    """The clean transform: nested playlists to one typed row per entry.

    A single narrow stage (``Generate`` + ``Project``): no join and no shuffle,
    so it scales with the number of input files.
    """
    return clean_rows(records)


def relationalize(records: DataFrame, array_col: str = "tracks",
                  key_col: str = "record_key") -> dict[str, DataFrame]:
    """Split nested records into a parent table and a child table for one array column.

    The parent (``root``) keeps every record with its scalar columns and a
    ``record_key`` unique per record; the child (``root_<array>``) has one row per
    array element with the same key, the 0-based ``idx`` and the element's
    fields.  Identical repeated records get distinct keys.

    Records read from files bring the key along (``sources.tables.with_row_keys``),
    and each table then reads only its own columns.  Others are written once to the
    shared checkpoint folder, so that both tables see the very same keys.
    """
    keyed = records
    if key_col not in records.columns:
        keyed = materialize(records.withColumn(key_col, F.monotonically_increasing_id()), "relationalize")
    element = records.schema[array_col].dataType
    scalar_cols = [f.name for f in records.schema.fields if f.name not in (array_col, key_col)]
    root = keyed.select(key_col, *scalar_cols)
    child = keyed.select(key_col, F.posexplode(array_col).alias("idx", "_e"))
    fields = element.elementType.fieldNames() if isinstance(element.elementType, T.StructType) else []
    if fields:
        child = child.select(key_col, F.col("idx").cast("int").alias("idx"),
                             *[F.col("_e")[f].alias(f) for f in fields])
    else:
        child = child.select(key_col, F.col("idx").cast("int").alias("idx"),
                             F.col("_e").alias("val"))
    return {"root": root, f"root_{array_col}": child}


def join_parent_child(parent: DataFrame, child: DataFrame, key: str = "record_key") -> DataFrame:
    """Inner equi-join putting each parent's fields on every one of its children.

    The key is unique on the parent side, so the result has exactly one row per
    child row; a repeated business id (``pid``) cannot multiply rows.
    """
    return parent.join(child, on=key, how="inner")

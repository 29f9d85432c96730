"""Delivered ZIP files held whole in a table: checking their members, landing their slices.

One task reads one archive.  Members are inflated in pieces, one after another,
so a task never holds a member's whole content.
"""

from __future__ import annotations

import hashlib
import posixpath
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackbase.sources.archive import _open

PIECE = 1 << 20
#: What reading a damaged, encrypted or unknown member raises.
UNREADABLE = (zipfile.BadZipFile, zlib.error, EOFError, OSError, RuntimeError, struct.error, ValueError)

MEMBERS = pa.schema([("archive", pa.string()), ("ordinal", pa.int32()), ("member_name", pa.string()),
                     ("size_bytes", pa.int64()), ("sha256", pa.string())])
MEMBERS_DDL = "archive string, ordinal int, member_name string, size_bytes bigint, sha256 string"
LANDED = pa.schema([("archive", pa.string()), ("member_name", pa.string()), ("size_bytes", pa.int64())])
LANDED_DDL = "archive string, member_name string, size_bytes bigint"


def copied(archive: zipfile.ZipFile, member: zipfile.ZipInfo, write: Callable[[bytes], object]) -> int:
    """Hand a member's bytes to ``write`` piece by piece and return their number.

    Raises one of ``UNREADABLE`` where they can't be inflated or fail the archive's checksum.
    """
    size = 0
    if not member.is_dir():
        with archive.open(member) as source:
            while piece := source.read(PIECE):
                write(piece)
                size += len(piece)
    return size


def archives(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, zipfile.ZipFile | None]]:
    """Name and opened ZIP file of each row; None for a file that is no complete ZIP."""
    for batch in batches:
        for name, content in zip(batch.column("archive"), batch.column("content")):
            try:
                yield name.as_py(), zipfile.ZipFile(pa.BufferReader(content.as_buffer()))
            except UNREADABLE:
                yield name.as_py(), None


def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every directory position on its own, also where names repeat."""
    for name, archive in archives(batches):
        rows = [] if archive else [(name, None, None, None, None)]
        for ordinal, member in enumerate(archive.infolist() if archive else []):
            digest = hashlib.sha256()
            try:
                size = copied(archive, member, digest.update)
                rows.append((name, ordinal, member.filename, size, digest.hexdigest()))
            except UNREADABLE:
                rows.append((name, ordinal, member.filename, None, None))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), MEMBERS)], schema=MEMBERS)


def compare_with_manifest(zip_files: DataFrame, manifest: DataFrame) -> DataFrame:
    """``archive, ordinal, member_name, size_bytes, sha256, status`` of each packed or listed member.

    A member is ``missing`` (listed only), ``damaged``, ``unlisted``, packed under a name that
    ``name differs`` or with bytes whose ``content differs`` from the list, or ``ok``; the first
    that applies.  Listed values that are null aren't compared.  A file that is no complete ZIP
    gives one row, ``unreadable``, whatever its list says.
    """
    packed = zip_files.select("archive", "content").mapInArrow(describe, MEMBERS_DDL).withColumn("packed", F.lit(True))
    listed = manifest.select("archive", "ordinal", F.col("member_name").alias("listed_name"), F.col("size_bytes").alias(
        "listed_size"), F.lower("sha256").alias("listed_sha256"), F.lit(True).alias("listed")).distinct()
    broken = packed.where("ordinal is null")
    both = packed.where("ordinal is not null").join(listed, ["archive", "ordinal"], "full").join(
        broken.select("archive"), "archive", "left_anti")
    status = (F.when(F.col("packed").isNull(), "missing").when(F.col("sha256").isNull(), "damaged")
              .when(F.col("listed").isNull(), "unlisted").when(F.col("member_name") != F.col("listed_name"), "name differs")
              .when((F.col("size_bytes") != F.col("listed_size")) | (F.col("sha256") != F.col("listed_sha256")), "content differs")
              .otherwise("ok"))
    columns = ["archive", "ordinal", "member_name", "size_bytes", "sha256", "status"]
    return (both.withColumn("status", status).withColumn("member_name", F.coalesce("member_name", "listed_name")).select(*columns)
            .unionAll(broken.withColumn("status", F.lit("unreadable")).select(*columns)))


def is_slice(name: str, folder: str) -> bool:
    """Whether a member's name lies in the folder, also once ``.`` and ``..`` are resolved."""
    return name.startswith(f"{folder}/") and posixpath.normpath(name).startswith(f"{folder}/")


def land_slices(zip_files: DataFrame, lake_root: str, path_of: Callable[[str, str], str], folder: str = "data") -> DataFrame:
    """Write each archive's slices unchanged to ``<lake_root>/<path_of(archive, name)>``, or none of them.

    Slices are the files under ``folder/``; of a repeated name the last one counts.
    All of an archive's slices are first read to their end, and only written if every one
    is intact.  Returns ``archive, member_name, size_bytes``, with one row of nulls for
    an archive that landed nothing because it is damaged.  Running again writes the same bytes.
    """
    root = lake_root.rstrip("/")

    def land(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, archive in archives(batches):
            try:
                if archive is None:
                    raise zipfile.BadZipFile(name)
                slices = {m.filename: m for m in archive.infolist() if not m.is_dir() and is_slice(m.filename, folder)}
                for member in slices.values():
                    copied(archive, member, len)
            except UNREADABLE:
                yield pa.RecordBatch.from_pydict({"archive": [name], "member_name": [None], "size_bytes": [None]}, LANDED)
                continue
            for member in slices.values():
                fs, path = _open(f"{root}/{path_of(name, member.filename)}")
                fs.create_dir(posixpath.dirname(path), recursive=True)
                with fs.open_output_stream(path) as out:
                    size = copied(archive, member, out.write)
                yield pa.RecordBatch.from_pydict(
                    {"archive": [name], "member_name": [member.filename], "size_bytes": [size]}, LANDED)

    return zip_files.select("archive", "content").mapInArrow(land, LANDED_DDL)

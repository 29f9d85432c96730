"""Slice files that were cut off during transfer: the playlists that are still whole."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackbase.sources.slices import is_valid_slice, parse_body

#: A string, whole or cut, or a bracket.
TOKEN = re.compile(r'"(?:[^"\\]|\\.)*+(?:"|\\?$)|[{}\[\]]', re.DOTALL)
#: What can be missing from a value, an escape or a member where the text stops.
IN_STRING = ['"', '\\"', '0"', '00"', '000"', '0000"']
BETWEEN = ["", "0", '"":0', ":0", "e", "ue", "rue", "se", "lse", "alse", "l", "ll", "ull"]
CLOSING = {"{": "}", "[": "]"}
REPAIRED = pa.schema([("path", pa.string()), ("body", pa.string())])


def refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def repaired(text: str) -> str | None:
    """A slice with the elements of ``playlists`` that the cut left whole; None if the text is no cut object.

    A text is cut if it is no JSON document, but the beginning of a single object.
    """
    text = text.removeprefix("﻿")
    if not text.strip(" \t\r\n"):
        return '{"playlists": []}'
    open_brackets, last = [], None
    for last in TOKEN.finditer(text):
        token = last[0]
        if token in CLOSING:
            open_brackets.append(token)
        elif token in ("}", "]"):
            if not open_brackets or CLOSING[open_brackets.pop()] != token:
                return None
    if not open_brackets or open_brackets[0] != "{":
        return None
    in_string = last.end() == len(text) and last[0][0] == '"' and not re.fullmatch(r'"(?:[^"\\]|\\.)*+"', last[0], re.DOTALL)
    closing = "".join(CLOSING[b] for b in reversed(open_brackets))
    for end in [e + more for e in IN_STRING for more in ("", ":0")] if in_string else BETWEEN:
        try:
            document = json.loads(text + end + closing, parse_constant=refuse)
        except ValueError:
            continue
        playlists = document.get("playlists")
        if not isinstance(playlists, list):
            playlists = []
        elif open_brackets[:3] == ["{", "[", "{"] and list(document)[-1] == "playlists":
            playlists.pop()  # the one that the cut runs through
        return json.dumps({"playlists": playlists})
    return None


def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bodies = [repaired(body) for body in batch.column("body").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("path").cast(pa.string()), pa.array(bodies, pa.string())], schema=REPAIRED)


def cut_files(files: DataFrame) -> DataFrame:
    """``path, parsed`` of the cut files among ``path, body``; ``parsed`` holds their whole playlists."""
    broken = files.where(~is_valid_slice(parse_body("body"))).select("path", "body")
    return (broken.mapInArrow(repair, "path string, body string").where(F.col("body").isNotNull())
            .select("path", parse_body("body").alias("parsed")))

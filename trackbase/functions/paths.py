"""Member-name checks for archive unpacking, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def resolved_segments(name: str | Column) -> Column:
    """Path segments after resolving ``.`` and ``..``; null when ``..`` climbs above the start.

    Empty segments (``a//b``) are dropped like ``.``.  Runs as one
    ``aggregate`` over the split name, inside generated code.
    """
    c = F.col(name) if isinstance(name, str) else name
    start = F.struct(F.array().cast("array<string>").alias("stack"), F.lit(False).alias("escaped"))

    def step(acc: Column, seg: Column) -> Column:
        stack, escaped = acc["stack"], acc["escaped"]
        up = F.when(F.size(stack) == 0, F.struct(stack.alias("stack"), F.lit(True).alias("escaped"))) \
            .otherwise(F.struct(F.slice(stack, 1, F.size(stack) - 1).alias("stack"),
                                escaped.alias("escaped")))
        same = F.struct(stack.alias("stack"), escaped.alias("escaped"))
        push = F.struct(F.concat(stack, F.array(seg)).alias("stack"), escaped.alias("escaped"))
        return F.when(seg == "..", up).when((seg == ".") | (seg == ""), same).otherwise(push)

    folded = F.aggregate(F.split(c, "/"), start, step)
    return F.when(folded["escaped"], F.lit(None)).otherwise(folded["stack"])


def stays_inside(name: str | Column, folder: str) -> Column:
    """True when ``name`` starts with ``folder/`` and still lies inside it once resolved."""
    c = F.col(name) if isinstance(name, str) else name
    segs = resolved_segments(c)
    return (c.startswith(folder + "/") & segs.isNotNull() & (F.size(segs) >= 2)
            & (F.element_at(segs, 1) == F.lit(folder)))

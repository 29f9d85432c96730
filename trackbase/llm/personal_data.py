"""Personal data in documents: fixed patterns, and identifiers found by their context.

Emails, IP addresses, card and phone numbers are found by their form.  They then
serve as seeds: the words before them become patterns, Spark scores patterns and
the identifiers they introduce against each other over the whole corpus, and
patterns that mostly introduce personal data reveal other identifiers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackbase.llm.common import table
from trackbase.session import materialize

# Each pattern starts where a run of its first characters does, and repeats possessively, so long
# runs take linear time; the matches are those of the plain form without these guards.
#: name@host.tld; a name may follow another address directly.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
#: Four numbers with dots between; each at most 255 to count.
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
IP_VALID = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])(?:\.|$)){4}$"
#: Digits with single spaces or hyphens between; 14 to 19 that pass the Luhn check count.
CARD = r"[0-9](?:[\x20-]?[0-9]){13,}+"
#: A plus sign and digits with the usual separators; 10 to 15 digits count.
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ["email", "ip", "card", "phone", "context"]
#: A token with a digit or @ and at least six characters, after white space or a sign that assigns.
IDENTIFIER = r"(?<=[\x20\x09=:\"'])(?=[^\x20\x09-\x0D=:\"']*[0-9@])[^\x20\x09-\x0D=:\"',;]{6,}+"
#: Up to two words (with signs) right before an identifier.
BEFORE = r"(?:[^\x20\x09-\x0D]{1,30}[\x20\x09]+)?[^\x20\x09-\x0D]{1,30}[\x20\x09]*$"

SPANS = "array<struct<start: int, end: int, found: string, before: string>>"


def places(text: Column, pattern: str, context: bool = False) -> Column:
    """Matches with their code point ranges, from the lengths of matches and of what lies between."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("found"))

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["found"])
        before = F.regexp_extract(F.right(piece["gap"], F.lit(62)), BEFORE, 0) if context else F.lit("")
        span = F.struct(start.alias("start"), end.alias("end"), piece["found"].alias("found"), before.alias("before"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    whole = F.filter(pieces, lambda p: p["found"].isNotNull())
    begin = F.expr(f"struct(0 as at, cast(array() as {SPANS}) as spans)")
    return F.when(F.size(found) > 0, F.aggregate(whole, begin, step, lambda s: s["spans"])).otherwise(
        F.expr(f"cast(array() as {SPANS})"))


def digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether every second digit from the right, doubled, and the others sum to a multiple of ten."""
    each = F.transform(F.split(F.reverse(number), ""), lambda d, i: F.when(
        i % 2 == 1, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int")))
    return F.aggregate(each, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def typed_spans(text: Column) -> Column:
    """Spans of the four fixed kinds as ``start, kind, end, found, before``; ``kind`` numbers KINDS."""
    def valid(kind: int, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["start"], F.lit(kind).alias("kind"), s["end"], s["found"], s["before"]))

    return F.concat(
        valid(0, places(text, EMAIL)),
        valid(1, F.filter(places(text, IP), lambda s: s["found"].rlike(IP_VALID))),
        valid(2, F.filter(places(text, CARD), lambda s: F.length(digits(s["found"])).between(14, 19) & luhn(digits(s["found"])))),
        valid(3, F.filter(places(text, PHONE), lambda s: F.length(digits(s["found"])).between(10, 15))))


def trusted_patterns(mentions: DataFrame, rounds: int = 3, least_seeds: int = 5, score: float = 0.5) -> DataFrame:
    """``pattern`` of the contexts that introduce mostly personal data.

    ``mentions(pattern, instance, seed)``.  A pattern scores the mean of its
    distinct instances, an instance that is no seed the mean of its patterns;
    scores start from the seeds and pass back and forth ``rounds`` times.  One
    with enough seeds and ``score`` is trusted, and the instances it introduces
    that score as much are seeds from then on, until no pattern is added.
    """
    edges = materialize(mentions.groupBy("pattern", "instance").agg(F.max("seed").alias("seed")), "context-edges")
    known = 0
    while True:
        instances = edges.groupBy("instance").agg(F.max("seed").cast("double").alias("worth"))
        for _ in range(rounds):
            patterns = (edges.join(instances, "instance").groupBy("pattern")
                        .agg(F.avg("worth").alias("worth"), F.sum(F.col("seed").cast("long")).alias("seeds")))
            patterns = materialize(patterns, "context-patterns")
            instances = (edges.join(patterns.select("pattern", "worth"), "pattern").groupBy("instance")
                         .agg(F.when(F.max("seed"), 1.0).otherwise(F.avg("worth")).alias("worth")))
        trusted = patterns.where((F.col("worth") >= score) & (F.col("seeds") >= least_seeds)).select("pattern")
        count = trusted.count()
        if count == known:
            return trusted
        known = count
        found = (edges.join(trusted, "pattern").select("instance").distinct()
                 .join(instances.where(F.col("worth") >= score), "instance", "left_semi"))
        edges = materialize(edges.join(found.withColumn("found", F.lit(True)), "instance", "left").select(
            "pattern", "instance", (F.col("seed") | F.coalesce("found", F.lit(False))).alias("seed")), "context-edges")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **bootstrap) -> DataFrame:
    """``id, spans``, one row per row of ``docs``; ``spans`` are sorted ``start, kind, end``.

    Starts and ends count code points, end exclusive.  ``kind`` numbers KINDS;
    the last one marks identifiers found by their context alone, which never
    overlap the others.  Null text counts as empty and has no spans.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = materialize(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), typed_spans(text).alias("typed"),
        places(text, IDENTIFIER, context=True).alias("identifiers")), "identifiers")
    overlaps = F.exists("typed", lambda t: (t["start"] < F.col("identifier.end")) & (t["end"] > F.col("identifier.start")))
    mentions = materialize(
        rows.select("row", "typed", F.explode("identifiers").alias("identifier"))
        .select("row", "identifier.start", "identifier.end", F.lower("identifier.found").alias("instance"),
                F.regexp_replace(F.lower("identifier.before"), "[0-9]+", "0").alias("pattern"), overlaps.alias("seed"))
        .where("pattern <> ''"), "identifier-mentions")
    revealed = (mentions.where("not seed").join(trusted_patterns(mentions, **bootstrap), "pattern").groupBy("row")
                .agg(F.collect_list(F.struct("start", F.lit(KINDS.index("context")).alias("kind"), "end")).alias("more")))
    typed = F.transform("typed", lambda s: F.struct(s["start"], s["kind"], s["end"]))
    return rows.join(revealed, "row", "left").select("id", F.sort_array(F.when(
        F.col("more").isNull(), typed).otherwise(F.concat(typed, "more"))).alias("spans"))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of all spans, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")


def number_of(kind: int) -> Column:
    """How many spans of a kind a row has."""
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document, over the whole table."""
    found = find_personal_data(table(spark, root, "documents"))
    fixed = F.filter("spans", lambda s: s["kind"] < KINDS.index("context"))
    return found.select(F.col("id").alias("doc_id"), *map(number_of, range(4)), F.sha2(listed(fixed), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))

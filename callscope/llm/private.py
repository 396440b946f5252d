"""Personal data in texts, and the terms that give its owners away.

E-mail addresses, IP addresses, card and phone numbers are found by their form.
They are the protected entities.  A text can still reveal one after it is gone,
if other words stand for it.  How much a term reveals is estimated from the whole
corpus, as information theory has it (Sanchez and Batet 2016): the pointwise
mutual information of term and entity, against the information content of the
entity.  At 1, whoever reads the term knows the entity.

Everything is a DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm.tables import documents, small_if_counted, stored

#: Possessive quantifiers and look-behinds only save needless tries; the matches are those of the plain patterns.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

KINDS = ("email", "ip", "card", "phone")

_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_SPAN = "struct<start:long,end:long,value:string>"


def matches(text: Column, pattern: str | Column) -> Column:
    """All leftmost non-overlapping matches with their places in code points."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"))
    none = F.array().cast(f"array<{_SPAN}>")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["value"]), F.lit(0))
        span = F.struct(start.cast("long").alias("start"), end.cast("long").alias("end"), part["value"].alias("value"))
        found = F.when(part["value"].isNull(), state["found"]).otherwise(F.concat(state["found"], F.array(span)))
        return F.struct(end.cast("long").alias("at"), found.alias("found"))

    return F.aggregate(parts, F.struct(F.lit(0).cast("long").alias("at"), none.alias("found")), add, lambda state: state["found"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """True if a card number's check digit is right."""
    digits = F.transform(F.split(F.reverse(_digits(value)), ""), lambda x: x.cast("int"))
    doubled = F.transform(digits, lambda x, i: F.when(i % 2 == 0, x).when(x < 5, x * 2).otherwise(x * 2 - 9))
    return F.aggregate(doubled, F.lit(0), lambda total, x: total + F.coalesce(x, F.lit(0))) % 10 == 0


def entity_spans(text: Column) -> dict[str, Column]:
    """For each kind, the spans of its matches that hold up."""
    none = F.array().cast(f"array<{_SPAN}>")
    valid = {
        "email": (text.contains("@"), EMAIL, lambda x: F.lit(True)),
        "ip": (text.rlike(r"[0-9]\.[0-9]"), IP, lambda x: x["value"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
        "card": (text.rlike("[0-9][ -]?[0-9]"), CARD, lambda x: F.when(F.length(_digits(x["value"])).between(16, 19), _luhn(x["value"])).otherwise(F.lit(False))),
        "phone": (text.contains("+"), PHONE, lambda x: F.length(_digits(x["value"])).between(8, 15)),
    }
    return {kind: F.when(hint, F.filter(matches(text, pattern), holds)).otherwise(none) for kind, (hint, pattern, holds) in valid.items()}


def _terms(text: Column) -> Column:
    """The distinct lower-case words outside e-mail addresses; the other entities have no letters."""
    outside = F.when(text.contains("@"), F.regexp_replace(text, EMAIL, " ")).otherwise(text)
    return F.array_distinct(F.regexp_extract_all(F.lower(outside), F.lit(r"\p{L}++"), F.lit(0)))


def _shared_by_copies(rows: DataFrame) -> DataFrame:
    """The rows with their ``share`` of their text: one over the number of its copies.

    Shares add up to the number of different texts, so no text has to be moved
    to count it once.
    """
    keyed = rows.withColumn("_key", F.struct(F.xxhash64("_text").alias("a"), F.hash("_text").alias("b")))
    copied = stored(keyed.groupBy("_key").agg(F.count("*").alias("copies")).where("copies > 1"))
    return keyed.join(small_if_counted(copied), "_key", "left").withColumn("share", 1 / F.coalesce("copies", F.lit(1))).drop("_key", "copies")


def disclosing_terms(rows: DataFrame, threshold: float, support: int) -> DataFrame:
    """Which terms reveal an entity, and the texts that hold them: ``_row`` and ``term``.

    ``rows`` has ``_row``, ``_text`` and the spans of all entities.  A term is
    evidence if at least ``support`` texts hold both it and the entity, wherever
    in the text they stand.  Copies of a text count once; texts that differ
    anywhere are different texts.
    """
    rows = _shared_by_copies(rows)
    texts = F.round(F.sum("share"))
    total = rows.agg(texts).first()[0] or 0.0
    holding = rows.where(F.size("entities") > 0).select(F.array_distinct(F.transform("entities", lambda x: F.xxhash64(x["value"]))).alias("held"), "_text", "share")
    owners = stored(holding.select(F.explode("held").alias("entity"), "share").groupBy("entity").agg(texts.alias("with_entity")).where(F.col("with_entity") >= support))
    pairs = holding.select("held", "share", _terms(F.col("_text")).alias("terms")).select(F.explode("held").alias("entity"), "share", "terms").join(small_if_counted(owners), "entity")
    met = stored(
        pairs.select("entity", "with_entity", "share", F.explode("terms").alias("term"))
        .groupBy("entity", "with_entity", "term").agg(texts.alias("together")).where(F.col("together") >= support)
    )
    words = rows.select("_row", "share", F.explode(_terms(F.col("_text"))).alias("term"))
    common = words.groupBy("term").agg(texts.alias("with_term"))
    # An entity that every text holds has no information to give away.
    content = F.log(F.lit(total) / F.col("with_entity"))
    shared = F.log(F.col("together") * F.lit(total) / (F.col("with_entity") * F.col("with_term")))
    telling = stored(met.join(common, "term").where((content > 0) & (shared >= threshold * content)).select("term").distinct())
    return words.join(small_if_counted(telling), "term").select("_row", "term")


def find_private(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", threshold: float = 0.8, support: int = 5) -> DataFrame:
    """Find personal data and the terms that reveal it, and take both out of the text.

    Returns one row per input row: the id column, the spans ``email``, ``ip``,
    ``card``, ``phone`` and ``term`` (``start``, ``end`` in code points, end
    exclusive, and ``value``) and ``sanitized``: entities are generalised to
    their kind in angle brackets, terms removed.  Of overlapping spans the one
    that starts first is replaced.

    Null texts count as empty and have no spans.  Rows that share id and text
    share their terms.  Ids may be null; other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    rows = rows.withColumn("_row", F.struct(F.xxhash64("_id", "_text").alias("a"), F.hash("_text", "_id").alias("b")))
    found = entity_spans(F.col("_text"))
    entities = rows.select("_row", "_text", F.concat(*found.values()).alias("entities"))
    telling = disclosing_terms(entities, threshold, support)
    listed = stored(telling.groupBy("_row").agg(F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.concat_ws("|", F.sort_array(F.collect_set("term"))), F.lit(r")(?!\p{L})")).alias("_terms")))
    named = rows.join(small_if_counted(listed), "_row", "left")
    none = F.array().cast(f"array<{_SPAN}>")
    spans = named.select(
        "_id", "_text", *(column.alias(kind) for kind, column in found.items()), F.when(F.col("_terms").isNull(), none).otherwise(matches(F.col("_text"), F.col("_terms"))).alias("term")
    )
    # A name that is part of an address goes with the address.
    spans = spans.withColumn("term", F.filter("term", lambda x: ~F.exists("email", lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"]))))
    return spans.select(F.col("_id").alias(doc_id), *KINDS, "term", _sanitized().alias("sanitized"))


def _replaced_by(by: str):
    return lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), F.lit(by).alias("by"))


def _named(kind: str):
    return lambda x: F.concat_ws(":", F.lit(kind), x["start"].cast("string"), x["end"].cast("string"))


def _sanitized() -> Column:
    """The text with each span replaced, from left to right."""
    marked = F.concat(*(F.transform(kind, _replaced_by(f"<{kind}>")) for kind in KINDS), F.transform("term", _replaced_by("")))
    text = F.col("_text")

    def add(state: Column, span: Column) -> Column:
        gap = F.substring(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        replaced = F.struct(span["end"].alias("at"), F.concat(state["done"], gap, span["by"]).alias("done"))
        return F.when(span["start"] < state["at"], state).otherwise(replaced)

    begin = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("done"))
    return F.aggregate(F.array_sort(marked), begin, add, lambda s: F.concat(s["done"], F.substring(text, (s["at"] + 1).cast("int"), F.length(text))))


def _joined(kinds: tuple[str, ...]) -> Column:
    """Spans as ``kind:start:end``, by kind as listed and then by start, joined by commas."""
    return F.concat_ws(",", F.concat(*(F.transform(kind, _named(kind)) for kind in kinds)))


def private_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much personal data it holds and where."""
    found = find_private(documents(spark, folder))
    counts = (F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS)
    return found.select("doc_id", *counts, F.sha2(_joined(KINDS), 256).alias("base_sha256"), _joined((*KINDS, "term")).alias("spans"))

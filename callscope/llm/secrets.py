"""Passwords, keys and tokens left in texts.

All rules are compiled into one automaton, so a text is read once, however many
kinds of secrets are looked for.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm import arrays
from callscope.llm.automaton import Automaton, Rule
from callscope.llm.tables import documents

ASSIGNED = Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", r"[A-Za-z0-9+/_.=-]", 6)
ACCESS_KEY = Rule("access", "AKIA", "[A-Z0-9]", 16)
HEX_KEY = Rule("hex", "", "[0-9a-f]", 24)

#: Well-known forms of tokens and keys that name themselves.
RULES = (
    ASSIGNED,
    ACCESS_KEY,
    HEX_KEY,
    Rule("github", "gh[opsu]_", "[A-Za-z0-9]", 36),
    Rule("slack", "xox[abprs]-", "[A-Za-z0-9-]", 10),
    Rule("google", "AIza", "[A-Za-z0-9_-]", 35),
    Rule("private_key", r"-----BEGIN\x20([A-Z]+\x20)*PRIVATE\x20KEY", "-", 5),
)

_SPANS = "array<struct<kind:string,start:long,end:long>>"
_compiled = functools.cache(Automaton.compile)


def _places(text: bytes, found: list[tuple[int, int, int]]) -> dict[int, int]:
    """Byte offsets as code points."""
    places, at, chars = {}, 0, 0
    for place in sorted({x for _, *ends in found for x in ends}):
        chars += len(text[at:place].decode())
        at = place
        places[place] = chars
    return places


def find_secrets(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The secrets of each text: the id column and ``secrets``, spans of ``kind``, ``start`` and ``end``.

    Places are in code points, the end exclusive; spans come by start, then in
    the order of ``rules``.  Spans of different kinds may overlap, as when a
    variable is assigned an access key.

    One row per input row.  Null and empty texts have no secrets.  Texts are
    scanned whole, however long.  Rows are scanned one by one, so repeated rows
    agree.  Ids may be null; other columns are ignored; an empty table gives an
    empty result.
    """
    automaton = _compiled(rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = automaton.scanner()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for part in arrays.text_slices(batches, "_text"):
            spans = []
            for value in part["_text"].cast(pa.large_binary()).to_pylist():
                found = scan(value) if value else []
                if not found:
                    spans.append([])
                    continue
                places = _places(value, found)
                spans.append([{"kind": rules[r].kind, "start": places[a], "end": places[b]} for r, a, b in sorted(found, key=lambda x: (x[1], x[0]))])
            yield pa.RecordBatch.from_arrays([part["_id"], pa.array(spans, kind)], names=["_id", "secrets"])

    rows = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
    kind = docs.schema[doc_id].dataType.simpleString()
    return rows.mapInArrow(run, f"_id {kind}, secrets {_SPANS}").withColumnRenamed("_id", doc_id)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the number of secrets by kind, a digest of the three basic kinds, and all spans."""
    basic = [r.kind for r in (ASSIGNED, ACCESS_KEY, HEX_KEY)]
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in basic]
    base = F.filter("secrets", lambda s: s["kind"].isin(basic))
    return find_secrets(documents(spark, folder)).select(
        "doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans")
    )

"""Secrets in texts, told apart from copied examples by who holds them.

Three base patterns name clear cases, and a looser one collects opaque strings
that may be keys.  A value's hash is then counted over the whole corpus by
distinct texts and distinct owners.  Values that many owners or many texts hold
are examples copied from manuals; a value that few of both hold looks live, and
an opaque string is reported only in that case.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.common import written

ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
OPAQUE = re.compile(r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])[A-Za-z0-9_-]{20,}")
KINDS = ["assign", "access", "hex", "opaque"]

_SPAN = "array<struct<start:int,rank:int,end:int,value:binary>>"
_FOUND = (f"doc_id bigint, owner string, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, "
          f"spans {_SPAN}, found binary, content binary")


def find(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind's place in KINDS, end, value) of every candidate, by start and kind.

    Base matches are leftmost and do not overlap others of their kind; opaque
    strings count only where no base match overlaps them.
    """
    spans = [(m.start(), 0, m.end(), m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    spans += [(m.start(), kind, m.end(), m[0]) for kind, p in ((1, ACCESS), (2, HEX)) for m in p.finditer(text)]
    spans.sort()
    starts, reach = [s for s, *_ in spans], list(accumulate((e for _, _, e, _ in spans), max))
    for m in OPAQUE.finditer(text):
        value, before = m[0], bisect_left(starts, m.end())
        if value.lower() != value and value.upper() != value and not (before and reach[before - 1] > m.start()):
            spans.append((m.start(), 3, m.end(), value))
    return sorted(spans)


def _listed(spans) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end, _ in spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, owner in zip(*(batch.column(i) for i in range(3)), strict=True):
            spans = find(text.as_py() or "")
            base = [s for s in spans if s[1] < 3]
            hashed = [{"start": s, "rank": k, "end": e, "value": hashlib.sha256(v.encode()).digest()[:16]}
                      for s, k, e, v in spans]
            rows.append({"doc_id": doc_id.as_py(), "owner": owner.as_py(),
                         **{f"n_{name}": sum(s[1] == k for s in base) for k, name in enumerate(KINDS[:3])},
                         "base_sha256": hashlib.sha256(_listed(base).encode()).hexdigest(), "spans": hashed,
                         "found": hashlib.sha256(repr(hashed).encode()).digest() if hashed else None,
                         "content": hashlib.sha256(" ".join(text.as_py().split()).encode()).digest()[:16] if hashed else None})
        yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)


_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("owner", pa.string()), ("n_assign", pa.int64()), ("n_access", pa.int64()),
    ("n_hex", pa.int64()), ("base_sha256", pa.string()),
    ("spans", pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32()),
                                  ("value", pa.binary())]))), ("found", pa.binary()), ("content", pa.binary())])


def find_secrets(docs: DataFrame, owner: str = "source", few: int = 2, few_texts: int = 10, runs: int = 256) -> DataFrame:
    """Per document: counts of base matches, their digest, all spans, and how many values look live.

    A value is live-looking when at most ``few`` distinct owners and at most
    ``few_texts`` distinct texts hold it.  A null owner counts as one owner, and texts
    that differ only in white space count as one text.  ``spans`` lists ``kind:start:end`` in code points by
    start, then kind: all base matches and the live-looking opaque strings.
    ``n_live`` and ``n_copied`` count the document's candidates of either sort.  Null
    text counts as empty; repeated rows repeat; an empty table gives no rows.
    """
    scanned = docs.select(F.col("doc_id"), F.col("text"), F.col(owner).cast("string").alias("owner"))
    scanned = written(scanned.mapInArrow(_scan, _FOUND), "secret-candidates")

    holding = scanned.where("found is not null")
    some = holding.dropDuplicates(["doc_id", "found"])
    each = (some.select("doc_id", "found", F.explode("spans").alias("span"))
            .select("doc_id", "found", "span", F.col("span.value").alias("value"),
                    F.pmod(F.xxhash64("doc_id"), F.lit(runs)).alias("run")))
    # A value copied into very many documents is one row for each run here, so no join meets all its copies at once.
    holders = (holding.select(F.coalesce("owner", F.lit("")).alias("owner"), "content", F.explode("spans.value").alias("value"))
               .groupBy("value").agg(F.count_distinct("owner").alias("owners"), F.count_distinct("content").alias("texts")))
    known = each.select("value", "run").distinct().join(holders, "value")
    live = (F.col("owners") <= few) & (F.col("texts") <= few_texts)
    shown = F.concat_ws(":", F.element_at(F.array(*map(F.lit, KINDS)), F.col("span.rank") + 1),
                        F.col("span.start"), F.col("span.end"))
    judged = (each.join(known, ["value", "run"])
              .groupBy("doc_id", "found")
              .agg(F.sort_array(F.collect_list(F.when(live | (F.col("span.rank") < 3), F.struct(
                  F.col("span.start"), F.col("span.rank"), shown.alias("shown"))))).alias("listed"),
                  F.count_if(live).alias("n_live"), F.count_if(~live).alias("n_copied")))
    judged = judged.select(F.col("doc_id").alias("__id"), F.col("found").alias("__found"), "n_live", "n_copied",
                           F.array_join(F.transform("listed", lambda x: x["shown"]), ",").alias("spans"))
    same = scanned["doc_id"].eqNullSafe(judged["__id"]) & (scanned["found"] == judged["__found"])
    return (scanned.drop("spans").join(judged, same, "left")
            .select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256",
                    F.coalesce("spans", F.lit("")).alias("spans"),
                    F.coalesce("n_live", F.lit(0)).alias("n_live"), F.coalesce("n_copied", F.lit(0)).alias("n_copied")))

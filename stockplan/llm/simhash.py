"""SimHash near-duplicates by multi-index hashing.

Documents whose 64-bit fingerprints differ in few bits are linked, and linked documents form
groups. A fingerprint is cut into two halves. If two fingerprints differ in at most four bits,
either their upper halves differ in at most two or their lower halves in at most one. Two upper
halves that differ in two bits share a value one bit away from both, so it is enough to list
each half with its 32 one-bit neighbours, look up equal values, and compare whole fingerprints.
Only distinct fingerprints are compared: copies of a text cost one row.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from stockplan.llm.components import connected_components
from stockplan.llm.texts import map_texts, stored, utf8

HASH_SEED = 42
MOST_BITS = 4
_BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1
_BYTE_PLACES = np.arange(8) * 256


def shingles(text: bytes, words: int) -> list[bytes]:
    """All runs of ``words`` words, repeats included; of a shorter text, the whole sequence."""
    found = text.lower().split()
    if len(found) < words:
        return [b" ".join(found)] if found else []
    return list(map(b" ".join, zip(*(found[i:] for i in range(words)))))


def fingerprint(text: bytes, words: int = 4) -> int:
    """The SimHash of a text as a signed 64-bit integer; zero if it has no words.

    A bit is set if more than half of the shingles' XXH64 hashes have it set.
    """
    runs = shingles(text, words)
    if not runs:
        return 0
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(HASH_SEED)), np.uint64, len(runs))
    by_byte = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_PLACES).ravel(), minlength=2048)
    ones = by_byte.reshape(8, 256) @ _BYTE_BITS
    return int.from_bytes(np.packbits(2 * ones > len(runs), axis=1, bitorder="little").tobytes(),
                          "little", signed=True)


def fingerprints(docs: DataFrame, words: int = 4, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``bits`` and the columns ``keep`` for every row; a null text counts as empty."""
    return map_texts(docs, lambda: lambda texts: {"bits": [fingerprint(t, words) for t in utf8(texts)]},
                     {"bits": "bigint"}, keep)


def _masks(upper: bool, lower: bool) -> F.Column:
    """Half (0 upper, 1 lower) and flipped bit (0: none) of each listed neighbour."""
    flips = [0] + [1 << i for i in range(32)]
    listed = [(0, m) for m in flips] if upper else []
    listed += [(1, m) for m in (flips if lower else [0])]
    return F.explode(F.array(*[F.struct(F.lit(h).alias("half"), F.lit(m).cast("long").alias("flip"))
                               for h, m in listed]))


def _listed(prints: DataFrame, masks: F.Column) -> DataFrame:
    """A row per fingerprint and neighbour of its halves; ``value`` tells the halves apart."""
    upper, lower = F.shiftrightunsigned("bits", 32), F.col("bits").bitwiseAND(F.lit(0xFFFFFFFF))
    half = F.when(F.col("m.half") == 0, upper).otherwise(lower + F.lit(1 << 32))
    return prints.withColumn("m", masks).select(
        *prints.columns, F.col("m.half").alias("half"), F.col("m.flip").alias("flip"),
        half.bitwiseXOR(F.col("m.flip")).alias("value"))


def _flips() -> F.Column:
    return F.explode(F.array(*[F.lit(m).cast("long") for m in [0] + [1 << i for i in range(32)]]))


def _crowded(prints: DataFrame, most: int) -> DataFrame | None:
    """Fingerprints that may meet a half shared by more than ``most`` distinct ones, if any do."""
    halves = prints.select(F.explode(F.array(
        F.shiftrightunsigned("bits", 32), F.col("bits").bitwiseAND(F.lit(0xFFFFFFFF)) + F.lit(1 << 32))).alias("value"))
    full = stored(halves.groupBy("value").count().where(F.col("count") > most), "full-halves")
    if full.isEmpty():
        return None
    around = full.withColumn("flip", _flips()).select(
        F.col("value").bitwiseXOR(F.col("flip")).alias("value")).distinct()
    return stored(_listed(prints, _masks(True, True)).join(around, "value", "left_semi")
                  .select("bits").distinct(), "crowded")


def _midpoint_links(prints: DataFrame) -> DataFrame:
    """Links among crowded fingerprints without comparing pairs.

    Two fingerprints differ in at most four bits exactly if some value differs from both in at
    most two, and all that surround one value in this way are linked to each other. So each is
    linked to the smallest around the value; at most 2,081 fingerprints surround a value.
    """
    near = [0] + [1 << i for i in range(64)] + [(1 << i) | (1 << j) for i, j in combinations(range(64), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in near]
    values = prints.withColumn("mask", F.explode(F.lit(signed).cast("array<bigint>"))).select(
        "bits", F.col("bits").bitwiseXOR(F.col("mask")).alias("middle"))
    return (values.withColumn("other", F.min("bits").over(W.partitionBy("middle")))
            .where("bits > other").select("bits", "other").distinct())


def linked_fingerprints(prints: DataFrame, distance: int = 4, most_in_half: int = 2000) -> DataFrame:
    """``bits, other``: links that join all fingerprints at ``distance`` or fewer bits.

    ``prints`` holds distinct ``bits``. Where more than ``most_in_half`` fingerprints share a
    half, comparing them pairwise would grow with the square of their number; these are linked
    through common midpoints instead, which finds the same groups.
    """
    if not 0 <= distance <= MOST_BITS:
        raise ValueError(f"distance must be between 0 and {MOST_BITS} bits")
    crowded = _crowded(prints, most_in_half) if distance == MOST_BITS else None
    prints = prints.withColumn("crowd", F.lit(0))
    asks, once = prints, F.col("a.bits") < F.col("b.bits")
    if crowded is not None:  # these meet all others here, but not each other
        inside = prints.join(crowded, "bits", "left_semi").withColumn("crowd", F.lit(1))
        outside = prints.join(crowded, "bits", "left_anti")
        asks, prints = prints.union(outside.withColumn("crowd", F.lit(1))), outside.union(inside)
        once = F.col("a.bits") != F.col("b.bits")
    # Spark takes a listing for as small as its fingerprints and would broadcast it, 66 rows for each.
    a = _listed(asks, _masks(True, False)).hint("merge").alias("a")
    b = _listed(prints, _masks(True, True)).hint("merge").alias("b")
    differing = F.col("a.bits").bitwiseXOR(F.col("b.bits"))
    found = a.join(b, (F.col("a.value") == F.col("b.value")) & (F.col("a.crowd") == F.col("b.crowd"))
                   & once
                   & ((F.col("a.flip") == 0) | (F.col("b.flip") > F.col("a.flip")))
                   & (F.bit_count(differing) <= distance)
                   & ((F.col("a.half") == 0) | (F.bit_count(F.shiftrightunsigned(differing, 32)) > 2)))
    found = found.select(F.col("a.bits").alias("bits"), F.col("b.bits").alias("other"))
    return found if crowded is None else found.union(_midpoint_links(crowded))


def _linked_rows(docs: DataFrame, words: int, distance: int, most_in_half: int) -> tuple[DataFrame, DataFrame]:
    """``doc_id, content, bits`` of every row; ``bits, first, root`` of every distinct fingerprint.

    ``first`` is its smallest pair of ``doc_id`` and ``content`` (a hash of the text), null if no row has an id.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("content"))
    rows = stored(fingerprints(texts, words, ("doc_id", "content")), "fingerprints")
    named = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "content"))
    prints = stored(rows.groupBy("bits").agg(F.min(named).alias("first")), "distinct-fingerprints")
    links = linked_fingerprints(prints.select("bits"), distance, most_in_half)
    roots = connected_components(links).withColumnRenamed("node", "bits")
    return rows, prints.join(roots.hint("merge"), "bits", "left").select("bits", "first", F.coalesce("root", "bits").alias("root"))


def near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4, most_in_half: int = 2000) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links of at most
    ``distance`` differing bits, the document's own included. Null and empty texts have
    fingerprint zero and are linked like any other. Repeated rows stay repeated. A null
    ``doc_id`` is never a component's id unless the component has no other.
    """
    rows, member = _linked_rows(docs, words, distance, most_in_half)
    smallest = member.groupBy("root").agg(F.min("first.doc_id").alias("component_id"))
    # As many rows as there are texts: merge joins keep them away from the driver.
    groups = member.join(smallest.hint("merge"), "root").select("bits", "component_id")
    return rows.join(groups.hint("merge"), "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """The documents without near-copies: of each group the one with the smallest ``doc_id`` stays.

    All columns are kept. Rows that repeat both ``doc_id`` and text are one document; different texts
    under one ``doc_id`` are documents of their own. Rows without a ``doc_id`` stay.
    """
    _, member = _linked_rows(docs, words, distance, most_in_half=2000)
    kept = (member.groupBy("root").agg(F.min("first").alias("first")).where("first is not null")
            .select(F.col("first.doc_id").alias("kept_id"), F.col("first.content").alias("kept_content")))
    same = (docs["doc_id"] == kept["kept_id"]) & (F.xxhash64(docs["text"]) == kept["kept_content"])
    named = docs.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns)
    return named.unionByName(docs.where("doc_id is null"))

"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits; each is 1 if it is set in over half of the hashes of the document's
shingles. Documents whose fingerprints differ in few bits are linked, and links chain into groups.

Fingerprints are cut into segments. If two differ in at most ``d`` bits, then some segment differs
in at most ``d // segments`` bits, so each fingerprint looks up the small Hamming ball around each
of its segments in a table of exact segments, and complete distances decide. Equal fingerprints
are merged beforehand: thousands of copies cost as much as one document.

Null and empty texts have fingerprint zero and are linked like any other. Rows that share an id
count as one document; rows without an id are documents of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policy_mart.llm.components import connected_components
from policy_mart.llm.stored import stored
from policy_mart.llm.words import LOWER

BITS = 64
_LOWER = LOWER.tobytes()


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The SimHash of a text, as a signed 64-bit number; A-Z count as a-z, words end at ASCII white space."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    size = min(shingle, len(words))
    runs = map(b" ".join, zip(*(words[k : len(words) - size + 1 + k] for k in range(size))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(run, seed) for run in runs), np.uint64)
    counts = np.zeros(BITS, np.int64)
    for begin in range(0, len(hashes), 1 << 16):
        block = hashes[begin : begin + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(text: Column | str, shingle: int = 3, seed: int = 42) -> Column:
    """The fingerprint column of a text column."""

    @F.arrow_udf("bigint")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array((fingerprint(value.as_py(), shingle, seed) for value in texts), pa.int64())

    return of(text)


def _ball(width: int, radius: int) -> list[int]:
    """Every pattern of at most ``radius`` flipped bits in a segment of ``width`` bits."""
    return [sum(1 << bit for bit in bits) for size in range(radius + 1) for bits in combinations(range(width), size)]


def near_pairs(prints: DataFrame, distance: int = 2, segments: int = 2) -> DataFrame:
    """Pairs of fingerprints among ``prints`` (distinct ``print``) that differ in 1 to ``distance`` bits, as ``one`` and ``other``."""
    if segments < 2 or BITS % segments or distance < 0:
        raise ValueError("two or more segments must divide 64 bits, and the distance can't be negative")
    width = BITS // segments
    radius, wider = divmod(distance, segments)
    lookups = []
    for number in range(segments):
        reach = radius if number <= wider else radius - 1
        if reach >= 0:
            segment = F.shiftrightunsigned("print", number * width).bitwiseAND(F.lit((1 << width) - 1))
            table = prints.select(F.lit(number).alias("segment"), segment.alias("key"), F.col("print").alias("other"))
            flips = F.array(*(F.lit(flip).cast("bigint") for flip in _ball(width, reach)))
            probes = prints.select(F.lit(number).alias("segment"), segment.alias("exact"), F.col("print").alias("one"), F.explode(flips).alias("flip"))
            lookups.append((probes.select("segment", F.col("exact").bitwiseXOR(F.col("flip")).alias("key"), "one"), table))
    probes, table = lookups[0]
    for more_probes, more_table in lookups[1:]:
        probes, table = probes.unionByName(more_probes), table.unionByName(more_table)
    close = F.bit_count(F.col("one").bitwiseXOR(F.col("other"))) <= distance
    # Spark takes the lookups to be as few as the fingerprints, and could broadcast them all.
    found = probes.hint("merge").join(table, (probes.segment == table.segment) & (probes.key == table.key) & (F.col("one") < F.col("other")) & close)
    return found.select("one", "other")


def _groups(printed: DataFrame, first: Column, distance: int, segments: int) -> DataFrame:
    """Every distinct ``print`` of a table with ``doc_id`` and ``print``, with the least ``first`` of its rows and its ``group``."""
    prints = stored(printed.groupBy("print").agg(F.min(first).alias("first")), "distinct-fingerprints")
    # Tables with a row for each document or fingerprint are merged: as files they look small enough to broadcast long after their rows are not.
    same_id = printed.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("print").alias("low"), F.max("print").alias("high")).where("low != high")
    shared = printed.hint("merge").join(same_id, "doc_id").select(F.col("print").alias("one"), F.col("low").alias("other"))
    linked = connected_components(near_pairs(prints.select("print"), distance, segments).unionByName(shared))
    joined = prints.hint("merge").join(linked, F.col("print") == F.col("node"), "left")
    return stored(joined.select("print", "first", F.coalesce("component", "print").alias("group")), "fingerprint-groups")


def near_duplicates(docs: DataFrame, distance: int = 2, shingle: int = 3, segments: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` per row of ``docs``: the smallest id in its group, null if none has an id."""
    printed = stored(docs.select("doc_id", fingerprints("text", shingle).alias("print")), "fingerprints")
    groups = _groups(printed, F.col("doc_id"), distance, segments)
    least = groups.groupBy("group").agg(F.min("first").alias("component_id"))
    labels = stored(groups.hint("merge").join(least, "group").select("print", "component_id"), "fingerprint-labels")
    return printed.hint("merge").join(labels, "print").select("doc_id", F.col("print").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, distance: int = 2, shingle: int = 3, segments: int = 2) -> DataFrame:
    """One row of ``docs`` per group, with all its columns: one with the smallest id, or any if none has an id.

    Rows are told apart by a key that is stored with them, since ids may repeat or be missing.
    """
    marked = docs.select(F.struct("*").alias("doc"), "doc_id", F.monotonically_increasing_id().alias("key"), fingerprints("text", shingle).alias("print"))
    printed = stored(marked, "fingerprinted-rows")
    by_id = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "key")
    first = _groups(printed, by_id, distance, segments).groupBy("group").agg(F.min("first").alias("first")).select(F.col("first.key").alias("first_key"))
    return printed.join(first, F.col("key") == F.col("first_key"), "left_semi").select("doc.*")

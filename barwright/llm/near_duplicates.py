"""All texts whose word shingles overlap, by a join of parity sketches.

Every shingle flips one bit of a sketch, so two sketches differ in no more bits
than the two sets have unshared shingles.  Sets that may be linked differ by at
most a known number of shingles, which depends on their size.  The sketch of a
size band is therefore cut into more blocks than that: some blocks of a linked
pair are equal, and a join on blocks finds every linked pair.

There are some blocks to spare.  Of a linked pair's equal blocks, all but one may
be left out, if both sets leave out the same ones first: blocks with little
content, then those that most sets share.  So a phrase or passage that many texts
have in common brings together only texts that it dominates.

Copies and near copies come in large groups.  Equal sets are joined as one; in a
block that many sets share, each is first compared with the best connected one.
Only sets that are then still in different components are compared with each
other, by whole sketches, and the few pairs that may be linked by their contents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh3_64_intdigest

from barwright.llm.components import components
from barwright.llm.words import WordHashes, mixed, shingles, small
from barwright.session import saved

_BLOCK_BITS = 1 << 24  # bits of one block of a sketch
_SKETCH_LONGS = 16  # longs of a whole sketch
_ROWS = 500_000  # block rows handed over at once
_GROUP = 1000  # sets compared with each other in one task
_FIRST_KEYS = 16  # blocks of each set that tell where a pair has met before

_DOCUMENT = pa.struct([("doc_id", pa.string()), ("text_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.int64()),
                       ("sketch", pa.list_(pa.int64())), ("long_sketch", pa.list_(pa.int64()))])
_FOUND = pa.schema([("key", pa.int64()), ("set_id", pa.int64()), ("block", pa.int64()), ("spare", pa.int32()),
                    ("document", _DOCUMENT)])
_FOUND_COLUMNS = ("key long, set_id long, block long, spare int, document struct<doc_id:string,text_id:long,"
                  "n_shingles:long,set_id:long,sketch:array<long>,long_sketch:array<long>>")


def _set_id(found: np.ndarray) -> int | None:
    return int(np.uint64(xxh3_64_intdigest(found.tobytes())).view(np.int64)) if len(found) else None


def size_bands(percent: int) -> list[int]:
    """First size of each band; linked sets are in one band or in neighbours."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(starts[-1] * 100 // percent + 1)
    return starts


def block_counts(last_size: int, percent: int) -> tuple[int, int]:
    """Number of blocks for pairs whose smaller set has up to ``last_size``
    shingles, and how many of them each set may leave out.

    The smaller set a and the union u have ``100 a >= percent u``, so at most
    ``a (100 - percent) / percent`` shingles are unshared.  Both are 0 if only
    equal sets can be linked."""
    unshared = last_size * (100 - percent) // percent
    spare = 1 + unshared * (100 - percent) // 40
    return (unshared + 1 + spare, spare) if unshared else (0, 0)


def block_keys(found: np.ndarray, percent: int, starts: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of a set: its sketch's blocks for its own size band and for the
    one below, where it can be the larger set of a pair.

    Blocks with fewer than two shingles are left out first.  Each key has a
    number: twice the blocks of its band that may still be left out, plus 1 in
    every other band."""
    band = int(np.searchsorted(starts, len(found), "right")) - 1
    flips = mixed((found & np.uint64(_BLOCK_BITS - 1)) + np.uint64(1))  # equal flips cancel out
    parity = np.concatenate([np.zeros(1, np.uint64), np.bitwise_xor.accumulate(flips)])
    keys, spares = [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)]
    for level in {band, max(band - 1, 0)}:
        blocks, spare = block_counts(starts[level + 1] - 1, percent)
        if not blocks:
            continue
        block = ((found >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)  # ascending, as found is
        ends = np.searchsorted(block, np.arange(blocks), "right")
        begins = np.concatenate([[0], ends[:-1]])
        filled = ends - begins
        chosen = np.argsort(filled, kind="stable")
        left_out = min(spare, int((filled < 2).sum()))
        chosen = chosen[left_out:]
        place = mixed(np.uint64(level << 40) + chosen.astype(np.uint64))
        keys.append(mixed((parity[ends] ^ parity[begins])[chosen] + place))
        spares.append(np.full(len(chosen), 2 * (spare - left_out) + level % 2, np.int32))
    return np.concatenate(keys).view(np.int64), np.concatenate(spares)


def whole_sketch(found: np.ndarray, longs: int = _SKETCH_LONGS) -> np.ndarray:
    """A sketch of ``longs`` longs over the whole set."""
    bit = (found >> np.uint64(8)) % np.uint64(64 * longs)
    odd = np.bincount(bit.astype(np.int64), minlength=64 * longs) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def long_sketch(found: np.ndarray) -> np.ndarray | None:
    """A sketch with two bits or more for each shingle, for sets that fill the
    usual one."""
    longs = 1 << max(0, (len(found) - 1) // 32).bit_length()
    return whole_sketch(found, longs) if longs > _SKETCH_LONGS else None


@F.pandas_udf(LongType())
def _bits_apart(x: pd.Series, y: pd.Series) -> pd.Series:
    """Bits in which two long sketches differ, once the longer one is folded to
    the length of the other; 0 if one is null."""
    def apart(a: np.ndarray | None, b: np.ndarray | None) -> int:
        if a is None or b is None:
            return 0
        size = min(len(a), len(b))
        a, b = (np.bitwise_xor.reduce(np.asarray(v).reshape(-1, size), 0) for v in (a, b))
        return int(np.bitwise_count((a ^ b).view(np.uint64)).sum())
    return pd.Series([apart(a, b) for a, b in zip(x, y)], dtype="int64")


def _text_id() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")), F.lit(1))


def link_sets(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, text_id, n_shingles, component`` for each row of ``docs``
    (``doc_id, text``); ``text_id`` is a hash of the text.

    A document's set are its distinct shingles of ``words`` words; with fewer
    words, all of them are one shingle.  Two documents are linked when their
    sets share at least ``percent`` percent of their union.  ``component`` is
    the same for all documents that links connect; it is null for texts without
    words, which are linked with nothing.  Repeated rows and null ids count like
    other rows.  Links are exact; only sets whose 64-bit hashes collide would be
    confused.
    """
    texts = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    numbered = texts.select(_text_id().alias("text_id"), "doc_id", "text")
    starts = size_bands(percent)

    def sets_and_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each document, and one for each block of each set.  Among the
        blocks handed over together, equal ones have the column ``block``, and only
        the first of them travels under the common key."""
        hashes, keys, owners, spares, seen, held, count = WordHashes(), [], [], [], set(), 0, 0

        def blocks() -> pa.RecordBatch:
            key, owner = np.concatenate(keys), np.concatenate(owners)
            order = np.argsort(key, kind="stable")
            equal = key[order][1:] == key[order][:-1]
            later, shared = np.zeros(len(key), bool), np.zeros(len(key), bool)
            later[order[1:]] = equal
            shared[order[1:]] = equal
            shared[order[:-1]] |= equal
            return pa.RecordBatch.from_arrays(
                [pa.array(np.where(later, (key ^ owner) * 31, key)), pa.array(owner), pa.array(key, mask=~shared),
                 pa.array(np.concatenate(spares)), pa.nulls(len(key), _DOCUMENT)], schema=_FOUND)

        for batch in batches:
            rows = []
            for doc, text_id, text in zip(batch["doc_id"], batch["text_id"], batch["text"]):
                found = shingles(hashes.of(text.as_py()), words)
                own = _set_id(found)
                rows.append({"doc_id": doc, "text_id": text_id, "n_shingles": len(found), "set_id": own,
                             "sketch": whole_sketch(found), "long_sketch": long_sketch(found)})
                if own is None or own in seen:
                    continue
                seen.add(own)
                key, spare = block_keys(found, percent, starts)
                keys.append(key)
                spares.append(spare)
                owners.append(np.full(len(key), own))
                held += len(key)
                if held > _ROWS:
                    yield blocks()
                    keys, owners, spares, seen, held = [], [], [], set(), 0
            # Documents need no common key; theirs only spread them.
            ids = batch["text_id"].to_numpy().view(np.uint64)
            spread = mixed(ids + np.arange(count, count + len(ids), dtype=np.uint64)).view(np.int64)
            count += len(ids)
            none = pa.nulls(len(ids), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(spread), none, none, pa.nulls(len(ids), pa.int32()), pa.array(rows, _DOCUMENT)], schema=_FOUND)
        if held:
            yield blocks()

    together = Window.partitionBy("key")
    found = saved(numbered.mapInArrow(sets_and_blocks, _FOUND_COLUMNS)
                  .withColumn("low", F.min("set_id").over(together)).withColumn("high", F.max("set_id").over(together))
                  .filter("low <> high OR block IS NOT NULL OR document IS NOT NULL")
                  .select(F.coalesce("block", "key").alias("key"), "set_id", "spare", "document"), "sets")
    measured = found.filter("document IS NOT NULL").select("document.*").withColumn(
        "doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
    members = found.filter("document IS NULL").select("key", "set_id", "spare").distinct()
    members = saved(_rarest(saved(members, "members")), "members")

    # In each block, the set that shares most blocks with most others is the hub.
    crowd = members.groupBy("key").agg(F.count("*").alias("crowd")).filter("crowd > 1")
    standing = members.join(crowd, "key").groupBy("set_id").agg(F.sum("crowd").alias("standing"))
    hubs = (members.join(standing, "set_id").groupBy("key")
            .agg(F.max(F.struct("standing", "set_id")).alias("top"), F.count("*").alias("crowd"))
            .filter("crowd > 1").select("key", F.col("top.set_id").alias("hub"), F.col("top.standing").alias("standing"), "crowd"))
    members = saved(members.join(hubs, "key"), "members")
    sketches = saved(measured.join(members.select("set_id").distinct(), "set_id", "left_semi").groupBy("set_id").agg(
        F.first("sketch").alias("sketch"), F.first("long_sketch").alias("long_sketch"), F.first("n_shingles").alias("size"), F.min("text_id").alias("text_id")), "sketches")

    def contents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            found = [shingles(hashes.of(t), words) for t in batch["text"]]
            yield pd.DataFrame({"set_id": [_set_id(f) for f in found], "shingles": [f.view(np.int64) for f in found]})

    def linked(candidates: DataFrame) -> DataFrame:
        """The candidate pairs whose sets are linked, by their whole contents."""
        wanted = candidates.select("a").union(candidates.select("b")).distinct().join(
            sketches, F.col("a") == F.col("set_id")).select("text_id").distinct()
        sets = saved(numbered.join(small(saved(wanted, "wanted"), 16), "text_id", "left_semi").select("text")
                     .mapInPandas(contents, "set_id long, shingles array<long>").dropDuplicates(["set_id"]), "contents")

        def side(name: str) -> DataFrame:
            return sets.select(F.col("set_id").alias(name), F.col("shingles").alias(f"in_{name}"))

        both = F.size(F.array_intersect("in_a", "in_b"))
        union = F.size("in_a") + F.size("in_b") - both
        return saved(candidates.join(side("a"), "a").join(side("b"), "b")
                     .filter(100 * both >= percent * union).select("a", "b"), "linked")

    def side(name: str) -> DataFrame:
        return sketches.select(F.col("set_id").alias(name), _sketched().alias(f"of_{name}"),
                               F.col("long_sketch").alias(f"long_{name}"))

    def near(pairs: DataFrame) -> DataFrame:
        """The pairs whose sketches allow a link."""
        allowed = (F.col("of_a.size") + F.col("of_b.size")) * (100 - percent)
        return saved(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
                     .join(side("a"), "a").join(side("b"), "b").filter(_may_link("of_a", "of_b", percent))
                     .filter(_bits_apart("long_a", "long_b") * (100 + percent) <= allowed).select("a", "b"), "near")

    # First every set meets its best connected hub only; most groups are joined
    # by that.  Then all that is still apart is compared.
    best = members.filter("set_id <> hub").groupBy("set_id").agg(F.max(F.struct("standing", "hub")).alias("best"))
    met = near(best.select(F.col("set_id").alias("a"), F.col("best.hub").alias("b")))
    links = linked(met)
    joined = components(links)
    component = joined.select(F.col("node").alias("b"), F.col("component").alias("component_b"))
    placed = members.join(joined.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    hub_pairs = (placed.filter("set_id <> hub").select(F.col("set_id").alias("a"), F.col("hub").alias("b"), "component")
                 .distinct().join(component, "b", "left")
                 .filter(F.col("component") != F.coalesce("component_b", "b")).select("a", "b"))
    apart = saved(near(hub_pairs.union(_unmet_pairs(placed, sketches, percent))).join(met, ["a", "b"], "left_anti"), "near")
    if not apart.isEmpty():
        joined = components(links.union(linked(apart)))
    return (measured.join(small(joined.withColumnRenamed("node", "set_id"), 24), "set_id", "left")
            .select("doc_id", "text_id", "n_shingles", F.coalesce("component", "set_id").alias("component")))


def _rarest(members: DataFrame) -> DataFrame:
    """``key, set_id`` without the blocks that most sets share, as far as each set
    may leave some out.  A set with no more common blocks than that has no links."""
    crowd = members.groupBy("key").agg(F.count("*").alias("crowd")).filter("crowd > 1")
    commonest = Window.partitionBy("set_id", F.col("spare") % 2).orderBy(F.desc("crowd"), "key")
    return (members.join(crowd, "key").withColumn("rank", F.row_number().over(commonest))
            .filter(F.col("rank") > F.floor(F.col("spare") / 2)).select("key", "set_id"))


def _sketched() -> Column:
    """Size and sketch of a set, as fields of a struct."""
    return F.struct("size", *[F.col("sketch")[i].alias(f"s{i}") for i in range(_SKETCH_LONGS)])


def _may_link(x: str, y: str, percent: int) -> Column:
    """Whether two sketches differ in few enough bits for a link."""
    apart = sum((F.bit_count(F.col(f"{x}.s{i}").bitwiseXOR(F.col(f"{y}.s{i}"))) for i in range(1, _SKETCH_LONGS)),
                F.bit_count(F.col(f"{x}.s0").bitwiseXOR(F.col(f"{y}.s0"))))
    return apart * (100 + percent) <= (F.col(f"{x}.size") + F.col(f"{y}.size")) * (100 - percent)


def _unmet_pairs(placed: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that share a block, are in different components, and have
    sketches near enough for a link.  Pairs with the block's hub are left out.

    Near copies share many blocks.  Each set carries the keys of its first blocks,
    and a pair that has one of them in common is given in that block only.  A large
    block is compared in groups of sets, one pair of groups at a time."""
    placed = placed.filter("crowd > 2 AND set_id <> hub")
    split = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
        .filter("low <> high").select("key")
    placed = placed.join(split, "key", "left_semi")
    firsts = placed.groupBy("set_id").agg(F.slice(F.array_sort(F.collect_list("key")), 1, _FIRST_KEYS).alias("firsts"))
    placed = placed.join(sketches.join(firsts, "set_id"), "set_id")
    groups = F.ceil(F.col("crowd") / _GROUP).cast("int")
    own = F.pmod(F.xxhash64("set_id"), groups).cast("int")

    def side(name: str, other_first: bool) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), groups - 1)).alias("other")
        rows = placed.select("key", own.alias("own"), every,
                             "set_id", "component", "firsts", _sketched().alias("sketched"))
        names = ("other", "own") if other_first else ("own", "other")
        return rows.select("key", F.col(names[0]).alias("i"), F.col(names[1]).alias("j"),
                           F.col("set_id").alias(name), F.col("component").alias(f"component_{name}"),
                           F.col("firsts").alias(f"firsts_{name}"), F.col("sketched").alias(f"of_{name}"))

    met = F.array_min(F.array_intersect("firsts_a", "firsts_b"))
    return (side("a", False).join(side("b", True), ["key", "i", "j"])
            .filter((F.col("a") < F.col("b")) & (F.col("component_a") != F.col("component_b"))
                    & _may_link("of_a", "of_b", percent) & (F.col("key") <= F.coalesce(met, "key")))
            .select("a", "b").distinct())


def with_component_ids(linked: DataFrame) -> DataFrame:
    """Replace ``component`` by ``component_id``, its smallest ``doc_id``; a text
    without words is its own component."""
    first = linked.filter("component IS NOT NULL").groupBy("component").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    return linked.join(first, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"))


def keep_one(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row of each component: the one with the smallest ``doc_id``.  Rows
    with a repeated id count once if their texts are linked, and are different
    documents if not.  Documents without an id or without words stay."""
    rows = saved(link_sets(docs, words, percent).filter("doc_id IS NOT NULL AND component IS NOT NULL")
                 .select("doc_id", "text_id", "component"), "linked_rows")
    first = rows.groupBy("component").agg(F.min(F.struct("doc_id", "text_id")).alias("first"),
                                          F.count("*").alias("n")).filter("n > 1").drop("n")
    key = ["doc_id", "text_id"]
    dropped = rows.join(first, "component").filter(F.struct(*key) != F.col("first")).select(key).distinct()
    repeated = rows.groupBy(key).count().filter("count > 1").select(key)
    own = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", _text_id().alias("text_id"))
    kept = own.join(small(dropped, 24), key, "left_anti")
    if not repeated.isEmpty():
        repeated = small(repeated, 24)
        kept = kept.join(repeated, key, "left_anti").select("row", *key).unionByName(
            kept.join(repeated, key, "left_semi").select("row", *key).dropDuplicates(key))
    return kept.select("row.*")

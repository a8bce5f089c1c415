"""SimHash fingerprints of texts, and search for all near fingerprints.

Only DataFrame functions are used.  Every pair of neighbouring words is hashed
to 64 bits, and each of its occurrences votes on every bit of the fingerprint:
a pair's weight is its frequency.  The votes are kept as packed counters, four
16-bit lanes to a long, so a word pair costs 16 additions instead of 64.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 64
_LANES = 16
_LANE_MASK = 0x0001000100010001
# Word pairs counted together: fewer than 2^15, so that no lane overflows.
_SLICE = 32_000


def _word_hashes(text: Column) -> Column:
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _terms(hashes: Column) -> Column:
    """Hashes of each word with the one after it; the last stands alone."""
    return F.transform(F.arrays_zip(hashes.alias("a"), F.slice(hashes, 2, F.size(hashes)).alias("b")),
                       lambda pair: F.xxhash64(pair["a"], pair["b"]))


def _packed_votes(terms: Column) -> Column:
    """For each slice of the terms, 16 longs: lane j of long i counts the terms
    whose bit ``16 j + i`` is set."""
    zero = F.array(*[F.lit(0).cast("long")] * _LANES)

    def add(votes: Column, term: Column) -> Column:
        return F.array(*[votes[i] + F.shiftrightunsigned(term, i).bitwiseAND(F.lit(_LANE_MASK))
                         for i in range(_LANES)])

    slices = F.sequence(F.lit(0), F.floor((F.size(terms) - 1) / _SLICE).cast("int"))
    return F.transform(F.when(F.size(terms) > 0, slices).otherwise(F.array().cast("array<int>")),
                       lambda s: F.aggregate(F.slice(terms, s * _SLICE + 1, F.lit(_SLICE)), zero, add))


def _signed(votes: Column, n_terms: Column) -> Column:
    """The fingerprint: bit b is set if more than half of the terms set it."""
    value = F.lit(0).cast("long")
    for bit in range(BITS):
        lane, row = divmod(bit, _LANES)
        count = F.aggregate(votes, F.lit(0).cast("long"), lambda total, packed: total
                            + F.shiftrightunsigned(packed[row], 16 * lane).bitwiseAND(F.lit(0xFFFF)))
        weight = 1 << bit if bit < 63 else -(1 << 63)
        value = value.bitwiseOR(F.when(2 * count > n_terms, F.lit(weight).cast("long")).otherwise(F.lit(0).cast("long")))
    return value


def add_fingerprints(df: DataFrame, texts: dict[str, str]) -> DataFrame:
    """Add a 64-bit fingerprint (long) for each text column: ``texts`` maps the
    new column to its text column.  Equal texts have equal fingerprints; a null
    text counts as empty and has fingerprint 0."""
    kept = [c for c in df.columns if c not in texts]
    steps = [  # one projection each, so that no expression is repeated
        lambda name: [_word_hashes(F.col(texts[name])).alias(f"__hashes_{name}")],
        lambda name: [_terms(F.col(f"__hashes_{name}")).alias(f"__terms_{name}")],
        lambda name: [F.size(f"__terms_{name}").alias(f"__count_{name}"),
                      _packed_votes(F.col(f"__terms_{name}")).alias(f"__votes_{name}")],
        lambda name: [_signed(F.col(f"__votes_{name}"), F.col(f"__count_{name}")).alias(name)],
    ]
    for step in steps:
        df = df.select(*kept, *[column for name in texts for column in step(name)])
    return df


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints."""
    return 1.0 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def near_fingerprints(queries: DataFrame, all_rows: DataFrame, fingerprint: str = "fingerprint",
                      radius: int = 3, blocks: int = 5) -> DataFrame:
    """All pairs ``(query, near, distance)`` of distinct fingerprints at most
    ``radius`` bits apart, a fingerprint with itself included.

    The bits are cut into ``blocks`` blocks.  At most ``radius`` of them can
    differ, so every near pair agrees on some choice of ``blocks - radius``
    blocks; one permuted table per choice, keyed by those blocks, finds it.
    Equal fingerprints are joined once.  Null fingerprints match nothing.
    """
    width = -(-BITS // blocks)
    masks = []
    for chosen in combinations(range(blocks), blocks - radius):
        mask = sum(((1 << width) - 1) << (width * b) for b in chosen) & ((1 << BITS) - 1)
        masks.append(mask - (1 << BITS) if mask >= 1 << 63 else mask)

    def tables(df: DataFrame, name: str) -> DataFrame:
        keys = F.posexplode(F.array(*[F.col(name).bitwiseAND(F.lit(m).cast("long")) for m in masks]))
        return (df.select(F.col(fingerprint).alias(name)).filter(F.col(name).isNotNull()).distinct()
                .select(name, keys.alias("table", "key")))

    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("near")))
    return (tables(queries, "query").join(tables(all_rows, "near"), ["table", "key"])
            .select("query", "near", distance.cast("int").alias("distance"))
            .filter(F.col("distance") <= radius).distinct())


def with_next(df: DataFrame, key: str, columns: list[str], ranges: int | None = None) -> DataFrame:
    """Add ``next_<column>``: the value in the row after this one, by ascending
    ``key``; after the last row comes the first.

    Rows with equal keys follow each other by content, null keys come last.
    The table is cut at quantiles of the key into ``ranges`` windows, by default
    four for each shuffle partition; the first rows of a window are also given
    to the window before, so no window has to see the whole table.
    """
    spark = df.sparkSession
    ranges = ranges or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = df.agg(F.percentile_approx(key, [i / ranges for i in range(ranges)], 10 * ranges)).first()[0]
    starts = sorted(set(found or []))  # values of the key; the first is the smallest
    last = max(len(starts), 1)
    place = F.lit(last)
    if starts:
        place = F.when(F.col(key).isNull(), last).otherwise(
            F.size(F.filter(F.lit(starts), lambda s: s <= F.col(key))))
    home = F.struct(place.alias("range"), F.lit(False).alias("guest"), F.lit(0).alias("turn"))
    places = F.array(home)
    if starts:
        before = F.struct(
            F.when(place == 1, last).otherwise(place - 1).alias("range"), F.lit(True).alias("guest"),
            F.when(place == 1, 2).otherwise(1).alias("turn"))
        places = F.when(F.col(key).isin(starts), F.array(home, before)).otherwise(places)
    order = [F.col("__at.turn"), F.col(key).asc_nulls_last(),
             *[F.xxhash64(c) for c in columns], *[F.col(c) for c in columns]]
    window = Window.partitionBy("__at.range").orderBy(*order)
    return (df.withColumn("__at", F.explode(places))
            .withColumns({f"next_{c}": F.lead(c).over(window) for c in columns})
            .filter(~F.col("__at.guest")).drop("__at"))

"""Jobs that apply the text operators to whole stored tables.

Every job takes ``(spark, tables_folder)`` and reads ``<table>.parquet`` there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm import (decontaminate, fingerprints, licences, line_rules, mixing, near_duplicates, pages, quality,
                           ranking, secrets, shards)
from barwright.llm.words import small, word_count
from barwright.session import saved


def _documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet").select(*columns)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the spans that
    fixed patterns find, and all spans."""
    found = secrets.find_secrets(_documents(spark, folder, "doc_id", "text"))

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("secrets", lambda s: s["kind"].isin(*secrets.BASE_KINDS))
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(secrets.joined(base), 256).alias("base_sha256"),
        secrets.joined(F.col("secrets")).alias("spans"), count("random").alias("n_random"))


def licence_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements of every document.  ``score`` is the strictness of the
    strictest statement, 0 without one."""
    found = licences.find_licences(_documents(spark, folder, "doc_id", "text"))
    base = F.filter("licences.places", lambda p: p["base"])
    labels = F.concat(F.transform("licences.places", lambda p: p["label"]),
                      F.flatten(F.transform("licences.expressions", lambda e: e["labels"])))
    levels = F.create_map(*[F.lit(x) for pair in licences.STRICTNESS.items() for x in pair])
    strictness = F.concat(
        F.transform("licences.places", lambda p: levels[p["label"]]),
        F.transform("licences.expressions", lambda e: e["strictness"]))

    def listed(column):
        return F.array_join(F.array_sort(F.array_distinct(column)), ",")

    return found.select(
        "doc_id", F.col("licences.n_words").alias("n_words"),
        F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda p: p["word"])).alias("first_word"),
        F.array_max(F.transform(base, lambda p: p["word"])).alias("last_word"),
        listed(F.transform(base, lambda p: p["label"])).alias("base_labels"),
        listed(labels).alias("labels"),
        F.coalesce(F.array_max(strictness), F.lit(0.0)).alias("score"))


def random_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards, uniformly shuffled; the shards' row counts are
    at most one apart."""
    text = F.coalesce("text", F.lit(""))
    rows = _documents(spark, folder, "doc_id", "text").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return shards.shuffle_into_shards(rows, 40, seed=17).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def text_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, whose second half is
    replaced by the start of the next document, with the likeness of both and
    of the next document's fingerprint.  ``n_near`` counts, for every document
    whose id is divisible by 50, the distinct fingerprints at most 3 bits away."""
    docs = _documents(spark, folder, "doc_id", "text").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = fingerprints.with_next(
        fingerprints.add_fingerprints(docs, {"own": "text"}), "doc_id", ["text", "own"])
    size = F.char_length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - half),
                      F.substring("next_text", F.lit(1), half))
    rows = rows.select("doc_id", size.cast("long").alias("n_chars"), "own", "next_own", edited.alias("edited"))
    rows = fingerprints.add_fingerprints(rows, {"other": "edited"})
    done = saved(rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                             "own", "other", "next_own"), "fingerprints")
    near = fingerprints.near_fingerprints(done.filter("doc_id % 50 = 0"), done, "own")
    counts = near.groupBy(F.col("query").alias("own")).agg((F.count("*") - 1).alias("found"))

    def shown(name: str):
        return F.lower(F.lpad(F.hex(name), 16, "0"))

    return done.join(small(counts, 16), "own", "left").select(
        "doc_id", "n_chars", "edited_sha256", shown("own").alias("fingerprint"),
        shown("other").alias("edited_fingerprint"),
        fingerprints.likeness(F.col("own"), F.col("other")).alias("near_edited"),
        fingerprints.likeness(F.col("own"), F.col("next_own")).alias("near_next"),
        F.when(F.col("doc_id") % 50 == 0, F.col("found")).alias("n_near"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes: sources weigh 5, 2, 1 in
    turn, make up 150% of all words together, and are repeated twice at most."""
    docs = _documents(spark, folder, "doc_id", "text", "source")
    sized = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                              mixing.draw(["doc_id", "text"], seed=29).alias("draw")), "mix")
    planned = mixing.targets(sized, (5, 2, 1), share=1.5, max_epochs=2)
    plan = saved(mixing.repetitions(sized, planned), "mix")
    return mixing.with_copies(sized, small(plan, 256)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
        "source", "copies")


def trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Documents labelled as good and not toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return labels.filter("quality = 1 AND toxic = 0").select("doc_id")


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of trusted texts, its language's
    limit, and whether it is kept."""
    docs = _documents(spark, folder, "doc_id", "text", "lang")
    return quality.judge(docs, trusted_ids(spark, folder)).drop("text")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item."""
    return decontaminate.find_passages(_documents(spark, folder, "doc_id", "text"),
                                       spark.read.parquet(f"{folder}/benchmark.parquet"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their 4-word shingles, directly or
    through others; a group's id is its smallest document id."""
    linked = near_duplicates.link_sets(_documents(spark, folder, "doc_id", "text"), words=4, percent=85)
    return near_duplicates.with_component_ids(linked)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every stored web page."""
    stored = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return pages.extract_text(stored).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document, and whether it is kept once the lines
    that its source repeats are removed."""
    judged = line_rules.clean_lines(_documents(spark, folder, "doc_id", "text", "source"))
    return judged.select("doc_id", *[f"rules.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                                            "n_repeat_words")],
                         F.col("rules.failed").alias("base_failed"), "rules.kept", "rules.words_left")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by their words."""
    return ranking.search(_documents(spark, folder, "doc_id", "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))

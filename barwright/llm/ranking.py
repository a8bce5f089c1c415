"""Ranked lexical search with max-sketches as upper bounds.

What a term adds to a document's score is its weight, which is the same for all
documents, times its impact there.  Each document folds the impacts of its terms
into a short sketch: a term's hash names a coordinate, which keeps the largest
impact.  Weighted sums over a query's coordinates are upper bounds of the scores
of all documents at once; documents are then scored exactly by descending bound
until no further bound reaches the worst score that still counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.llm.words import WordHashes
from barwright.session import saved

COORDINATES = 1024  # of a sketch
_SLICE = 1000  # documents whose sketches are held at once
_FIRST = 50  # one of so many documents is scored first
_STEP = 16  # documents scored before the threshold is looked at again

# Every byte that may stand in a term, A-Z as a-z; all others become spaces.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128
                    else 32 for b in range(256))


def terms_of(text: str | None, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct terms of a text, ascending, and how often each occurs."""
    words = (text or "").encode("utf-8", "replace").translate(_TERM_BYTES).split()
    return np.unique(np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)), return_counts=True)


def index_terms(docs: DataFrame) -> DataFrame:
    """``doc_id, terms, counts, n_terms`` for each document with a term."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = [terms_of(t.as_py(), hashes) for t in batch["text"]]
            edges = pa.array(np.cumsum([0] + [len(t) for t, _ in found]), pa.int32())
            terms, counts = (np.concatenate([f[k] for f in found]).astype(np.int64) if found else np.zeros(0, np.int64)
                             for k in (0, 1))
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.ListArray.from_arrays(edges, pa.array(terms)),
                pa.ListArray.from_arrays(edges, pa.array(counts, pa.int32())),
                pa.array([int(c.sum()) for _, c in found], pa.int64())], ["doc_id", "terms", "counts", "n_terms"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        rows, f"doc_id {id_type}, terms array<long>, counts array<int>, n_terms long").filter("n_terms > 0")


class _Queries:
    """A block of queries: their distinct terms, and each query's places there
    with repeats."""

    def __init__(self, rows: list[tuple[int, np.ndarray, np.ndarray]]):
        self.ids = [r[0] for r in rows]
        self.terms = np.unique(np.concatenate([r[1] for r in rows]))
        self.places = [np.searchsorted(self.terms, r[1]) for r in rows]
        self.repeats = [r[2].astype(np.int64) for r in rows]


def _blocks(queries: DataFrame, most_terms: int) -> Iterator[_Queries]:
    """The queries in blocks of ``most_terms`` terms (or one longer query); a
    short query counts as 100 terms, as each has its own bounds."""
    rows, held = [], 0
    for r in queries.select("query", "terms", "counts").toLocalIterator():
        if rows and held + len(r["terms"]) > most_terms:
            yield _Queries(rows)
            rows, held = [], 0
        rows.append((r["query"], np.array(r["terms"], np.int64).view(np.uint64), np.array(r["counts"])))
        held += max(100, len(r["terms"]))
    if rows:
        yield _Queries(rows)


def _document_counts(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """How many documents hold each of ``terms``."""
    sent = index.sparkSession.sparkContext.broadcast(terms)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        total = np.zeros(len(known), np.int64)
        for batch in batches:
            found = batch["terms"].flatten().to_numpy().view(np.uint64)
            place = np.minimum(np.searchsorted(known, found), len(known) - 1)
            total += np.bincount(place[known[place] == found], minlength=len(known))
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"place": place, "n": total[place]})

    counted = index.select("terms").mapInArrow(rows, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    out = np.zeros(len(terms), np.int64)
    for place, n in counted.collect():  # as many rows as the block has terms, at most
        out[place] = n
    return out


def _bound_parts(queries: _Queries, weights: np.ndarray) -> np.ndarray:
    """What each coordinate of a sketch adds to each query's bound."""
    out = np.zeros((COORDINATES, len(queries.ids)))
    for q, (place, repeats) in enumerate(zip(queries.places, queries.repeats)):
        np.add.at(out[:, q], _coordinate(queries.terms[place]), weights[place] * repeats)
    return out


def _coordinate(terms: np.ndarray) -> np.ndarray:
    return (terms % np.uint64(COORDINATES)).astype(np.int64)


def _task(queries: _Queries, weights: np.ndarray, documents: int, all_terms: int, k: int,
          floors: np.ndarray):
    """A function that gives each query's ``k`` best documents of one task, if
    they score as much as the query's floor."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in queries.ids]  # (-score, no id, id), ascending
        parts, id_type = _bound_parts(queries, weights), None
        wanted = [(queries.terms[p], weights[p] * r) for p, r in zip(queries.places, queries.repeats)]
        for whole in batches:
            id_type = whole.schema.field("doc_id").type
            for start in range(0, whole.num_rows, _SLICE):
                batch = whole.slice(start, _SLICE)
                sizes = [25 + 75 * n * documents // all_terms for n in batch["n_terms"].to_pylist()]
                length = pc.list_value_length(batch["terms"]).to_numpy()
                edges = np.concatenate([[0], np.cumsum(length)])
                row = np.repeat(np.arange(batch.num_rows), length)
                terms = batch["terms"].flatten().to_numpy().view(np.uint64)
                counts = batch["counts"].flatten().to_numpy().astype(np.int64)
                impact = 1_000_000_000 * counts // (1000 * counts + 8 * np.array(sizes, np.int64)[row])
                sketches = np.zeros(batch.num_rows * COORDINATES)
                np.maximum.at(sketches, row * COORDINATES + _coordinate(terms), impact)
                bounds = sketches.reshape(-1, COORDINATES) @ parts

                for q, (own, weight) in enumerate(wanted):
                    found = best[q]
                    # Of equal scores a smaller id wins, so equal bounds count.
                    least = max(floors[q], -found[-1][0] if len(found) == k else 1)
                    open_rows = np.flatnonzero(bounds[:, q] >= least)
                    open_rows = open_rows[np.argsort(-bounds[open_rows, q], kind="stable")]
                    for at in range(0, len(open_rows), _STEP):
                        if bounds[open_rows[at], q] < least:
                            break
                        for d in open_rows[at:at + _STEP]:
                            a, b = edges[d], edges[d + 1]
                            place = np.minimum(np.searchsorted(terms[a:b], own), b - a - 1)
                            score = int((weight * impact[a:b][place])[terms[a:b][place] == own].sum())
                            if score >= least:
                                doc = batch["doc_id"][int(d)].as_py()
                                found.append((-score, doc is None, doc))
                        found.sort(key=lambda x: x[:2] if x[1] else x)
                        del found[k:]
                        if len(found) == k:
                            least = max(least, -found[-1][0])
        if id_type is not None:
            out = [(query, doc, -score) for query, found in zip(queries.ids, best) for score, _, doc in found]
            yield pa.RecordBatch.from_pydict({
                "query": pa.array([r[0] for r in out], pa.int64()), "doc_id": pa.array([r[1] for r in out], id_type),
                "score": pa.array([r[2] for r in out], pa.int64())})

    return rows


def search(docs: DataFrame, queries: DataFrame, k: int = 10, most_terms: int = 200_000) -> DataFrame:
    """The ``k`` best of ``docs`` (``doc_id, text``) for each row of ``queries``
    (``item_id, text``): ``item_id, rank, doc_id, score``, rank 1 the highest.

    Terms are runs of letters, digits and characters beyond ASCII, A-Z as a-z.  A
    rare term weighs more, and counts less the longer the document and the more
    often it stands there already.  Scores are whole numbers above 0; equal ones
    are ranked by ``doc_id``, null last.  Repeated rows are documents or queries of
    their own; texts that are null or without terms match nothing.

    Queries are handled in blocks of ``most_terms`` terms; a block's terms go
    through the driver to all executors (8 bytes each).  Every task gives ``k``
    documents for each query of the block, at most.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    index = saved(index_terms(docs), "terms")
    documents, all_terms = index.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    asked = saved(queries.select("item_id", "text").withColumn("query", F.monotonically_increasing_id()), "queries")
    found = docs.sparkSession.createDataFrame([], f"query long, doc_id {id_type}, score long")
    for block in _blocks(index_terms(asked.withColumnRenamed("query", "doc_id")).withColumnRenamed("doc_id", "query"),
                         most_terms):
        held = _document_counts(index, block.terms)
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()])
        columns = f"query long, doc_id {id_type}, score long"
        # The worst score that counts among a part of the documents counts among
        # all, so it spares most of the exact scoring.
        first = index.filter(F.pmod(F.xxhash64("terms"), F.lit(_FIRST)) == 0).mapInArrow(
            _task(block, weights, documents, all_terms, k, np.ones(len(block.ids), np.int64)), columns)
        least = _best(first, k).groupBy("query").agg(F.count("*").alias("n"), F.min("score").alias("least")).filter(F.col("n") == k)
        known = {r["query"]: r["least"] for r in least.collect()}  # a row for each query of the block, at most
        floors = np.array([known.get(q, 1) for q in block.ids], np.int64)
        found = found.union(saved(index.mapInArrow(
            _task(block, weights, documents, all_terms, k, floors), columns), "found"))
    return _best(found, k).join(asked.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

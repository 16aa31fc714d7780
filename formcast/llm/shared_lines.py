"""Removal of lines that many documents share, by a sharded perfect-hash index of lines.

Each document's long lines are normalised and hashed once, to 128 bits. The hashes that several
documents hold are dealt to shards. In a shard, a minimal perfect hash gives each line its place in
compact arrays with its fingerprint, the number of documents and the last of them. The documents'
hashes probe these arrays, so no line is ever joined with a line. A shard that many hashes probe is
copied, however often its lines occur, so every task gets about ``PROBES`` hashes.

Null and empty texts are one empty line. A null id comes before all others. Repeated rows count as
a document each. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from formcast.llm.store import stored
from formcast.llm.text import mix, slices
from formcast.sources.tables import read_table

SHARD_LINES = 1 << 18
PROBES = 1 << 20
NO_ID = np.iinfo(np.int64).min


class PerfectHash:
    """Gives each of ``n`` known keys a place of its own from 0 to n - 1; other keys get any place.

    Keys are hashed into a table of bits, two for each key. A key that is alone in its slot sets
    the bit; the others go on to a smaller table. The place is the number of bits set before it.
    """

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])

    @staticmethod
    def _slots(first: np.ndarray, second: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(first ^ mix(second + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def over(cls, first: np.ndarray, second: np.ndarray) -> "PerfectHash":
        """Build it over distinct keys, given as two 64-bit halves."""
        sizes, tables = [], []
        while len(first):
            size = 64 * -(-2 * len(first) // 64)
            slots = cls._slots(first, second, len(sizes), size)
            alone = np.bincount(slots, minlength=size) == 1
            sizes.append(size)
            tables.append(np.packbits(alone, bitorder="little").view(np.uint64))
            first, second = first[~alone[slots]], second[~alone[slots]]
        return cls(np.array(sizes, np.int64), np.concatenate(tables) if tables else np.zeros(0, np.uint64))

    def places(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        out = np.zeros(len(first), np.int64)
        left, begin = np.arange(len(first)), 0
        for level, size in enumerate(self.sizes):
            slots = self._slots(first[left], second[left], level, size)
            word, bit = begin + slots // 64, (slots % 64).astype(np.uint64)
            here = (self.bits[word] >> bit) & np.uint64(1) > 0
            earlier = self.bits[word] & ((np.uint64(1) << bit) - np.uint64(1))
            out[left[here]] = (self.before[word] + np.bitwise_count(earlier))[here]
            left, begin = left[~here], begin + size // 64
        return out


def line_hashes(text: bytes, least_chars: int) -> list[bytes | None]:
    """A hash for each line of a text; None for lines too short to count.

    Lines are compared without the white space at their ends, and with A-Z as a-z.
    """
    keys = [line.strip().lower() for line in text.split(b"\n")]
    return [blake2b(key, digest_size=16).digest()
            if len(key) >= least_chars and len(key.decode(errors="replace")) >= least_chars else None for key in keys]


def _hashed(docs: DataFrame, least_chars: int) -> DataFrame:
    """``doc_id``, ``text_hash``, and the halves ``first`` and ``second`` of each distinct long line's hash."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            found, row = [], []
            for k, text in enumerate(batch.column("text").cast(pa.large_binary()).to_pylist()):
                lines = set(line_hashes(text or b"", least_chars)) - {None}
                found += lines
                row += [k] * len(lines)
            halves = np.frombuffer(b"".join(found), np.int64).reshape(-1, 2)
            keys = batch.select(["doc_id", "text_hash"]).take(pa.array(row, pa.int64()))
            yield pa.record_batch([*keys.columns, pa.array(halves[:, 0]), pa.array(halves[:, 1])],
                                  ["doc_id", "text_hash", "first", "second"])

    return docs.mapInArrow(each, "doc_id bigint, text_hash bigint, first bigint, second bigint")


def _halves(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return tuple(table.column(c).to_numpy().astype(np.int64).view(np.uint64) for c in ("first", "second"))


def _index(table: pa.Table) -> pa.Table:
    """The arrays of one shard, as one row."""
    places = PerfectHash.over(*_halves(table))
    order = np.argsort(places.places(*_halves(table)))
    arrays = {"sizes": places.sizes, "bits": places.bits, "fingerprints": table.column("second").to_numpy()[order],
              "documents": table.column("documents").to_numpy()[order],
              "last": table.column("last").fill_null(NO_ID).to_numpy()[order]}
    return pa.table({"shard": table.column("shard")[:1],
                     **{name: pa.array([values.tobytes()], pa.binary()) for name, values in arrays.items()}})


def _probe(least_documents: int):
    def each(lines: pa.Table, shard: pa.Table) -> pa.Table:
        kept = lines.select(["doc_id", "text_hash", "first"])
        if not len(lines) or not len(shard):
            return kept.slice(0, 0)
        arrays = {c: np.frombuffer(shard.column(c)[0].as_py(), np.uint64 if c == "bits" else np.int64)
                  for c in ("sizes", "bits", "fingerprints", "documents", "last")}
        at = PerfectHash(arrays["sizes"], arrays["bits"]).places(*_halves(lines))
        shared = ((arrays["fingerprints"][at] == lines.column("second").to_numpy())
                  & (arrays["documents"][at] >= least_documents)
                  & (arrays["last"][at] != lines.column("doc_id").fill_null(NO_ID).to_numpy()))
        return kept.filter(pa.array(shared))

    return each


def _without(least_chars: int):
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            texts, lines, dropped = [], [], []
            for text, shared in zip(batch.column("text").cast(pa.large_binary()).to_pylist(),
                                    batch.column("shared").to_pylist()):
                kept = all_lines = (text or b"").split(b"\n")
                if shared:
                    shared = set(shared)
                    kept = [line for line, key in zip(all_lines, line_hashes(text, least_chars))
                            if key is None or int.from_bytes(key[:8], "little", signed=True) not in shared]
                    text = b"\n".join(kept)
                texts.append(text)
                lines.append(len(all_lines))
                dropped.append(len(all_lines) - len(kept))
            yield pa.record_batch([batch.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()),
                                   pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())],
                                  ["doc_id", "text", "n_lines", "n_dropped"])

    return each


def without_shared_lines(docs: DataFrame, least_chars: int = 40, least_documents: int = 5) -> DataFrame:
    """Drop lines of ``least_chars`` or more that ``least_documents`` or more documents hold.

    The document with the largest id keeps its copies. Returns ``doc_id``, ``text``, ``n_lines``
    (before dropping) and ``n_dropped``.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("text_hash"))
    lines = stored(_hashed(docs, least_chars), "line-hashes")
    repeated = stored(lines.groupBy("first", "second")
                      .agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("last"))
                      .where("documents > 1"), "repeated-lines")
    shards = 1 + repeated.count() // SHARD_LINES
    shard = F.pmod("first", F.lit(shards)).alias("shard")
    index = stored(repeated.select(shard, "*").groupBy("shard").applyInArrow(
        _index, "shard bigint, sizes binary, bits binary, fingerprints binary, documents binary, last binary"), "line-index")
    copies = stored(lines.groupBy(shard).agg(F.ceil(F.count(F.lit(1)) / PROBES).alias("copies")), "shard-copies")
    probes = lines.select(shard, "*").join(F.broadcast(copies), "shard").select(
        *lines.columns, "shard", F.pmod("text_hash", "copies").alias("copy"))
    copied = index.join(F.broadcast(copies), "shard").select(
        *index.columns, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("copies") - 1)).alias("copy"))
    shared = (probes.groupBy("shard", "copy").cogroup(copied.groupBy("shard", "copy"))
              .applyInArrow(_probe(least_documents), "doc_id bigint, text_hash bigint, first bigint")
              .groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
              .agg(F.collect_set("first").alias("shared")))
    found = docs.join(shared, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left")
    return found.select("doc_id", "text", "shared").mapInArrow(
        _without(least_chars), "doc_id bigint, text string, n_lines bigint, n_dropped bigint")


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines found and dropped in every document, and a digest of what is left."""
    kept = without_shared_lines(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))

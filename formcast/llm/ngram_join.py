"""Near-duplicate classes by an exact n-gram Jaccard join with vertical partitioning.

Every n-gram has a place in one global order: rare before frequent, then by hash. Two sets
as similar as asked share several of the leading n-grams of each set, so only these choose
candidates, and only sets that share enough of them with others. The place of an n-gram in a set
bounds the size of the sets with which it can be the first one shared: where many texts hold the
same passage, those with too much text of their own are left out before any pairs are made. The
order is then cut into fragments. Each fragment of two candidate sets is intersected on its own,
in another task, and the partial overlaps are summed per pair.

Groups are never expanded into all pairs. Equal sets are one class from the start. Sets that
share an n-gram are first compared with the most central of them and joined where similar. Only
sets whose classes are still apart after that, and whose parities allow a link, are compared one
by one, so no link is lost.

Rows: a null or wordless text has an empty set and is linked with nothing; a text of fewer
than ``n`` words has one n-gram, the whole text. Repeated rows and repeated or null ids stay
as rows of their own. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from formcast.llm.components import components
from formcast.llm.counters import summed_tables
from formcast.llm.store import remove, shuffles_removed, small_or_shuffled, stored
from formcast.llm.text import Words, lists, mix, slices, window_hashes
from formcast.session import materialize
from formcast.sources.tables import read_table

COUNTER_BITS = 20
FRAGMENT_BITS = 3
PARITY_WORDS = 16
# Similar sets share this many of their leading n-grams, unless they are small.
LEAD_SHARED = 4
# Sets that one hub is compared with for an n-gram, about.
HUB_MEMBERS = 1000


def _ngrams(batch: pa.RecordBatch, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every n-gram of the batch's texts, with repeats."""
    words = Words(batch.column("text"))
    hashes = words.hashes(fold_case=True)
    grams = window_hashes(hashes, n)
    whole = words.row[n - 1:] == words.row[:len(grams)]
    short = np.flatnonzero((words.count > 0) & (words.count < n))
    rest = np.zeros(len(short), np.uint64)
    for k in range(n - 1):
        there = words.count[short] > k
        rest[there] = mix(rest[there] * np.uint64(31)
                          + hashes[words.word_at[short[there]] + k] + np.uint64(k))
    return np.concatenate([words.row[:len(grams)][whole], short]), np.concatenate([grams[whole], rest])


def _frequency_levels(docs: DataFrame, n: int) -> np.ndarray:
    """The log2 of how often n-grams occur, by the leading bits of their hash.

    The table has a fixed size at any corpus size. It only arranges the global order: any
    order gives the right result, this one keeps frequent n-grams from choosing candidates.
    """
    def count(batches):
        seen = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for part in slices(batch):
                _, grams = _ngrams(part, n)
                seen += np.bincount((grams >> np.uint64(64 - COUNTER_BITS)).astype(np.int64),
                                    minlength=len(seen))
        return {"ngrams": seen}

    seen = summed_tables(docs.select("text"), count).get("ngrams", np.zeros(1 << COUNTER_BITS))
    return np.log2(seen + 1).astype(np.uint8)


def _ordered_sets(part: pa.RecordBatch, n: int, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each row in the global order, and their number per row."""
    row, grams = _ngrams(part, n)
    level = levels[(grams >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]
    by = np.lexsort((grams, level, row))
    row, grams = row[by], grams[by]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (grams[1:] != grams[:-1])
    return grams[new], np.bincount(row[new], minlength=part.num_rows)


def _node(grams: np.ndarray, start: np.ndarray) -> np.ndarray:
    """A fingerprint of each set, whatever the order of its n-grams."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams), dtype=np.uint64)])
    return mix(total[start[1:]] - total[start[:-1]] + np.diff(start).astype(np.uint64)).view(np.int64)


def _parities(grams: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Per set, 1024 bits: whether an odd number of its n-grams has that number in the last 10 bits.

    Two sets differ in as many n-grams as bits, or more.
    """
    bit = np.uint64(1) << (grams & np.uint64(63))
    word = (grams >> np.uint64(6)) & np.uint64(PARITY_WORDS - 1)
    filled = np.diff(start) > 0
    out = np.zeros((len(filled), PARITY_WORDS), np.uint64)
    for k in range(PARITY_WORDS):
        if filled.any():
            out[filled, k] = np.bitwise_xor.reduceat(np.where(word == k, bit, np.uint64(0)), start[:-1][filled])
    return out.view(np.int64)


def _signatures(docs: DataFrame, n: int, percent: int, levels: np.ndarray) -> DataFrame:
    """Per row: size, fingerprint and parities of its n-gram set, and the n-grams that choose candidates."""
    def sign(batches):
        for batch in batches:
            for part in slices(batch):
                grams, size = _ordered_sets(part, n, levels)
                start = np.concatenate([[0], np.cumsum(size)])
                alike = (size * percent + 99) // 100
                lead = size - alike + np.minimum(alike, LEAD_SHARED)
                rank = np.arange(len(grams)) - np.repeat(start[:-1], size)
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "n_shingles": pa.array(size.astype(np.int64)),
                    "node": pa.array(_node(grams, start)),
                    "bits": lists(_parities(grams, start).ravel(), np.full(part.num_rows, PARITY_WORDS)),
                    "lead": lists(grams[rank < np.repeat(lead, size)].view(np.int64), lead)})

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id bigint, n_shingles bigint, node bigint, bits array<bigint>, lead array<bigint>")


def _fragments(docs: DataFrame, n: int) -> DataFrame:
    """Each document's n-gram set cut by the leading bits of the hashes, empty pieces too.

    A piece holds the next 32 bits of each n-gram's hash. It stays where its node and number put
    it, so comparing pairs moves only the pairs' own sets.
    """
    pieces = 1 << FRAGMENT_BITS
    flat = np.zeros(1 << COUNTER_BITS, np.uint8)

    def cut(batches):
        for batch in batches:
            for part in slices(batch):
                grams, size = _ordered_sets(part, n, flat)
                place = (np.repeat(np.arange(part.num_rows), size) * pieces
                         + (grams >> np.uint64(64 - FRAGMENT_BITS)).astype(np.int64))
                yield pa.record_batch({
                    "node": pa.array(np.repeat(_node(grams, np.concatenate([[0], np.cumsum(size)])), pieces)),
                    "size": pa.array(np.repeat(size, pieces).astype(np.int64)),
                    "fragment": pa.array(np.tile(np.arange(pieces, dtype=np.int32), part.num_rows)),
                    "grams": lists((grams >> np.uint64(32 - FRAGMENT_BITS)).astype(np.uint32).view(np.int32),
                                   np.bincount(place, minlength=part.num_rows * pieces))})

    return docs.select("text").mapInArrow(
        cut, "node bigint, size bigint, fragment int, grams array<int>")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets are similar enough, from the summed partial overlaps."""
    left, right = (sets.select(F.col("node").alias(x), F.col("size").alias(f"size_{x}"), "fragment",
                               F.col("grams").alias(f"grams_{x}")) for x in "ab")
    pieces = F.explode(F.sequence(F.lit(0), F.lit((1 << FRAGMENT_BITS) - 1))).alias("fragment")
    return (pairs.select("a", "b", pieces).join(left, ["a", "fragment"]).join(right, ["b", "fragment"])
            .withColumn("shared", F.size(F.array_intersect("grams_a", "grams_b")))
            .groupBy("a", "b", "size_a", "size_b").agg(F.sum("shared").alias("shared"))
            .where(f"100 * shared >= {percent} * (size_a + size_b - shared)").select("a", "b"))


def _largest_partner(size: Column, place: Column, percent: int) -> Column:
    """The size up to which a similar set can have the n-gram at ``place`` as the first one shared."""
    return F.floor((size - place) * (100 + percent) / percent - size + 1e-6).cast("bigint")


def _within_reach(near: DataFrame) -> DataFrame:
    """Leave out n-grams of sets for which every set with the same n-gram is too large."""
    least = near.groupBy("gram").agg(F.min("size").alias("least"), F.count(F.lit(1)).alias("members"))
    return near.drop("members").join(least.where("members > 1"), "gram").where("reach >= least").drop("least")


def _candidates(sets: DataFrame, percent: int) -> DataFrame:
    """The leading n-grams that different sets share, for the sets that share enough of theirs.

    ``sets`` has each set once, so an n-gram found twice belongs to two sets. ``own`` is about how
    many n-grams a set has for itself, ``members`` how many sets an n-gram has.
    """
    leads = (sets.select("node", F.col("n_shingles").alias("size"), F.posexplode("lead").alias("place", "gram"))
             .withColumn("reach", _largest_partner(F.col("size"), F.col("place"), percent)).drop("place"))
    # Most n-grams occur once. One shuffle both finds the others and keeps their sets.
    near = stored(leads.withColumn("times", F.count(F.lit(1)).over(Window.partitionBy("gram")))
                  .where("times > 1").drop("times"), "ngram-shared")
    enough = (near.groupBy("node", "size").count()
              .where(f"count >= {LEAD_SHARED} or size < {2 * LEAD_SHARED}")
              .select("node", (F.col("size") * (100 - percent) / 100 - F.col("count")).cast("int").alias("own")))
    found = stored(_within_reach(_within_reach(near.join(enough, "node"))), "ngram-candidates")
    remove(near)
    return found


def _hub_pairs(near: DataFrame) -> DataFrame:
    """Pair each set with the most central of the sets that share an n-gram with it.

    Near copies of one text are closer to that text than to each other, and it has the fewest
    n-grams for itself. Large groups are dealt to several hubs, which meet the first of them.
    """
    dealt = near.withColumn("deal", F.pmod(F.xxhash64("node"), F.floor(F.col("members") / HUB_MEMBERS) + 1))
    hubs = dealt.groupBy("gram", "deal").agg(
        F.min(F.struct("own", F.xxhash64("node").alias("tie"), "node", "size", "reach")).alias("hub"))
    hubs = hubs.join(hubs.groupBy("gram").agg(F.min("hub").alias("first")), "gram")
    met = (dealt.join(hubs, ["gram", "deal"])
           .withColumn("hub", F.when(F.col("node") == F.col("hub.node"), F.col("first")).otherwise(F.col("hub"))))
    return (met.where("node != hub.node and size <= hub.reach and hub.size <= reach")
            .select(F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b")).distinct())


def _pairs_apart(near: DataFrame, classes: DataFrame, bits: DataFrame, percent: int) -> DataFrame:
    """The pairs that share an n-gram, are in different classes and may be similar by their parities."""
    near = near.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = (near.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("gram"))
    apart = near.join(split, "gram").join(bits, "node").select("gram", "node", "component", "size", "reach", "bits")
    others = apart.select("gram", *(F.col(c).alias(f"other_{c}") for c in apart.columns[1:]))
    differ = sum(F.bit_count(F.col("bits")[k].bitwiseXOR(F.col("other_bits")[k])) for k in range(PARITY_WORDS))
    return (apart.join(others, "gram").where(
        (F.col("component") < F.col("other_component")) & (F.col("size") <= F.col("other_reach"))
        & (F.col("other_size") <= F.col("reach"))
        & (differ * (100 + percent) <= (F.col("size") + F.col("other_size")) * (100 - percent)))
        .select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b")).distinct())


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Classes of documents tied by links between sets of word ``n``-grams.

    Two documents are linked when their sets' Jaccard similarity is ``percent`` or more.
    ``docs`` needs ``doc_id`` and ``text``. Returns ``doc_id``, ``n_shingles`` (set size),
    ``component_id`` (the least doc_id that links reach) and ``node`` (equal for equal sets).
    """
    docs = docs.select("doc_id", "text")
    signed = stored(_signatures(docs, n, percent, _frequency_levels(docs, n)), "ngram-signatures")
    distinct = stored(signed.drop("doc_id").dropDuplicates(["node"]), "ngram-sets")
    rows = stored(signed.select("doc_id", "n_shingles", "node"), "ngram-sizes")
    remove(signed)
    near = _candidates(distinct, percent)
    # From here on only the parities of candidates are needed.
    bits = stored(distinct.select("node", "bits").join(near.select("node").distinct(), "node", "left_semi"), "ngram-parities")
    remove(distinct)

    # One row of each set is enough; ids can be null.
    wanted = stored(rows.join(near.select("node").distinct(), "node", "left_semi")
                    .groupBy("node").agg(F.min("doc_id").alias("wanted")).select("wanted").distinct(), "ngram-wanted")
    sets = _fragments(docs.join(small_or_shuffled(wanted), F.col("doc_id").eqNullSafe(F.col("wanted"))), n)
    with shuffles_removed(docs.sparkSession):
        sets = materialize(sets.repartition("node", "fragment").dropDuplicates(["node", "fragment"]))

    pairs = stored(_hub_pairs(near), "ngram-pairs")
    links = stored(_similar(pairs, sets, percent), "ngram-links")
    classes = components(links)
    more_pairs = stored(_pairs_apart(near, classes, bits, percent), "ngram-pairs")
    more_links = stored(_similar(more_pairs, sets, percent), "ngram-links")
    classes = components(classes.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more_links))

    tied = rows.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = tied.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("least"))
    found = stored(tied.join(least, "component", "left")
                   .select("doc_id", "n_shingles",
                           F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"),
                           "node"), "ngram-classes")
    remove(rows, near, bits, wanted, pairs, links, more_pairs, more_links)
    return found


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document: five-word n-grams, similarity 0.8 or more."""
    return near_duplicates(read_table(spark, data_dir, "documents"))

"""Document quality rules with a cross-document line filter.

A document first has to pass rules on its own text: enough words, and not mostly repeated ones.
Then lines that many documents of one host share are taken for boilerplate: lines are normalised
and hashed, the distinct documents with each line are counted per host, lines that reach the limit
are removed, and a document with too few words left is rejected. Copies of one text count as
one document, so a text is not boilerplate because it was copied. The limit is a number of
documents, the same for every host, so boilerplate of a large host is found as well.

Null texts have no words and fail. A null host is a host of its own. Repeated rows are judged
each. An empty table gives an empty result. Positions of words are exact up to 16 million
words a text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from formcast.llm.store import stored
from formcast.sources.tables import read_table

GAPS = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
PLACE_BITS = 24
FIGURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: Column) -> Column:
    inner = F.btrim(text, F.lit(GAPS))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, r"[\x09-\x0D\x20]+"))


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of three that occurs twice or more in the same text."""
    def windows(w: Column) -> Column:
        grams = F.transform(w, lambda a, k: F.xxhash64(a, F.get(w, k + 1), F.get(w, k + 2)))
        return F.slice(grams, 1, F.greatest(F.size(w) - 2, F.lit(0)))

    def covered(grams: Column) -> Column:
        low = F.lit((1 << PLACE_BITS) - 1).cast("bigint")
        tagged = F.transform(grams, lambda g, k: g.bitwiseAND(F.bitwise_not(low)).bitwiseOR(k.cast("bigint")))

        def starts(s: Column) -> Column:
            def pair(a: Column, b: Column) -> Column:
                i, j = (x.bitwiseAND(low).cast("int") for x in (a, b))
                same = F.get(grams, i) == F.get(grams, j)
                return F.when(same, F.array(i, i + 1, i + 2, j, j + 1, j + 2)).otherwise(F.array().cast("array<int>"))

            n = F.greatest(F.size(s) - 1, F.lit(0))
            return F.flatten(F.zip_with(F.slice(s, 1, n), F.slice(s, 2, n), pair))

        places = _with(F.sort_array(tagged), starts)
        # Most texts repeat no window; they need no sort.
        return F.when(F.size(F.array_distinct(grams)) == F.size(grams), 0).otherwise(F.size(F.array_distinct(places)))

    return _with(windows(words), covered)


def text_lines(text: Column) -> Column:
    """Place, hash and words of each line with a word, from its normalised form."""
    lines = F.transform(F.split(text, "\n"), lambda x, at: _with(words_of(x), lambda w: F.struct(
        at.alias("at"), F.xxhash64(F.lower(F.array_join(w, " "))).alias("line"), F.size(w).alias("words"))))
    return F.filter(lines, lambda x: x["words"] > 0)


def text_figures(docs: DataFrame) -> DataFrame:
    """Add the figures that the rules on single texts need."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x09-\x0D\x20]"))
    measured = docs.select(
        *docs.columns,
        _with(words_of(text), lambda w: F.struct(
            F.size(w).cast("bigint").alias("n_words"), F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
            repeated_words(w).cast("bigint").alias("n_repeat_words"))).alias("of_words"),
        (F.size(F.split(text, SYMBOLS)) - 1).cast("bigint").alias("n_symbols"),
        _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"))
    return measured.select("*", "of_words.*").drop("of_words")


def without_lines(text: Column, places: Column) -> Column:
    """``text`` without the lines at ``places``, which are in order and count from 0."""
    def rest(lines: Column) -> Column:
        begin = F.concat(F.array(F.lit(0)), F.transform(places, lambda at: at + 1))
        end = F.concat(places, F.array(F.size(lines)))
        return F.flatten(F.zip_with(begin, end, lambda a, b: F.slice(lines, a + 1, b - a)))

    return F.array_join(_with(F.split(text, "\n"), rest), "\n")


def shared_lines(lines: DataFrame, least_documents: int) -> DataFrame:
    """``host`` and ``line`` of lines in ``least_documents`` or more distinct documents of a host."""
    distinct = lines.select("host", "line", "text_hash").distinct()
    counts = distinct.groupBy("host", "line").agg(F.count(F.lit(1)).alias("documents"))
    return counts.where(F.col("documents") >= least_documents).select("host", "line")


def judge_documents(docs: DataFrame, host: str = "source", least_words: int = 50, repeat_percent: int = 50,
                    least_documents: int = 10, least_left: float = 0.3) -> DataFrame:
    """Remove shared lines from every text and judge it; ``kept`` says whether a document passes.

    ``text`` comes back without the lines that ``least_documents`` or more of the host's distinct
    documents share, and ``n_removed`` counts the words in them.

    It fails with fewer than ``least_words`` words, with more than ``repeat_percent`` of them in
    repeated windows, or when less than ``least_left`` of the words are left.
    """
    docs = docs.select("doc_id", "text", F.coalesce(F.col(host), F.lit("")).alias("host"),
                       F.xxhash64("text").alias("text_hash"))
    lines = stored(docs.select("host", "text_hash", text_lines(F.coalesce("text", F.lit(""))).alias("lines")), "text-lines")
    lines = lines.select("host", "text_hash", F.inline("lines"))
    # What is removed depends on host and text only, so copies share one row and no text is stored.
    removed = (lines.join(shared_lines(lines, least_documents), ["host", "line"])
               .select("host", "text_hash", "at", "words").distinct().groupBy("host", "text_hash")
               .agg(F.sum("words").alias("n_removed"), F.sort_array(F.collect_list("at")).alias("places")))
    failed = ((F.col("n_words") < least_words)
              | (100 * F.col("n_repeat_words") > repeat_percent * F.col("n_words")))
    left = F.col("n_words") - F.col("n_removed")
    cleaned = F.when(F.col("places").isNull(), F.col("text")).otherwise(without_lines(F.col("text"), F.col("places")))
    return (text_figures(docs).join(removed, ["host", "text_hash"], "left").withColumn("base_failed", failed)
            .withColumn("n_removed", F.coalesce("n_removed", F.lit(0)))
            .withColumn("kept", ~F.col("base_failed") & (left >= least_left * F.col("n_words")))
            .select("doc_id", cleaned.alias("text"), *FIGURES, "n_removed", "base_failed", "kept"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures and verdict of every document, with hosts taken from its source."""
    judged = judge_documents(read_table(spark, data_dir, "documents"))
    return judged.select("doc_id", *FIGURES, "base_failed", "kept")

"""The corpus pipeline: from raw documents to a deduplicated, decontaminated, mixed corpus.

``STAGES`` are functions of (spark, docs, data_dir). Each works on all that the stage before it
kept and is written out before the next one reads it. All but the last return the columns of
the documents table.

Documents are judged by their text. Rows with a null id, or with an id that other texts have too,
are kept or dropped like all others. Of rows that are equal in every way one stays. A null or empty text has no
language and goes in the first stage. An empty table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from formcast.llm import decontaminate, language, mixing, ngram_join, substring_dedup
from formcast.llm.store import stored
from formcast.sources.tables import read_table

LEAST_ITEM_WORDS = 5
# A character of a script written without spaces, or a run of letters and digits.
WORD = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u9FFF]|[\p{L}\p{N}]+"


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters or without a main language; fill in missing languages."""
    labelled = language.with_language(docs, language.fit_languages(docs)).where(language.in_one_language())
    return labelled.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def join_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the least id.

    Rows without an id come after all others. Texts decide ties, so the choice is always the same.
    """
    # Ids can repeat, so the join gets a key for each different row in their place.
    text_key = F.xxhash64("text")
    rows = docs.withColumn("row", F.xxhash64("doc_id", text_key))
    classes = ngram_join.near_duplicates(rows.select(F.col("row").alias("doc_id"), "text"))
    classes = classes.groupBy(F.col("doc_id").alias("row")).agg(F.min("component_id").alias("class"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key", "row")
    keys = rows.select("row", "doc_id", text_key.alias("text_key"))
    first = keys.join(classes, "row").groupBy("class").agg(F.min_by("row", order).alias("row"))
    return rows.join(first, "row", "left_semi").dropDuplicates(["row"]).select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that occur again out of the texts, and drop texts of which nothing is left.

    Texts without a repeated passage keep their line breaks and spaces.
    """
    kept = substring_dedup.without_repeats(docs).where("n_removed < n_words")
    changed = F.col("n_removed") > 0
    return (kept.withColumn("text", F.when(changed, F.col("kept_text")).otherwise(F.col("text")))
            .withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast("bigint"))
            .select(docs.columns))


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark.

    Items of fewer than ``LEAST_ITEM_WORDS`` words, such as a lone "Yes", occur in harmless texts and drop nothing.
    """
    items = read_table(spark, data_dir, "benchmark")
    items = items.where(F.size(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))) >= LEAST_ITEM_WORDS)
    keyed = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    found = decontaminate.contaminated(keyed.select(F.col("row").alias("doc_id"), "text"), items)
    return keyed.join(found.select(F.col("doc_id").alias("row")).distinct(), "row", "left_anti").select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add how often the target mix uses each document: its ``rate``, and ``copies`` in whole numbers.

    Only documents with a rate of 0 are dropped. The rate is the document's weight; readers that
    need whole documents take ``copies`` of it, which can be 0.
    """
    keyed = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    labels = read_table(spark, data_dir, "labels")
    known = keyed.select("row", "doc_id").join(labels, "doc_id").drop("doc_id").withColumnRenamed("row", "doc_id")
    rates = mixing.mixed(keyed.select(F.col("row").alias("doc_id"), "text"), known)
    rates = rates.where("rate > 0").select(F.col("doc_id").alias("row"), "rate", "copies").dropDuplicates(["row"])
    return keyed.join(rates, "row").drop("row")


STAGES = [
    ("language", identify_language),
    ("near_duplicates", join_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("benchmark_items", remove_benchmark_items),
    ("mix", mix_to_targets),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs

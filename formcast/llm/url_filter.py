"""URL filter: rules first, else naive Bayes over the words that host names run together.

Host labels and path parts are split into words by the most probable segmentation under a
unigram model (Viterbi), so ``bestcasinowin`` is read as three words. The unigram counts come
from all URLs. Multinomial naive Bayes then compares how often the words occur in hosts with a
known unwanted word and in the rest.

A URL without ``://`` or a null one has an empty host and path; it matches no rule and, without
words, is allowed. Repeated rows are judged alike. An empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from formcast.sources.tables import read_table

# Words that mark a host as unwanted.
UNWANTED = ("adult", "bets", "betting", "casino", "escort", "gambling", "malware", "phishing", "pills", "poker", "porn",
            "sex", "slots", "spam", "viagra", "warez", "xxx")
# Longest match wins; a rule covers its host and subdomains where the path begins alike.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
VOCABULARY = 50_000
LONGEST_WORD = 24
_LETTERS = re.compile("[a-z]+")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, else null."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        at, _, begin = rule.partition("/")
        fits = (host == at) | host.endswith(f".{at}")
        out = F.when(fits & path.startswith(f"/{begin}"), F.lit(rule)).otherwise(out)
    return out


@dataclass
class WordSplitter:
    """Splits run-together letters by a unigram model."""

    counts: dict[str, int]

    def __post_init__(self):
        self.total = sum(self.counts.values()) + 1
        self.split = lru_cache(maxsize=100_000)(self._split)

    def __reduce__(self):
        return WordSplitter, (self.counts,)

    def _cost(self, word: str) -> float:
        """Negative log probability; an unknown word costs more with each letter."""
        seen = self.counts.get(word)
        return math.log(self.total / seen) if seen else math.log(self.total) + 2.5 * len(word)

    def _split(self, letters: str) -> tuple[str, ...]:
        best: list[tuple[float, int]] = [(0.0, 0)]
        for end in range(1, len(letters) + 1):
            best.append(min((best[k][0] + self._cost(letters[k:end]), k)
                            for k in range(max(0, end - LONGEST_WORD), end)))
        words, end = [], len(letters)
        while end:
            words.append(letters[best[end][1]:end])
            end = best[end][1]
        return tuple(reversed(words))

    def words(self, host: str, path: str) -> list[str]:
        """Words of the host, and of the path behind a slash so that the two are counted apart."""
        out = [w for part in _LETTERS.findall(host) for w in self.split(part)]
        return out + [f"/{w}" for part in _LETTERS.findall(path.lower()) for w in self.split(part)]


def _is_joined(run: str, count: int, words: dict[str, int]) -> bool:
    """Whether ``run`` is two or more of ``words`` in a row, each of three letters and ``count`` or more."""
    reached = {0}
    for end in range(3, len(run) + 1):
        if any(at in reached and words.get(run[at:end], 0) >= count for at in range(end - 2)):
            reached.add(end)
    return len(run) in reached


def fit_splitter(urls: DataFrame) -> WordSplitter:
    """Count the letter runs of all hosts and paths; the model keeps the commonest ``VOCABULARY``.

    A run that splits into words of three letters or more, each at least as common, is a
    concatenated name and no word.
    """
    runs = F.regexp_extract_all(F.concat_ws("/", "host", F.lower("path")), F.lit("([a-z]+)"))
    counts = (urls.select(F.explode(runs).alias("word")).where(F.length("word").between(2, LONGEST_WORD))
              .groupBy("word").count().orderBy(F.desc("count"), "word").limit(VOCABULARY).collect())
    known = {r.word: r["count"] for r in counts}
    floor = max(known.values(), default=1) // 100 + 1
    known |= {w: max(floor, known.get(w, 0)) for w in UNWANTED}
    words: dict[str, int] = {}
    for run in sorted(known, key=lambda w: (len(w), w)):
        if not _is_joined(run, known[run], words):
            words[run] = known[run]
    return WordSplitter(words)


@dataclass
class NaiveBayes:
    """Log odds of each known word to come from an unwanted URL."""

    odds: dict[str, float]
    prior: float

    def unwanted(self, words: Iterable[str]) -> float:
        return self.prior + sum(self.odds.get(w, 0.0) for w in words)


def fit_bayes(urls: DataFrame, splitter: WordSplitter) -> NaiveBayes:
    """Word counts of all URLs, unwanted ones apart from the rest."""
    def count(batches):
        seen: Counter = Counter()
        for batch in batches:
            for host, path in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist()):
                words = splitter.words(host, path)
                bad = not set(UNWANTED).isdisjoint(words)
                seen.update((w, bad) for w in words if w.lstrip("/") in splitter.counts)
                seen["", bad] += 1
        if seen:
            yield pa.record_batch({"word": pa.array([w for w, _ in seen]), "bad": pa.array([b for _, b in seen]),
                                   "n": pa.array(list(seen.values()), pa.int64())})

    rows = (urls.select("host", "path").mapInArrow(count, "word string, bad boolean, n bigint")
            .groupBy("word").agg(F.sum(F.when(F.col("bad"), F.col("n")).otherwise(0)).alias("bad"),
                                 F.sum(F.when(F.col("bad"), 0).otherwise(F.col("n"))).alias("good")).collect())
    urls_seen = next(((r.bad, r.good) for r in rows if not r.word), (0, 0))
    counts = {r.word: (r.bad, r.good) for r in rows if r.word}
    for word in UNWANTED:
        bad, good = counts.get(word, (0, 0))
        counts[word] = (bad + 1, good)
    bad, good = (sum(x[k] for x in counts.values()) + 0.1 * len(counts) for k in (0, 1))
    return NaiveBayes({w: math.log((b + 0.1) / bad) - math.log((g + 0.1) / good) for w, (b, g) in counts.items()},
                      math.log(urls_seen[0] + 1) - math.log(urls_seen[1] + 1))


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Judge each row's ``url``: adds ``host``, ``path``, ``rule``, ``unwanted`` (log odds), ``verdict``."""
    pages = pages.drop("host", "path", "rule", "unwanted", "verdict")
    urls = (pages.withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url"))))
    splitter = fit_splitter(urls)
    model = fit_bayes(urls, splitter)

    def score(batches):
        for batch in batches:
            odds = [model.unwanted(splitter.words(host, path)) if host else -1.0
                    for host, path in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(odds, pa.float64())],
                                             names=[*batch.schema.names, "unwanted"])

    scored = urls.mapInArrow(score, urls.limit(0).withColumn("unwanted", F.lit(0.0)).schema)
    scored = scored.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    verdict = F.when(F.col("unwanted") > 0, "block").otherwise("allow")
    for rule, said in rules.items():
        verdict = F.when(F.col("rule") == rule, F.lit(said)).otherwise(verdict)
    return scored.withColumn("verdict", verdict)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the URL of every page is allowed or blocked, and by which rule."""
    return (judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"))
            .select("page_id", "host", "path", "rule", "verdict", "unwanted"))

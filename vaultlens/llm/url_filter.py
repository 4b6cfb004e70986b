"""URL verdicts: host rules first, then naive Bayes over segmented names.

Names in hosts are often words run together. A unigram model of the pages'
own words splits each into its likeliest words (Viterbi), and multinomial
naive Bayes weighs host and path words. It learns what else is found in URLs
whose host holds one of a few words that mark unwanted sites, and so also
blocks hosts that hold none of these but only words that go with them.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultlens.session import materialize

#: (verdict, host, path): a rule holds for its host and all subdomains.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
#: Words that mark unwanted hosts.
UNWANTED = ("ads", "adult", "bet", "casino", "farm", "spam", "track", "xxx")
#: Share of all words that each of these has at least when names are split.
LEAST_SHARE = 1e-5
#: A part of a host between dots is never longer, so no longer word can be in one.
LONGEST_WORD = 63
#: The public end of a host, with any port: its last label, or two as in `co.uk`.
SUFFIX = r"\.(?:(?:ac|co|com|edu|go|gob|gov|gv|ltd|me|mil|ne|net|nom|or|org|plc|sch)\.[a-z]{2}|[^.:]++)\.?(?::[0-9]*+)?\z"


def host_of(url: Column) -> Column:
    """After the first `://` up to `/`, `?`, `#` or the end, A-Z lower-cased; else empty."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(_after_scheme(url), r"\A[^/?#]*+", 0), upper, upper.lower())


def path_of(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; else empty."""
    return F.regexp_extract(_after_scheme(url), r"\A[^/?#]*+([^?#]*+)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def rule_for(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct of `rule` and `verdict`; null if none does."""
    chosen = F.lit(None)
    for verdict, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        chosen = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def word_counts(pages: DataFrame, text: str = "html") -> DataFrame:
    """`word` and `count` of every word outside tags, over all pages."""
    words = F.explode(F.regexp_extract_all(F.lower(F.regexp_replace(F.col(text), "<[^>]*+>", " ")), F.lit(rf"\b[a-z]{{1,{LONGEST_WORD}}}\b"), F.lit(0)))
    return pages.select(words.alias("word")).groupBy("word").count()


def segment(name: str, counts: dict[str, float], total: int) -> list[str]:
    """The likeliest split of a name; an unknown word costs more with each letter."""
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - LONGEST_WORD), end):
            count = counts.get(name[start:end])
            score = math.log(count / total) if count else -math.log(total) - 3.0 * (end - start)
            options.append((best[start][0] + score, start))
        best.append(max(options))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def host_words(hosts: DataFrame, counts: DataFrame) -> DataFrame:
    """`host` and `named`, the words of its own names (all but its `SUFFIX`), for distinct hosts.

    Each host meets the counts of just those words that its names hold, so no
    task needs the whole vocabulary. Words of `UNWANTED` count as at least
    `LEAST_SHARE` of all words.
    """
    total = counts.agg(F.sum("count")).first()[0] or 1
    least = max(1.0, total * LEAST_SHARE)

    @F.arrow_udf("array<string>")
    def split_names(names: pa.Array, words: pa.Array, numbers: pa.Array) -> pa.Array:
        rows = []
        for own, *known in zip(names.to_pylist(), words.to_pylist(), numbers.to_pylist(), strict=True):
            held = dict(zip(*known, strict=True))
            held |= {w: max(held.get(w, 0), least) for w in UNWANTED}
            rows.append([w for name in own for w in segment(name, held, total)])
        return pa.array(rows, pa.list_(pa.string()))

    own = F.regexp_replace("host", SUFFIX, "")
    # Hosts whose hashes are equal share their counts, which changes neither's words.
    place = F.xxhash64("host").alias("place")
    runs = hosts.select(place, F.explode(F.regexp_extract_all(own, F.lit(f"(?=([a-z]{{1,{LONGEST_WORD}}}))"), F.lit(1))).alias("run"))
    parts = runs.select("place", F.explode(F.transform(F.sequence(F.lit(1), F.length("run")), lambda n: F.left("run", n))).alias("word"))
    known = parts.join(counts, "word").groupBy("place").agg(F.collect_set(F.struct("word", "count")).alias("known"))
    none = F.array().cast("array<struct<word: string, count: bigint>>")
    return hosts.select("host", place, F.regexp_extract_all(own, F.lit("[a-z]+"), F.lit(0)).alias("names")).join(known, "place", "left") \
        .withColumn("known", F.coalesce("known", none)).select("host", split_names("names", "known.word", "known.count").alias("named"))


def path_words(path: Column) -> Column:
    """Words of the path, each after a slash."""
    return F.transform(F.regexp_extract_all(F.lower(path), F.lit("[a-z]+"), F.lit(0)), lambda w: F.concat(F.lit("/"), w))


def word_weights(urls: DataFrame) -> tuple[DataFrame, float]:
    """Each word's log odds of unwanted against other URLs, and those of a URL without words.

    `urls` has `words` and `unwanted`. Each class counts one more of every
    word, so words of one class keep finite odds.
    """
    counts = materialize(urls.select(F.explode("words").alias("word"), "unwanted").groupBy("word")
                         .agg(F.count_if("unwanted").alias("bad"), F.count_if(~F.col("unwanted")).alias("good")))
    sums = counts.agg(F.coalesce(F.sum("bad"), F.lit(0)), F.coalesce(F.sum("good"), F.lit(0)), F.count("*")).first()
    size = urls.agg(F.count_if("unwanted"), F.count_if(~F.col("unwanted"))).first()
    odds = F.log((F.col("bad") + 1) / (sums[0] + sums[2])) - F.log((F.col("good") + 1) / (sums[1] + sums[2]))
    return counts.select("word", odds.alias("odds")), math.log((size[0] + 1) / (size[1] + 1))


def judge_urls(pages: DataFrame, key: str = "page_id", url: str = "url", text: str = "html", rules=RULES) -> DataFrame:
    """`host`, `path`, `rule`, `verdict` and `score` of every URL, beside its key.

    `score` is the log odds for blocking; it decides where no rule fits. A
    missing URL has an empty host and path and no words. Every row is judged by
    its own URL, also where rows repeat a key or have none.
    """
    host, path = host_of(F.col(url)), path_of(F.col(url))
    split = pages.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"))
    words = materialize(host_words(materialize(split.select("host").distinct()), materialize(word_counts(pages, text))))
    named = materialize(split.join(words, "host", "left").select("key", "host", "path", rule_for(F.col("host"), F.col("path"), rules).alias("fit"), F.concat("named", path_words(F.col("path"))).alias("words"))
                        .select("key", "host", "path", "fit.rule", "fit.verdict", "words", F.monotonically_increasing_id().alias("row")))
    marks = F.array(*[F.lit(w) for w in UNWANTED])
    weights, start = word_weights(named.select("words", F.arrays_overlap("words", marks).alias("unwanted")))
    scores = named.select("row", F.explode("words").alias("word")).join(weights, "word").groupBy("row").agg(F.sum("odds").alias("odds"))
    score = F.coalesce("odds", F.lit(0.0)) + start
    return named.join(scores, "row", "left").select(
        F.col("key").alias(key), "host", "path", "rule", F.coalesce("verdict", F.when(score > 0, "block").otherwise("allow")).alias("verdict"), score.alias("score"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))

"""Allow or block web addresses by rules.

A rule is either a place (``example.org/es/``: this host and its subdomains,
paths that begin so) or a loose pattern (``*cheap-pills*``), used where no
place rule fits.  Running thousands of regular expressions on every address
would be hopeless, so each rule is filed under the rarest word that every
address it can fit must contain.  The words of an address fetch a few
candidate rules, and only those run.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_BROADCAST_RULES = 200_000


class Rule(NamedTuple):
    text: str
    verdict: str

    @property
    def loose(self) -> bool:
        return "*" in self.text

    @property
    def pattern(self) -> str:
        """Regular expression for host + path."""
        if self.loose:
            return "(?s)" + ".*".join(re.escape(part) for part in self.text.strip("*").split("*"))
        return r"(?s)^(?:[^/]*\.)?" + re.escape(self.text)

    @property
    def words(self) -> list[str]:
        """Whole words that every fitting address holds.  A word at an open
        end may go on in the address, so it does not count."""
        text = self.text.lower()
        return re.findall(r"(?<![a-z0-9*])[a-z0-9]+(?![a-z0-9*])(?!$)", text if self.loose else "/" + text)


#: Editions that a corpus keeps or leaves out.
PLACES = [Rule("org/", "allow"), Rule("example.org/es/", "block"), Rule("example.org/en/1", "block"),
          Rule("com/fr/", "allow"), Rule("com/de/", "block")]
#: Typical words of junk hosts and pages.
JUNK = [Rule(text, "block") for text in (
    "*spam-farm.*", "*.spam.*", "*cheap-pills.*", "*-pills.*", "*-casino.*", "*.casino.*", "*/casino/*", "*free-money*",
    "*-viagra*", "*.xxx/*", "*/doorway/*", "*link-farm.*", "*/wp-login.*", "*/cgi-bin/*")]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def with_host_and_path(df: DataFrame, url: str = "url") -> DataFrame:
    """Add host (A-Z in lower case) and path; both empty without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(F.col(url), _ADDRESS, i), F.lit(""))
    return df.withColumns({"host": F.translate(part(1), _UPPER, _LOWER), "path": part(2)})


def _with_words(df: DataFrame) -> DataFrame:
    """One row per distinct word of an address; ``*`` stands for any word, and
    the empty word, which no rule has, counts the address itself."""
    words = F.split(F.lower(F.concat("host", F.lit("/"), "path")), "[^a-z0-9]+")
    return df.withColumn("word", F.explode(F.array_union(F.array(F.lit(""), F.lit("*")), words)))


def rule_index(words: DataFrame, rules: list[Rule]) -> DataFrame:
    """File every rule under its rarest word among all addresses' ``words``;
    rules without a sure word go under ``*``, which all addresses have."""
    spark = words.sparkSession
    rows = [(i, r.text, r.verdict, r.loose, r.pattern, r.words or ["*"]) for i, r in enumerate(rules)]
    table = spark.createDataFrame(rows, "id int, rule string, verdict string, loose boolean, pattern string, words array<string>")
    filed = table.withColumn("word", F.explode("words")).drop("words")
    asked = filed.select("word").distinct()
    counts = words.join(F.broadcast(asked) if len(rules) <= MAX_BROADCAST_RULES else asked, "word").groupBy("word").count()
    rarest = filed.join(counts, "word", "left").groupBy("id", "rule", "verdict", "loose", "pattern").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)), "word")).alias("rarest"))
    return rarest.select("rule", "verdict", "loose", "pattern", F.col("rarest.word").alias("word"))


def judge_urls(pages: DataFrame, places: list[Rule] = PLACES, loose: list[Rule] = JUNK, url: str = "url") -> DataFrame:
    """Add host, path, rule (the longest place rule that fits, else NULL),
    verdict (that of the place rule, else of the loose rule, else ``allow``) and
    pattern_rule (the longest loose rule that fits).  Columns of these names are
    replaced; others may have any name.

    Rows are told apart by all their columns (keep only what is needed), and
    repeated rows come back as often as they came.  A NULL address has an
    empty host and path and is allowed."""
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "pattern_rule")]
    own = F.struct(*kept) if kept else F.struct(F.lit(0).alias("none"))
    address = with_host_and_path(pages.select(own.alias("own"), F.col(url).alias("address")), "address").drop("address")
    words = _with_words(address)
    index = rule_index(words, [*places, *loose]).withColumnsRenamed({"verdict": "rule_verdict", "pattern": "rule_pattern"})
    if len(places) + len(loose) <= MAX_BROADCAST_RULES:
        index = F.broadcast(index)
    fits = F.regexp_like(F.concat("host", "path"), F.col("rule_pattern"))
    best = lambda loose: F.max(F.when(fits & (F.col("loose") == F.lit(loose)), F.struct(F.length("rule"), "rule", "rule_verdict")))
    # The rows of one address are neighbours, so they shrink to one before the shuffle.
    judged = words.join(index, "word", "left").groupBy("own", "host", "path").agg(
        F.count_if(F.col("word") == "").alias("copies"), best(False).alias("place"), best(True).alias("pattern"))
    each = judged.select("*", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
    return each.select(*[F.col("own")[c].alias(c) for c in kept], "host", "path", F.col("place.rule").alias("rule"),
                       F.coalesce("place.rule_verdict", "pattern.rule_verdict", F.lit("allow")).alias("verdict"),
                       F.col("pattern.rule").alias("pattern_rule"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every crawled page's host, path, deciding rule and verdict."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")).drop("url")

"""URL filters: rules for hosts and paths, and gradient-boosted trees for URLs that no rule fits.

Everything here is Spark SQL functions and Spark's own learner.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profilekit.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: (verdict, host, path): a rule fits its host and all below it, for paths that start with its own.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))

#: Parts of the examples, for features that are learned from the other parts.
FOLDS = 5
FEATURES = ["length", "host_length", "depth", "digits", "entropy", "parameters", "suffix_blocked"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path; both are empty without ``://`` or for a null."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; null if none does."""
    name = verdict = F.lit(None).cast("string")
    for action, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        name, verdict = F.when(fits, rule_host + rule_path).otherwise(name), F.when(fits, action).otherwise(verdict)
    return name, verdict


def _lexical(url: Column) -> dict[str, Column]:
    size = F.greatest(F.length(url), F.lit(1))
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size
    letters = F.array_distinct(F.filter(F.split(url, ""), lambda c: c != ""))
    return {
        "length": F.length(url), "host_length": F.length("host"), "depth": F.size(F.split("path", "/")),
        "digits": F.length(F.regexp_replace(url, "[^0-9]", "")) / size,
        "entropy": F.aggregate(letters, F.lit(0.0), lambda sum_, c: sum_ - share(c) * F.log2(share(c))),
        "parameters": F.length(F.regexp_replace(url, "[^=]", "")),
    }


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, sample: int = 20_000, trees: int = 10, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``id_col``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) for every row.

    URLs that a rule fits are the labelled examples: the trees learn from at most ``sample`` different
    ones, those with the least hash, and judge the rest. ``suffix_blocked`` is the share of blocked URLs among
    all labelled ones of the host's last part, drawn towards a half where there are few; a half, too, where rules judge
    the suffix only one way, as that says nothing about other hosts. If no rule blocks or none allows anything, the rest is
    allowed. Null and empty URLs have an empty host and path; very long ones are read whole. Without pages there is no row.
    """
    url = F.coalesce(F.col(url_col).cast("string"), F.lit(""))
    host, path = host_and_path(url)
    rows = pages.select(F.col(id_col).alias("id"), url.alias("url"), host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    rows = rows.select("*", rule.alias("rule"), verdict.alias("known"), F.substring_index("host", ".", -1).alias("suffix"))
    # An example's own label must not reach its feature, so its suffix is judged by the examples of other folds.
    blocked = (F.col("known") == "block").cast("long")
    rows = rows.withColumn("fold", F.pmod(F.xxhash64("url"), F.lit(FOLDS)))
    counts = rows.where("known is not null").groupBy("suffix", "fold").agg(F.sum(blocked).alias("blocked"), F.count("*").alias("n"))
    every = counts.groupBy("suffix").agg(F.sum("blocked").alias("all_blocked"), F.sum("n").alias("all_n"))
    share = lambda blocked, n: F.when((blocked > 0) & (blocked < n), (blocked + 5) / (n + 10)).otherwise(0.5)

    known = rows.where("known is not null").select("url", "host", "path", "suffix", "fold", blocked.cast("double").alias("label")).distinct()
    sampled = known.orderBy(F.xxhash64("url"), "url").limit(sample).join(every, "suffix").join(counts, ["suffix", "fold"])
    examples = sampled.withColumn("suffix_blocked", share(F.col("all_blocked") - F.col("blocked"), F.col("all_n") - F.col("n")))
    ready = VectorAssembler(inputCols=FEATURES, outputCol="features")
    train = stored(examples.withColumns(_lexical(F.col("url"))).select(*FEATURES, "label"), "url-examples")
    if train.select("label").distinct().count() < 2:
        judged = rows.withColumn("likely", F.lit(0.0))
    else:
        model = GBTClassifier(maxIter=trees, maxDepth=3, seed=1).fit(ready.transform(train).select("features", "label"))
        rows = rows.join(every.select("suffix", share(F.col("all_blocked"), F.col("all_n")).alias("suffix_blocked")), "suffix", "left").na.fill(0.5, ["suffix_blocked"])
        scored = model.transform(ready.transform(rows.withColumns(_lexical(F.col("url")))))
        judged = scored.withColumn("likely", vector_to_array("probability")[1])
    guess = F.when(F.col("likely") > 0.5, "block").otherwise("allow")
    return judged.select(F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("known", guess).alias("verdict"))

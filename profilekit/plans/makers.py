"""Maker names that are a typo or two apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profilekit.functions.names import canonical_from_tokens, maker_tokens
from profilekit.functions.nulls import scrub_placeholder
from profilekit.sources.tables import read_table

# Names of at most this length are compared by what is left after two deletions, longer ones by thirds.
SHORT = 26


def _with_deletions(names: DataFrame) -> DataFrame:
    """``names`` and, for each character of ``left``, a row without that character."""
    left, i = F.col("left"), F.col("i")
    places = names.select("name", "left", F.explode(F.sequence(F.lit(0), F.length(left))).alias("i"))
    return places.select("name", F.concat(F.substring(left, F.lit(1), i - 1), F.substring(left, i + 1, F.length(left))).alias("left")).distinct()


def _third(size: Column, k: Column) -> tuple[Column, Column]:
    """Where the third number ``k`` of a name of ``size`` characters begins (from 0), and its length."""
    edge = lambda k: F.floor(size * k / 3).cast("int")
    return edge(k), edge(k + 1) - edge(k)


def near_names(names: DataFrame) -> DataFrame:
    """Pairs of different ``name`` values that at most two edits (insert, delete, replace) turn into each other.

    Two short names that near share a text that is left after at most two deletions from either. Of two
    long ones, one third is untouched and at most two places off. Only names that meet there are compared.
    """
    name, length = F.col("name"), F.length("name")
    short = _with_deletions(_with_deletions(names.where(length <= SHORT).select("name", name.alias("left"))))

    def parts(moves: list[tuple[int, int]]) -> DataFrame:
        """Texts at the places of the thirds that a name has, with a difference in length and a shift for each of ``moves``."""
        tried = F.array(*(F.struct(F.lit(k).alias("k"), F.lit(d).alias("d"), F.lit(m).alias("m")) for k in range(3) for d, m in moves))
        rows = names.where(length > SHORT - 2).select("name", F.inline(tried))
        size = length + F.col("d")
        start, width = _third(size, F.col("k"))
        text = F.substring(name, F.greatest(start + F.col("m"), F.lit(0)) + 1, width)
        return rows.select("name", size.alias("size"), "k", text.alias("text")).distinct()

    held, asked = parts([(0, 0)]), parts([(d, m) for d in range(-2, 3) for m in range(-2, 3)])
    pairs = short.join(short.withColumnRenamed("name", "other"), "left").select("name", "other")
    far = held.join(asked.withColumnRenamed("name", "other"), ["size", "k", "text"])
    pairs = pairs.union(far.select(F.least("name", "other"), F.greatest("name", "other"))).where("name < other").distinct()
    near = pairs.select(F.col("name").alias("name_a"), F.col("other").alias("name_b"), F.levenshtein("name", "other", 2).alias("edits"))
    return near.where(F.col("edits") >= 0)


def maker_near_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of maker names a typo or two apart, how many vehicles have each, and whether the maker rules agree on them."""
    # Spark moves conditions on grouping keys below the grouping, but not those on aggregates. So the spelling and the
    # maker are aggregates: the rules then run once for each spelling or name, not for every vehicle.
    spelling = F.col("makerDescription")
    names = read_table(spark, source_dir, "entities").groupBy(spelling).agg(F.first(spelling).alias("spelling"), F.count(F.lit(1)).alias("count"))
    names = names.groupBy(maker_tokens(F.col("spelling")).alias("name")).agg(F.sum("count").alias("vehicles"))
    maker = F.first(canonical_from_tokens(F.col("name"))).alias("maker")
    makers = names.groupBy("name", "vehicles").agg(maker).where(scrub_placeholder(F.col("maker")).isNotNull())
    side = lambda s: makers.select(F.col("name").alias(f"name_{s}"), F.col("vehicles").alias(f"vehicles_{s}"), F.col("maker").alias(f"maker_{s}"))
    found = near_names(makers.select("name")).join(side("a"), "name_a").join(side("b"), "name_b")
    return found.select("name_a", "name_b", "edits", "vehicles_a", "vehicles_b", (F.col("maker_a") == F.col("maker_b")).alias("same_maker"))

"""Client records that probably belong to one company."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profilekit.functions.names import remove_words
from profilekit.operators.components import checkpointed, connected_components
from profilekit.plans.makers import near_names
from profilekit.sources.tables import read_table

# Words that state a company's legal form; records of one company differ in them.
LEGAL_FORMS = ("ltd", "limited", "pvt", "private", "llp", "co", "company", "corp", "corporation", "inc")
MISSING = ("", "null", "nan", "none", "n a")

# How often two records of one company agree on a column. Agreement on a rare value says more than on a common one.
AGREEMENT = {"loginId": 0.3, "pincode": 0.6, "zonalManager": 0.5, "keyAccountManager": 0.5, "channelPartnerName": 0.5}
SAME_NAME, NEAR_NAME = 0.9, 0.1


def plain_text(c: str) -> Column:
    """Letters and digits of any script in lower case, other characters as single spaces; null for placeholders."""
    text = F.trim(F.regexp_replace(F.lower(F.col(c).cast("string")), r"[^\p{L}\p{M}\p{N}]+", " "))
    return F.when(~text.isin(*MISSING), text)


def link_accounts(clients: DataFrame, agreement: Mapping[str, float] = AGREEMENT, others: float = 0.1, least: float = 0.5) -> DataFrame:
    """Links between client records (``id``, ``clientName`` and the columns of ``agreement``) with the probability that one company has both.

    Names are compared without legal forms, and may differ by one edit for each five characters, two at most. The
    odds are the expected number of further records of a record's company (``others``) that would agree like this,
    against the number of all records expected to do so by chance, from how common the values are. Differences say
    nothing: companies move and change managers. Links of a probability under ``least`` are left out.

    A large company doesn't make a link for every two records. For each set of values that records share, all
    are linked to the one with the smallest id, so any two probable records meet over at most two links, each at least as
    probable as a direct one. ``customer_id`` is the smallest id that links lead to. Records without a name or id have no links.
    """
    fields = list(agreement)
    name = remove_words(plain_text("clientName"), LEGAL_FORMS)
    records = clients.select("id", "clientName", name.alias("name"), *(plain_text(c).alias(c) for c in fields))
    records = checkpointed(records.where("id is not null and name is not null"))
    total = records.count()
    names = records.groupBy("name").agg(F.count(F.lit(1)).alias("n_name"))
    known = records.join(names, "name")
    for c in fields:
        values = records.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias(f"n_{c}"))
        known = known.join(values, c, "left")

    near = near_names(names.select("name")).where(F.col("edits") * 5 <= F.least(F.length("name_a"), F.length("name_b")))
    pair = F.array("name_a", "name_b").alias("names")
    families = names.select("name", F.array("name", "name").alias("names"))
    families = families.union(near.select(F.col("name_a"), pair)).union(near.select(F.col("name_b"), pair))

    # A row for each set of values that a record may share with others.
    shares = known.select(F.struct(*known.columns).alias("record"), "name", *fields).join(families, "name")
    for c in fields:
        value = F.col(c)
        shares = shares.withColumn(c, F.explode(F.when(value.isNotNull(), F.array(value, F.lit(None))).otherwise(F.array(value))))
    shares = shares.select(F.to_json(F.struct("names", *fields)).alias("shared"), "record")
    size = F.count(F.lit(1))
    first = shares.groupBy("shared").agg(F.min_by("record", "record.id").alias("first"), size.alias("size")).where("size > 1").drop("size")
    links = shares.join(first, "shared").where("record.id != first.id")

    a, b = (lambda c: F.col(f"first.{c}")), (lambda c: F.col(f"record.{c}"))
    same = a("name") == b("name")
    odds = others * F.when(same, SAME_NAME / a("n_name")).otherwise(NEAR_NAME / (a("n_name") + b("n_name")))
    for c, share in agreement.items():
        odds *= F.when(a(c) == b(c), F.greatest(F.lit(1.0), share * total / a(f"n_{c}"))).otherwise(1.0)
    links = links.select(
        a("id").alias("client_a"), b("id").alias("client_b"), a("clientName").alias("name_a"), b("clientName").alias("name_b"), (odds / (1 + odds)).alias("probability"),
    )
    best = F.max_by(F.struct("name_a", "name_b", "probability"), F.struct("probability", "name_a", "name_b"))
    links = checkpointed(links.where(F.col("probability") >= least).groupBy("client_a", "client_b").agg(best.alias("best")).select("client_a", "client_b", "best.*"))
    customers = connected_components(links.select(F.col("client_a").alias("a"), F.col("client_b").alias("b")))
    return links.join(customers.select(F.col("node").alias("client_a"), F.col("root").alias("customer_id")), "client_a")


def linked_client_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Client records that probably belong to one company, with a probability for each link and the customer they make up."""
    return link_accounts(read_table(spark, source_dir, "client_details"))

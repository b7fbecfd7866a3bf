"""Accounts and sign-ups that belong to one person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators.components import connected_components
from stockroom.plans.loads import customer_signup_ids_job
from stockroom.session import work_root
from stockroom.sources import RetailTables

CONTACTS = ["customer_id", "customer_name", "customer_email", "customer_phone"]


def _plain(text: str) -> Column:
    """Lower-cased, without surrounding white space; null if nothing is left."""
    return F.nullif(F.lower(F.regexp_replace(text, r"^\s+|\s+$", "")), F.lit(""))


def _phone_digits(text: str) -> Column:
    """A phone number as the digits dialled within the country; null if it has others."""
    digits = F.regexp_replace(F.regexp_replace(text, r"\s", ""), r"^\+44", "0")
    return F.when(digits.rlike(r"\A[0-9]+\z"), digits)


def match_keys(accounts: DataFrame) -> DataFrame:
    """Distinct pairs of an account and a key that it shares with accounts of the same
    person: its email, and its name together with its phone number."""
    email = F.struct(F.lit("email").alias("kind"), _plain("customer_email").alias("first"), F.lit("").alias("second"))
    person = F.struct(F.lit("name and phone").alias("kind"), _plain("customer_name").alias("first"), _phone_digits("customer_phone").alias("second"))
    keys = accounts.select("customer_id", F.explode(F.array(email, person)).alias("key"))
    return keys.where("customer_id IS NOT NULL AND key.first IS NOT NULL AND key.second IS NOT NULL").distinct()


def customer_identities(accounts: DataFrame) -> DataFrame:
    """One id per person for ``accounts`` (CONTACTS): customer_id, person_id, the least
    customer_id of the person's accounts, and accounts, their number.

    Accounts match by email, or by name and phone number, and matches form chains. Each
    account of a key is linked to the key's least account only, so a key that very many
    accounts share gives as many links, not all pairs. Repeated rows don't matter; rows that
    share a customer_id are one account, with all their keys."""
    work_root(accounts.sparkSession)
    known = accounts.select(*CONTACTS)
    # Stored, so that the join can split a key that many accounts share.
    keys = match_keys(known).checkpoint()
    least = keys.groupBy("key").agg(F.min("customer_id").alias("_least")).checkpoint()
    found = connected_components(keys.join(least, "key").where("customer_id > _least").select("customer_id", "_least"))
    ids = known.select("customer_id").where("customer_id IS NOT NULL").distinct()
    persons = ids.join(found.withColumnRenamed("id", "customer_id"), "customer_id", "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("person_id")
    ).checkpoint()
    sizes = persons.groupBy("person_id").agg(F.count(F.lit(1)).alias("accounts")).checkpoint()
    return persons.join(sizes, "person_id").select("customer_id", "person_id", "accounts")


def customer_identities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons among the customer master and the newly numbered sign-ups."""
    signups = customer_signup_ids_job(spark, tables_dir)
    customers = RetailTables(spark, tables_dir).customers
    return customer_identities(customers.select(*CONTACTS).unionByName(signups.select(*CONTACTS)))

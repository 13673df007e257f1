"""Anonymising donors who have long been inactive, with all totals left as they are."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def inactive_donors(donations: DataFrame, crm: DataFrame, as_of: dt.date, days: int = 730) -> DataFrame:
    """``donor_id`` of the donors whose latest gift or contact is more than ``days`` before ``as_of``.

    Gifts count whatever their amount. Donors without any date are not inactive.
    """
    seen = donations.select("donor_id", F.to_date("donation_date").alias("day")).unionByName(
        crm.select("donor_id", F.to_date("last_contact_date").alias("day")))
    return (seen.dropna().groupBy("donor_id").agg(F.max("day").alias("latest"))
            .filter(F.date_diff(F.lit(as_of), "latest") > days).select("donor_id"))


def new_identities(donors: DataFrame) -> DataFrame:
    """``donor_id, new_id``: a random id for each donor, which nothing about the donor can be told from.

    Write the result before it is used: each evaluation draws new ids. Once the anonymised tables are
    written, nobody needs the pairs, and keeping them would undo the work.
    """
    return donors.select("donor_id", F.expr("uuid()").alias("new_id"))


def anonymise(rows: DataFrame, identities: DataFrame) -> DataFrame:
    """``rows`` with the donors in ``identities`` under their new id, without name and email; all else stays."""
    named = [c for c in ("donor_name", "email") if c in rows.columns]
    changed = F.col("new_id").isNotNull()
    return (rows.join(identities, "donor_id", "left")
            .withColumns({c: F.when(~changed, F.col(c)) for c in named} | {"donor_id": F.coalesce("new_id", "donor_id")})
            .select(rows.columns))

"""Filter and look up client accounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.operators.joins import semi_join

# Marketplace codes, followed by the client ids and client type excluded from reports.
MARKETPLACES = ("com", "couk", "cojp", "ca", "es", "it", "fr", "de", "mx")
DENIED_CLIENTS = (527, 553, 555)
EXCLUDED_CLIENT_TYPE = 10


def filter_active_accounts(
    accounts: DataFrame, marketplaces: Sequence[str] = MARKETPLACES
) -> DataFrame:
    """Keep active, external, non-deleted accounts in the given marketplaces. Accounts with null flags are dropped."""
    return accounts.where(
        F.col("tld").isin(*marketplaces)
        & (F.col("client_active") == 1)
        & (F.col("internal_client") != 1)
        & F.col("deleted_at").isNull()
    )


def eligible_clients(
    accounts: DataFrame,
    marketplaces: Sequence[str] = MARKETPLACES,
    denied_ids: Sequence[int] = DENIED_CLIENTS,
    excluded_type: int = EXCLUDED_CLIENT_TYPE,
) -> DataFrame:
    """Return (id, tld) for active accounts that are neither in `denied_ids` nor of the excluded type."""
    is_eligible = (F.col("client_type_id") != excluded_type) & ~F.col("id").isin(
        *denied_ids
    )
    return (
        filter_active_accounts(accounts, marketplaces)
        .where(is_eligible)
        .select("id", "tld")
    )


def lookup_client_attribute(
    accounts: DataFrame, clients: DataFrame, field: str
) -> DataFrame:
    """Look up one account field for every distinct `client_id` in `clients`."""
    if field not in accounts.columns:
        raise ValueError(
            f"unknown account field {field!r}; the fields are {', '.join(accounts.columns)}"
        )
    client_ids = clients.select(F.col("client_id").alias("id"))
    return semi_join(accounts, client_ids, ["id"]).select(*dict.fromkeys(("id", field)))

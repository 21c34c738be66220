"""Shaping enriched clicks to the declared click table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.net import is_valid_address
from clickweave.functions.params import param_map
from clickweave.schemas import CLICK_TABLE_COLUMNS

ADDRESS_COLUMNS = ("dns_ip", "public_ip", "private_ip")
MAP_COLUMNS = ("http_params", "future_params")


def addresses_valid() -> F.Column:
    ok = F.lit(True)
    for c in ADDRESS_COLUMNS:
        ok = ok & is_valid_address(F.col(c))
    return ok


def conform_click_table(enriched: DataFrame) -> DataFrame:
    """Rows with valid addresses, in the table's column order, parameters as maps."""
    cols = [param_map(F.col(c)).alias(c) if c in MAP_COLUMNS else F.col(c) for c in CLICK_TABLE_COLUMNS]
    return enriched.where(addresses_valid()).select(*cols)


def rejected_addresses(enriched: DataFrame) -> DataFrame:
    """Rows the table would reject for an invalid address (the quarantine), with the first column that fails and its text."""
    failed = [(~is_valid_address(F.col(c)), c) for c in ADDRESS_COLUMNS]
    first = lambda value: F.coalesce(*(F.when(fails, value(c)) for fails, c in failed))
    return enriched.where(~addresses_valid()).withColumns({"failed_column": first(F.lit), "address": first(F.col)})


def store_click_table(enriched: DataFrame, table: str, quarantine: str, batch_id: int) -> None:
    """Write one batch to the declared click table (keyed by id) and its address rejects beside it.

    Both go to the batch's own folder, so writing the batch again replaces it; readers
    resolve ids with ``sinks.keyed.read_keyed(spark, table, ["id"])``.
    """
    from clickweave.sinks import keyed

    keyed.write_batch(conform_click_table(enriched), table, batch_id)
    keyed.write_batch(rejected_addresses(enriched), quarantine, batch_id)

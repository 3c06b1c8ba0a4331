"""Upsert new rows into the sale-line ledger and the feature archive.

In both tables, ``merge_action`` records each row's status relative to the initial version: ``kept``,
``updated`` or ``inserted``. A merge writes only the incoming rows, in a single commit, so it is
idempotent and safe to resume after an interruption.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.distributed.joins import KeyBloomFilter
from tillwatch.operators import deliveries, exports, features
from tillwatch.settings import EMPLOYEE_MONTH, FeatureRules
from tillwatch.sources.inputs import Inputs
from tillwatch.sources.schemas import TILL_COLUMNS
from tillwatch.sources.stored_table import StoredTable
from tillwatch.sources.workspace import materialize

ACTION_COLUMN = "merge_action"


def merge_into(
    table: StoredTable, initial_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Initialize the table if needed, upsert the incoming rows and return the merged table.

    ``incoming_df`` must have one row per key. It is conformed to the table's schema, with missing
    columns set to null.
    """
    table.commit(initial_df.withColumn(ACTION_COLUMN, F.lit("kept")), version=0)
    keys = table.keys
    incoming_df = materialize(incoming_df.to(initial_df.schema))
    existing_df = table.read_part(
        KeyBloomFilter(incoming_df.select(*keys)).passing
    ).select(*keys, ACTION_COLUMN)
    action = F.when(F.col(ACTION_COLUMN) != "inserted", "updated").otherwise("inserted")
    changes_df = incoming_df.join(existing_df, keys, "left")
    table.commit(changes_df.select(*initial_df.columns, action.alias(ACTION_COLUMN)))
    # A null key never matches in the join, but still replaces an initial row with the same key.
    return table.read(
        updates=reduce(or_, map(F.isnull, keys), F.col(ACTION_COLUMN) == "updated")
    )


def merge_exports_into_ledger(inputs: Inputs, folder: str) -> DataFrame:
    """Upsert accepted export lines into the ledger, keeping one current row per sale line."""
    ledger = StoredTable(inputs.spark, folder, ["transaction_id"])
    delivered = deliveries.get_latest_lines(inputs.sale_lines).select(*TILL_COLUMNS)
    accepted = exports.parse_exports(inputs.export_lines).filter(
        F.col("status") == exports.ACCEPTED
    )
    return merge_into(ledger, delivered, exports.get_latest_bookings(accepted))


def extend_archive(
    inputs: Inputs, folder: str, rules: FeatureRules = FeatureRules()
) -> DataFrame:
    """Upsert the monthly features built from the sale lines into a working copy of the archive."""
    archive = StoredTable(inputs.spark, folder, EMPLOYEE_MONTH)
    features_df = features.employee_features(
        inputs.sale_lines, inputs.employees, inputs.stores, rules
    )
    return merge_into(archive, inputs.archive, features_df)

"""Data quality checks on the input tables, run before downstream processing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numeric import all_not_null, sum_or_zero
from tillwatch.functions.reshape import aggregate_into_rows, with_columns_evaluated_once
from tillwatch.sources.csv_files import quoted
from tillwatch.sources.readers import require_columns

# Log2 of the HyperLogLog sketch size; gives about 0.8% standard error on distinct counts.
_SKETCH_BITS = 14

# Per-partition sketches are merged into this many intermediate groups before the final merge.
_MERGE_GROUPS = 512


def check_keys(
    table_name: str,
    df: DataFrame,
    key_cols: Sequence[str],
    foreign_key: str,
    master: DataFrame,
) -> DataFrame:
    """Return a one-row summary of row count, null keys, duplicate keys and orphaned foreign keys.

    Both key checks aggregate before shuffling or joining, so a skewed key is reduced to one row.
    """
    require_columns(df, table_name, dict.fromkeys([*key_cols, foreign_key]))
    row_count = F.col("count")
    has_null = ~all_not_null(key_cols)
    key_counts = (
        df.groupBy(*key_cols)
        .count()
        .select(
            row_count.alias("rows"),
            F.when(has_null, row_count).alias("null_keys"),
            (~has_null & (row_count > 1)).alias("repeated"),
        )
    )
    orphan_counts = (
        df.filter(F.isnotnull(foreign_key))
        .groupBy(foreign_key)
        .count()
        .join(master, foreign_key, "left_anti")
        .select(row_count.alias("unknown"))
    )
    return key_counts.unionByName(orphan_counts, allowMissingColumns=True).agg(
        F.lit(table_name).alias("table_name"),
        sum_or_zero("rows").alias("row_count"),
        (sum_or_zero("rows") > 0).alias("has_rows"),
        sum_or_zero("null_keys").alias("null_key_rows"),
        F.count_if("repeated").alias("repeated_keys"),
        sum_or_zero("unknown").alias("unknown_reference_rows"),
    )


def row_count_and_example(df: DataFrame) -> DataFrame:
    """Return a single row with ``row_count`` and a JSON ``example_row``.

    The example is the row with the smallest hash, so it does not depend on row order.
    """
    record = F.struct(*map(quoted, df.columns))
    options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    if any("map<" in dtype or "variant" in dtype for _, dtype in df.dtypes):
        # Map and variant columns cannot be hashed or ordered, so compare the JSON instead.
        example = F.min(F.to_json(record, options))
    else:
        min_hash_row = F.min(F.struct(F.xxhash64(record), record.alias("record")))
        example = F.to_json(min_hash_row["record"], options)
    return df.agg(F.count("*").alias("row_count"), example.alias("example_row"))


def column_profile(df: DataFrame) -> DataFrame:
    """Compute each column's null count and approximate distinct non-null count in one scan."""
    columns = {f"_hash{i}": F.col(quoted(name)) for i, name in enumerate(df.columns)}
    hashes = {
        name: F.when(col.isNotNull(), F.xxhash64(col)) for name, col in columns.items()
    }
    partials = (
        with_columns_evaluated_once(df, hashes)
        .withColumn("_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("_group")
        .agg(
            F.count("*").alias("rows"),
            *(F.count(hash_col).alias(f"{hash_col}_count") for hash_col in hashes),
            *(
                F.hll_sketch_agg(hash_col, _SKETCH_BITS).alias(hash_col)
                for hash_col in hashes
            ),
        )
    )
    aggregates = {
        name: {
            "row_count": sum_or_zero("rows"),
            "missing_count": sum_or_zero(F.col("rows") - F.col(f"{hash_col}_count")),
            "distinct_estimate": F.hll_sketch_estimate(F.hll_union_agg(hash_col)),
        }
        for name, hash_col in zip(df.columns, hashes, strict=True)
    }
    return aggregate_into_rows(partials, "column_name", aggregates)


def dropped_lines(
    lines: DataFrame, employees: DataFrame, stores: DataFrame
) -> DataFrame:
    """Report the sale lines dropped by the feature build, with a reason and totals per employee."""
    totals = lines.groupBy("employee_id").agg(
        F.count("*").alias("line_count"),
        sum_or_zero("final_price").alias("total_final_price"),
        F.min("transaction_timestamp").alias("first_seen"),
        F.max("transaction_timestamp").alias("last_seen"),
    )
    home_stores = employees.select(
        "employee_id", "store_id", F.lit(True).alias("employed")
    ).join(stores.select("store_id", F.lit(True).alias("open")), "store_id", "left")
    reason = (
        F.when(F.isnull("employee_id"), "null_employee")
        .when(F.isnull("employed"), "unknown_employee")
        .when(F.isnull("store_id"), "null_store")
        .when(F.isnull("open"), "unknown_store")
    )
    joined = totals.join(home_stores, "employee_id", "left")
    return joined.select(reason.alias("reason"), *totals.columns).filter(
        F.isnotnull("reason")
    )

"""Data quality audits for bronze and silver: validation failures, duplicates and consistency checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import utc_date
from orderlake.functions.values import all_finite
from orderlake.operators.refine import VALIDATION_RULES, is_valid, with_violation_flags
from orderlake.schema import EVENT_FIELDS, ORDER_COLUMNS
from orderlake.session import materialize

# A HyperLogLog sketch with 2 ** 14 registers has a standard error of 0.8%.
SKETCH_BITS = 14

# This many event ids take about 30 MB.
_MAX_BROADCAST_IDS = 500_000

# Maps each check name to (columns that must be finite, SQL failure condition).
# Amount comparisons tolerate a one-cent rounding difference.
CONSISTENCY_CHECKS = {
    "sales": (
        ("sales", "product_price"),
        "abs(double(sales) - double(product_price) * order_item_quantity) > 0.015D",
    ),
    "total": (
        ("order_item_total", "sales", "order_item_discount"),
        "abs(double(order_item_total) - (double(sales) - double(order_item_discount))) > 0.015D",
    ),
    "customer": (("customer_id",), "customer_id <> order_customer_id"),
    "shipping_days": (
        ("days_for_shipping_real",),
        "datediff(shipping_date, order_date) <> days_for_shipping_real",
    ),
    "late_flag": (
        ("late_delivery_risk",),
        "late_delivery_risk <> int(days_for_shipping_real > days_for_shipment_scheduled)",
    ),
}


def validation_funnel(bronze: DataFrame) -> DataFrame:
    """Count received, invalid (per rule and in total), duplicate and retained rows per ingestion date."""
    ingestion_date = utc_date("ingestion_time").alias("ingestion_date")
    received_counts = (
        with_violation_flags(bronze)
        .groupBy(ingestion_date)
        .agg(
            F.count("*").alias("received_rows"),
            *(F.count_if(violation).alias(violation) for violation in VALIDATION_RULES),
            F.count_if(F.expr(" OR ".join(VALIDATION_RULES))).alias("invalid_rows"),
        )
    )
    first_seen = (
        bronze.filter(is_valid())
        .groupBy("event_id")
        .agg(F.min("ingestion_time").alias("ingestion_time"))
    )
    retained_counts = first_seen.groupBy(ingestion_date).agg(
        F.count("*").alias("kept_rows")
    )
    return (
        received_counts.join(retained_counts, "ingestion_date", "left")
        .fillna(0, ["kept_rows"])
        .selectExpr(
            *received_counts.columns,
            "received_rows - invalid_rows - kept_rows AS duplicate_rows",
            "kept_rows",
        )
    )


def duplicate_events(bronze: DataFrame) -> DataFrame:
    """Return the duplicated event ids and the number of distinct ``versions`` of each.

    Duplicate ids are found first, reading only six columns. Only their rows feed the distinct counts, which use a
    128-bit fingerprint in place of the 54 compared columns.
    """
    events = bronze.filter("event_id IS NOT NULL")
    duplicate_ids = materialize(
        events.groupBy("event_id")
        .agg(
            F.count("*").alias("copies"),
            F.count_if(is_valid()).alias("valid_copies"),
            F.min("ingestion_time").alias("first_ingested"),
            F.max("ingestion_time").alias("last_ingested"),
        )
        .filter("copies > 1")
    )
    # xxhash64 skips nulls, so each column is followed by its null flag.
    hash_args = ", ".join(
        f"{column}, {column} IS NULL" for column in ("event_time", *ORDER_COLUMNS)
    )
    exprs = (
        "event_id",
        "ingestion_time",
        f"struct(xxhash64({hash_args}), xxhash64(event_id, {hash_args})) AS print",
    )
    if duplicate_ids.count() <= _MAX_BROADCAST_IDS:
        fingerprints = events.join(
            F.broadcast(duplicate_ids), "event_id", "left_semi"
        ).selectExpr(*exprs)
    else:
        fingerprints = events.selectExpr(*exprs).join(
            duplicate_ids.select("event_id"), "event_id"
        )
    distinct_counts = fingerprints.groupBy("event_id").agg(
        F.count_distinct("ingestion_time").alias("batches"),
        F.count_distinct("print").alias("versions"),
    )
    return duplicate_ids.join(distinct_counts, "event_id").select(
        "event_id",
        "copies",
        "valid_copies",
        "batches",
        "versions",
        "first_ingested",
        "last_ingested",
    )


def replayed_lines(silver: DataFrame) -> DataFrame:
    """Return the order lines published under multiple event ids, with the resulting overcount of sales."""
    event_struct = (
        "struct(event_time IS NULL AS untimed, event_time, event_id, order_date, sales)"
    )
    lines = (
        silver.filter("order_item_id IS NOT NULL")
        .groupBy("order_item_id")
        .agg(
            F.count("*").alias("event_count"),
            F.expr(f"min({event_struct}) AS original"),
            F.expr("sum(if(sales = float('inf'), 0, sales)) AS finite_sales"),
            F.expr("count_if(sales = float('inf')) AS infinite_rows"),
            F.count_distinct("order_status").alias("status_count"),
        )
        .filter("event_count > 1")
    )
    # Count infinite amounts separately, since subtracting an infinite original from the sum would give NaN.
    excess_sales_sql = """CASE
        WHEN infinite_rows > int(original.sales = float('inf')) THEN double('inf')
        WHEN infinite_rows > 0 THEN finite_sales
        ELSE finite_sales - original.sales END"""
    return lines.selectExpr(
        "order_item_id",
        "event_count",
        "original.event_id AS original_event_id",
        "original.order_date",
        f"{excess_sales_sql} AS excess_sales",
        "status_count",
    )


def line_consistency(silver: DataFrame) -> DataFrame:
    """Count the lines that pass each consistency check, fail it, or are skipped for null or non-finite inputs."""
    results = []
    for name, (finite_columns, condition) in CONSISTENCY_CHECKS.items():
        failed = F.when(all_finite(*finite_columns), F.expr(condition))
        results.append(
            F.struct(
                F.lit(name).alias("check_name"),
                F.count_if(~failed).alias("passed_rows"),
                F.count_if(failed).alias("failed_rows"),
                F.count_if(failed.isNull()).alias("skipped_rows"),
            )
        )
    return silver.agg(F.array(*results).alias("checks")).select(F.inline("checks"))


def column_profile(bronze: DataFrame) -> DataFrame:
    """Compute null, NaN and approximate distinct counts for each event column in a single pass."""
    profiles = []
    for field in EVENT_FIELDS:
        column = field.column
        is_nan = f"isnan({column})" if field.type == "float" else "false"
        # Hash the values first: the HLL sketch does not support floats or dates and ignores empty strings.
        hashed_value = f"CASE WHEN {column} IS NOT NULL AND NOT {is_nan} THEN xxhash64({column}) END"
        profiles.append(
            f"struct('{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS null_count, "
            f"count_if({is_nan}) AS nan_count, "
            f"hll_sketch_estimate(hll_sketch_agg({hashed_value}, {SKETCH_BITS})) AS approx_distinct)"
        )
    return bronze.selectExpr(f"array({', '.join(profiles)}) AS profiles").select(
        F.inline("profiles")
    )


def heavy_customers(bronze: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the customers that account for at least ``min_share`` of the rows, without shuffling all customers.

    A Misra-Gries sketch with ``2 / min_share`` counters has no false negatives. A second pass counts
    the few candidates it returns, which also removes the false positives.
    """
    customers = bronze.filter("customer_id IS NOT NULL").select("customer_id")
    candidates = customers.freqItems(["customer_id"], support=min_share / 2).first()[0]
    candidates_sql = (
        ", ".join(f"{customer_id}L" for customer_id in candidates) or "NULL"
    )
    candidate_or_null = F.expr(
        f"if(customer_id IN ({candidates_sql}), customer_id, NULL) AS customer_id"
    )
    counts = materialize(
        customers.groupBy(candidate_or_null).agg(F.count("*").alias("approx_rows"))
    )
    return (
        counts.filter("customer_id IS NOT NULL")
        .withColumn("total_rows", counts.agg(F.sum("approx_rows")).scalar())
        .filter(F.col("approx_rows") / F.col("total_rows") >= min_share)
    )

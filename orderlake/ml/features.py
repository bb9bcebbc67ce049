"""The sales model's nine features and its train/test split."""

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import CALENDAR_FEATURES, with_calendar_features
from orderlake.functions.values import all_finite
from orderlake.operators.columns import unpivot_categories
from orderlake.operators.keyed import join_lookup
from orderlake.schema import CATEGORY_COLUMNS
from orderlake.session import materialize

LABEL = "sales"
SEED = 42
TEST_FRACTION = 0.2

# Feature vector order: four measures, three category indices, month and weekday.
MEASURES = (
    "product_price",
    "order_item_quantity",
    "order_item_discount",
    "order_item_discount_rate",
)
INDEX_COLUMNS = ("segment_index", "market_index", "shipping_index")
FEATURES = (*MEASURES, *INDEX_COLUMNS, *CALENDAR_FEATURES)

NUMERIC_FEATURES = (*MEASURES, *CALENDAR_FEATURES)
MODEL_INPUTS = ("order_date", *CATEGORY_COLUMNS, *MEASURES)


def has_features() -> Column:
    """True when all six numeric features are present and finite; never null."""
    return F.isnotnull("order_date") & all_finite(*MEASURES)


def is_trainable() -> Column:
    """True when a line has valid features and a finite label."""
    return has_features() & all_finite(LABEL)


def select_trainable_lines(lines: DataFrame) -> DataFrame:
    """Filter to trainable lines and select the event id, model inputs and label."""
    return lines.filter(is_trainable()).select("event_id", *MODEL_INPUTS, LABEL)


def deterministic_uniform(seed: int = SEED) -> Column:
    """Hash the seed and event id to a uniform value in [0, 1).

    Unlike ``rand`` and ``randomSplit``, the result is independent of row order and partitioning.
    """
    return F.expr(f"shiftrightunsigned(xxhash64({seed}L, event_id), 11) / {2.0**53}D")


def with_split(
    lines: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split_name``: 'test' for about ``test_fraction`` of the lines and 'train' for the rest."""
    return lines.withColumn(
        "split_name",
        F.when(deterministic_uniform(seed) < test_fraction, "test").otherwise("train"),
    )


def split(
    lines: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets, using the same assignment as ``with_split``."""
    return lines.filter(deterministic_uniform(seed) >= test_fraction), lines.filter(
        deterministic_uniform(seed) < test_fraction
    )


def build_category_index(lines: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Index each category's values from 0 by descending frequency, with ties broken by code point and nulls last.

    ``weight`` is the number of lines that each row represents.
    """
    frequency_window = Window.partitionBy("column_name").orderBy(
        F.isnull("category_value"), F.desc("frequency"), "category_value"
    )
    combination_counts = lines.groupBy(*CATEGORY_COLUMNS).agg(
        F.sum(F.lit(weight)).alias("lines")
    )
    return (
        unpivot_categories(combination_counts, CATEGORY_COLUMNS)
        .groupBy("column_name", "category_value")
        .agg(F.sum("lines").alias("frequency"))
        .withColumn("category_index", F.row_number().over(frequency_window) - 1)
    )


def build_feature_table(lines: DataFrame) -> DataFrame:
    """Return ``event_id``, the ``features`` vector and the label for each trainable line.

    Category indices are built from all lines, including those that are not trainable.
    """
    category_index = materialize(build_category_index(lines))
    df = with_calendar_features(select_trainable_lines(lines))
    for column, index_column in zip(CATEGORY_COLUMNS, INDEX_COLUMNS):
        lookup = category_index.filter(F.col("column_name") == column)
        lookup = lookup.selectExpr(
            f"category_value AS {column}", f"category_index AS {index_column}"
        )
        df = join_lookup(df, lookup, [column])
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    return assembler.transform(df).select("event_id", "features", LABEL)

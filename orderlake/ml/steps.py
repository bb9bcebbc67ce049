"""Feature stages as native Spark expressions, avoiding MLlib's per-row UDF calls and object allocation."""

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

# Inline labels are searched linearly, most frequent first. For longer lists, MLlib's hash lookup is faster.
MAX_INLINE_LABELS = 256


def _is_small_indexer(stage: Transformer) -> bool:
    is_supported = (
        isinstance(stage, StringIndexerModel)
        and stage.isSet("inputCol")
        and stage.getHandleInvalid() == "keep"
    )
    return is_supported and len(stage.labelsArray[0]) <= MAX_INLINE_LABELS


def apply_stages(stages: Sequence[Transformer], df: DataFrame) -> DataFrame:
    """Apply the stages in order, producing the same output as an MLlib pipeline, including column metadata."""
    for stage in stages:
        transformed = stage.transform(df)
        if _is_small_indexer(stage):
            labels = list(stage.labelsArray[0])
            output_col = stage.getOutputCol()
            position = F.array_position(
                F.lit(labels).cast("array<string>"),
                F.col(stage.getInputCol()).cast("string"),
            )
            # Null and unseen values have no position, so they wrap around to the index after the last label.
            label_index = F.pmod(F.zeroifnull(position) - 1, len(labels) + 1).cast(
                "double"
            )
            transformed = df.select(
                "*",
                label_index.alias(
                    output_col, metadata=transformed.schema[output_col].metadata
                ),
            )
        df = transformed
    return df


def build_feature_array(
    stages: Sequence[Transformer], df: DataFrame, features_col: str
) -> tuple[DataFrame, Column]:
    """Return the transformed DataFrame and an array expression equivalent to the stages' ``features_col`` vector."""
    if stages and isinstance(stages[-1], VectorAssembler):
        df, stages, assembler = apply_stages(stages[:-1], df), stages[-1:], stages[-1]
        input_cols = assembler.getInputCols()
        all_numeric = all(
            isinstance(df.schema[name].dataType, NumericType) for name in input_cols
        )
        if all_numeric and (assembler.getOutputCol(), assembler.getHandleInvalid()) == (
            features_col,
            "keep",
        ):
            return df, F.array(
                *(
                    F.coalesce(F.col(name).cast("double"), F.lit(float("nan")))
                    for name in input_cols
                )
            )
    return apply_stages(stages, df), vector_to_array(features_col)

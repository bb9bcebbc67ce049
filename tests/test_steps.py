from pyspark.ml.feature import StringIndexerModel

from orderlake.ml.features import INDEX_COLUMNS
from orderlake.ml.forest import TrainingSet
from orderlake.ml.steps import apply_stages
from tests.builders import make_df
from tests.test_packed_forest import generate_noisy_lines


def test_category_indexes_and_metadata_match_mllib(spark):
    df = spark.createDataFrame(
        [(value,) for value in ("b", "B", "b ", "", "it's", None, "new")], "name string"
    )
    for labels in (["b", "", "it's"], [*map(str, range(300)), "b"]):
        indexer = StringIndexerModel.from_labels(
            labels, "name", "number", handleInvalid="keep"
        )
        actual_df = apply_stages([indexer], df)
        expected_df = indexer.transform(df)
        assert actual_df.collect() == expected_df.collect()
        assert (
            actual_df.schema["number"].metadata == expected_df.schema["number"].metadata
        )


def test_training_set_indexes_categories_without_udf(spark, capsys):
    TrainingSet(make_df(spark, generate_noisy_lines(50))).rows.select(
        *INDEX_COLUMNS
    ).explain()
    assert "UDF" not in capsys.readouterr().out

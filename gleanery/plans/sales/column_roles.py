"""Classify export columns by their values to suggest mappings for unrecognized headers."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count,
    lit,
    log,
    log1p,
    posexplode_outer,
    regexp_replace,
    replace,
    stddev_pop,
)

from gleanery.functions.expressions import constant
from gleanery.functions.text import normalize_whitespace
from gleanery.operators.staging import prevent_pushdown
from gleanery.plans.sales.config import CleaningConfig
from gleanery.plans.sales.exports import map_header_cells
from gleanery.sources.csv_files import parse_data_records, files_to_chunks

# Each pattern yields one feature: the fraction of a column's cells that match it.
_CELL_PATTERNS = {
    "date": r"\A\w{1,9}[-./ ]\d{1,2},?[-./ ]\d{1,4}\z",
    "amount": r"\A\D{0,5}+\d[\d.,' ]*(?<=[.,]\d\d\d? ?)\D{0,4}\z",
}


def extract_column_features(
    files: DataFrame, config: CleaningConfig, min_cells: int = 5
) -> DataFrame:
    """Return the header, configured role and `features` of each column with at least `min_cells` non-empty cells.

    Features are aggregated over all of a column's values and do not use its header or position.
    """
    records = parse_data_records(files_to_chunks(files), "received_at")
    cells = records.select(
        "source_file", "received_at", posexplode_outer("cells").alias("index", "cell")
    )
    non_empty_cells = prevent_pushdown(
        cells.withColumn("cell", normalize_whitespace("cell")), "cell"
    ).where("cell != ''")
    column_features = (
        non_empty_cells.groupBy(
            "source_file", "received_at", (col("index") + 1).alias("cell_no")
        )
        .agg(
            count("*").alias("cells"),
            array_to_vector(array(*_feature_aggregates(col("cell")))).alias("features"),
        )
        .where(col("cells") >= min_cells)
    )
    headers = map_header_cells(files, config).select(
        "source_file", "cell_no", "header", "canonical"
    )
    return column_features.join(headers, ["source_file", "cell_no"])


def train(column_features: DataFrame) -> PipelineModel | None:
    """Fit a random forest on the columns that have a configured role. Return None if there are none."""
    training_data = column_features.where("canonical is not null")
    if training_data.isEmpty():
        return None
    classifier = RandomForestClassifier(numTrees=20, maxDepth=7, seed=1)
    # handleInvalid="keep" adds an extra class, which lets the classifier train even on a single role.
    label_indexer = StringIndexer(
        inputCol="canonical", outputCol="label", handleInvalid="keep"
    )
    return Pipeline(stages=[label_indexer, classifier]).fit(training_data)


def predict_roles(model: PipelineModel | None, column_features: DataFrame) -> DataFrame:
    """Return each column's `predicted` role, with the predicted probability as `score`."""
    predicted = lit(None).cast("string")
    score = lit(None).cast("double")
    if model is not None:
        label_indexer, classifier = model.stages
        column_features = classifier.transform(column_features)
        predicted = constant(label_indexer.labels, "array<string>")[
            col("prediction").cast("int")
        ]
        score = array_max(vector_to_array(col("probability")))
    id_columns = ("source_file", "cell_no", "header", "canonical")
    return column_features.select(
        *id_columns, predicted.alias("predicted"), score.alias("score")
    )


def _feature_aggregates(cell: Column) -> list[Column]:
    length = F.length(cell)
    digit_count = length - F.length(regexp_replace(cell, r"\d+", ""))
    space_count = length - F.length(replace(cell, lit(" ")))
    metrics = [
        log(length),
        log1p(digit_count),
        log1p(space_count),
        digit_count / length,
    ]
    flags = [
        cell.contains("@"),
        digit_count == 0,
        *[cell.rlike(pattern) for pattern in _CELL_PATTERNS.values()],
    ]
    return [
        *[avg(flag.cast("double")) for flag in flags],
        *map(avg, metrics),
        *map(stddev_pop, metrics),
    ]

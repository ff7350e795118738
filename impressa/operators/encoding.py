"""Feature encoding for the click models as persistable MLlib stages.

Categories are learned from the fitting rows and sorted by code point, with
NULL as a category of its own placed last; a value not seen while fitting
encodes as all zeros in its block. The stages are plain MLlib transformers
(SQLTransformer, StringIndexerModel, OneHotEncoder, VectorAssembler), so an
encoding saves and loads with the model it feeds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impressa.schema import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from impressa.session import stored

# Stands for NULL among category labels; U+10FFFF sorts after every real label.
NULL_LABEL = "\U0010ffff\U0010ffff"
# Stands for the empty string, which MLlib cannot use as a category name; U+0001
# sorts where the empty string does, before every other real label.
EMPTY_LABEL = "\u0001"

#: Longest vocabulary, in characters over all columns, that is brought to the driver.
MAX_LABEL_CHARS = 50_000_000


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def fit_category_labels(df: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS) -> dict[str, list[str]]:
    """Sorted distinct labels of each column; NULL_LABEL last when NULLs occur.

    The labels are collected by a shuffle into a stored table. The encoder needs
    them on the driver, which takes them only if they have at most
    ``MAX_LABEL_CHARS`` characters in all.
    """
    pairs = F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("label")) for c in columns]))
    found = stored(df.select(pairs).distinct(), "category-labels")
    size = found.agg(F.sum(F.length("label"))).first()[0] or 0
    if size > MAX_LABEL_CHARS:
        raise ValueError(f"the categories have {size} characters, more than the {MAX_LABEL_CHARS} that a one-hot encoder may hold")
    rows = found.collect()
    labels = {}
    for c in columns:
        values = [r["label"] for r in rows if r["column"] == c]
        labels[c] = sorted(v for v in values if v is not None) + [NULL_LABEL] * (None in values)
    return labels


def category_stages(labels: dict[str, list[str]], columns: Sequence[str] = CATEGORICAL_COLUMNS) -> list:
    """Stages turning each categorical column into a one-hot vector ``<col>__onehot``."""
    fill = ", ".join(
        f"CASE WHEN {c} IS NULL THEN {_sql_string(NULL_LABEL)} WHEN {c} = '' THEN {_sql_string(EMPTY_LABEL)} "
        f"ELSE {c} END AS {c}__filled"
        for c in columns
    )
    stages: list = [SQLTransformer(statement=f"SELECT *, {fill} FROM __THIS__")]
    for c in columns:
        names = [EMPTY_LABEL if v == "" else v for v in labels[c]]
        stages.append(
            StringIndexerModel.from_labels(
                names, inputCol=f"{c}__filled", outputCol=f"{c}__index", handleInvalid="keep"
            )
        )
    # The indexer reserves index len(labels) for unseen values; dropping the
    # last slot makes an unseen value all zeros.
    stages.append(
        OneHotEncoder(
            inputCols=[f"{c}__index" for c in columns],
            outputCols=[f"{c}__onehot" for c in columns],
            dropLast=True,
            handleInvalid="error",
        )
    )
    return stages


def standardize_stage(df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> SQLTransformer:
    """A stage adding ``<col>__std`` = (x - mean) / population deviation (1 when it is 0).

    Means and deviations come from ``df`` in one aggregation and are kept
    in the stage's statement, so the scaling saves with the model.
    """
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__sd")]
    row = df.agg(*aggs).first()
    exprs = []
    for c in columns:
        mean = float(row[f"{c}__mean"] or 0.0)
        sd = row[f"{c}__sd"]
        sd = 1.0 if sd is None or sd == 0.0 else float(sd)
        exprs.append(f"(CAST({c} AS DOUBLE) - {mean!r}) / {sd!r} AS {c}__std")
    return SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")


def fit_tree_encoding(df: DataFrame, output: str = "features") -> PipelineModel:
    """One-hot blocks then the seven unscaled numerics, fitted on ``df``."""
    labels = fit_category_labels(df)
    stages = category_stages(labels) + [
        VectorAssembler(
            inputCols=[f"{c}__onehot" for c in CATEGORICAL_COLUMNS] + list(NUMERIC_COLUMNS),
            outputCol=output,
            handleInvalid="error",
        )
    ]
    return Pipeline(stages=stages).fit(df)


def fit_network_encoding(df: DataFrame, output: str = "features") -> PipelineModel:
    """One-hot blocks then the seven numerics standardized on ``df``."""
    labels = fit_category_labels(df)
    stages = category_stages(labels) + [
        standardize_stage(df),
        VectorAssembler(
            inputCols=[f"{c}__onehot" for c in CATEGORICAL_COLUMNS] + [f"{c}__std" for c in NUMERIC_COLUMNS],
            outputCol=output,
            handleInvalid="error",
        ),
    ]
    return Pipeline(stages=stages).fit(df)


def fit_onehot_encoding(df: DataFrame, output: str = "encoded") -> PipelineModel:
    """Only the concatenated one-hot blocks, fitted on ``df``."""
    labels = fit_category_labels(df)
    stages = category_stages(labels) + [
        VectorAssembler(inputCols=[f"{c}__onehot" for c in CATEGORICAL_COLUMNS], outputCol=output)
    ]
    return Pipeline(stages=stages).fit(df)


def encoded_columns(model: PipelineModel, df: DataFrame, keep: Sequence[str], vector: str, as_name: str) -> DataFrame:
    """Apply an encoding and return ``keep`` columns plus the vector as array<double>."""
    from pyspark.ml.functions import vector_to_array

    return model.transform(df).select(*keep, vector_to_array(F.col(vector)).alias(as_name))

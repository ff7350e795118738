"""Model invariants: trees, save/load, segmentation, silhouette and network gradients."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.types import IntegerType, StructField, StructType
from impressa.operators.cleaning import clean
from impressa.plans import  training
from impressa.plans.profiles import user_profiles


def _auc(rows):
    """Share of (click, no click) pairs that the score puts in order; ties count half."""
    clicked = np.array([r.click_probability for r in rows if r.clicked == 1])
    other = np.sort([r.click_probability for r in rows if r.clicked != 1])
    below, upto = np.searchsorted(other, clicked), np.searchsorted(other, clicked, side="right")
    return float((below + upto).mean() / 2 / len(other))


def test_tree_and_forest_rank_held_out_clicks(spark, data_root):
    tree = _auc(training.train_decision_tree(spark, f"{data_root}/sf0.01").collect())
    forest = _auc(training.train_random_forest(spark, f"{data_root}/sf0.01").collect())
    assert tree > 0.5 and forest > 0.5 and forest >= tree - 0.02

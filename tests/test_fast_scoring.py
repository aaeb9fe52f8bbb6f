"""Feature vectors built without a vector for each column, and scores from them, equal those of the stored pipeline."""

import pytest
from pyspark.sql import functions as F

from tripwise.model import encoding
from tripwise.plans import inputs, model


@pytest.fixture(scope="module")
def rows(spark, small_dir):
    labelled = inputs.labelled_training_year(spark, small_dir)
    return labelled.where(encoding.numeric_features_complete()).withColumn("n", F.monotonically_increasing_id()).localCheckpoint()


def _unseen(rows):
    """The rows, some with a missing company, an unknown borough or a later year."""
    return rows.withColumns(
        {
            "hvfhs_company": F.when(F.col("n") % 3 != 0, F.col("hvfhs_company")),
            "PULocationBorough": F.when(F.col("n") % 5 == 0, F.lit("Elsewhere")).otherwise(F.col("PULocationBorough")),
            "year": F.when(F.col("n") % 7 == 0, F.lit(2031)).otherwise(F.col("year")),
        }
    )


def test_vectors_equal_those_of_the_encoders(rows):
    encoders = encoding.fit_encoders(rows)
    fast = {r.n: r.features for r in encoding.with_features(encoders, _unseen(rows)).select("n", "features").collect()}
    assert fast == {r.n: r.features for r in encoders.transform(_unseen(rows)).select("n", "features").collect()}

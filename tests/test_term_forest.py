"""The forest over term weights learns from the terms that rows have, however large the vocabulary."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.linalg import SparseVector

from tidemark.operators import classify as K


def test_forest_learns_from_a_vast_vocabulary(spark, scratch_dir):
    """A row as wide as this vocabulary would take 4 GB."""
    # Made-up rows: place 900,000,000 + n % 3 tells the label, the others are noise.  One row in 50 has no terms.
    rows = []
    for n in range(600):
        terms = {n % 7: 1.0 + n % 2, 900_000_000 + n % 3: 2.0} if n % 50 else {}
        rows.append((n, int(n % 3 == 1 and n % 50 > 0), SparseVector(2**30, terms)))
    train = spark.createDataFrame(rows, ["record_id", "label", "features"])
    forest = K.tfidf_forest_pipeline(1).getStages()[-1]
    model = forest.fit(train)
    found = model.transform(train).select("label", "prediction", "probability").collect()
    assert all(r.prediction == r.label and abs(sum(r.probability) - 1) < 1e-9 for r in found)
    again = forest.fit(train.repartition(3))
    assert again.getOrDefault("terms") == model.getOrDefault("terms") and again.getOrDefault("shares") == model.getOrDefault("shares")
    K.save_model(PipelineModel([model]), f"{scratch_dir}/forest")
    assert K.load_model(f"{scratch_dir}/forest").transform(train).select("label", "prediction", "probability").collect() == found

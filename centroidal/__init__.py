"""centroidal: k-means clustering of numeric vector tables on Spark.

The package reads points from delimited text or any Spark table, checks them,
chooses seeds reproducibly, trains Lloyd's k-means for a fixed number of rounds
while keeping every round's model, merges partial cluster summaries, labels
points with their nearest centroid and writes models and labels as text or
Parquet.  Everything runs as DataFrame plans; only models (k rows) ever reach
the Spark driver.
"""

from centroidal.operators.model import Centroid, Model
from centroidal.plans.lloyd import fit, predict

__all__ = ["Centroid", "Model", "fit", "predict", "functions", "operators", "plans", "sources", "streaming"]

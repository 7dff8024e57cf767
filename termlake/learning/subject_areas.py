"""Cluster feeds into subject areas by the distribution of ontologies that their values match."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlake.checkpoints import measure
from termlake.operators.dominance import ontology_weights


def cluster_feeds(
    dictionary_df: DataFrame, num_clusters: int = 8, seed: int = 1
) -> DataFrame:
    """Return each feed's top-weighted ontology (``top_uri``) and a k-means ``cluster_no`` from its ontology shares."""
    weights = measure(
        ontology_weights(dictionary_df, ["feed_name"]),
        ontologies=F.collect_set("ontology_uri"),
    )
    feeds_df = weights.rows.groupBy("feed_name").agg(
        F.expr("min_by(ontology_uri, struct(-total_sum, ontology_uri)) AS top_uri"),
        F.expr(
            "map_from_entries(collect_list(struct(ontology_uri, total_sum))) AS sums"
        ),
        F.expr("sum(total_sum) AS total"),
    )
    if weights.is_empty:
        return feeds_df.selectExpr("feed_name", "top_uri", "0 AS cluster_no")
    shares = F.expr(
        "transform(ontologies, uri -> coalesce(try_divide(try_element_at(sums, uri), total), 0))"
    )
    features_df = feeds_df.withColumn(
        "ontologies", F.lit(sorted(weights.figures["ontologies"]))
    ).select("feed_name", "top_uri", array_to_vector(shares).alias("features"))
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=100, predictionCol="cluster_no"
    ).fit(features_df)
    return model.transform(features_df).drop("features")

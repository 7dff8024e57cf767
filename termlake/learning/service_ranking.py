"""Learn which ontology the matching service prefers when several match a text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termlake.checkpoints import measure, pin
from termlake.learning.holdout import is_held_out
from termlake.operators.ranking import top_n_per_group
from termlake.operators.spans import rank_ontologies, with_text_ids
from termlake.sources.call_logs import latest_successful_responses

# Features of a candidate ontology, derived only from the text and the catalog.
FEATURE_EXPRS = (
    "round(covered_words / total_words, 2)",
    "double(covered_words = max(covered_words) OVER (PARTITION BY text_id))",
    "double(match_type = 'PREF')",
)

REGULARIZATION = 0.001


@dataclass(frozen=True)
class ServiceRanker:
    """Linear ranker that scores candidates by a weighted sum of ``FEATURE_EXPRS`` plus a per-ontology bias.

    This is a Bradley-Terry model, fitted by logistic regression on the pairwise feature differences between the
    candidate the service selected and each one it rejected.
    """

    weights: list[float]
    liking: dict[str, float]

    @classmethod
    def fit(cls, candidates_df: DataFrame) -> ServiceRanker:
        """Fit on rows of ``text_id``, ``ontology_uri``, ``evidence`` and the selected ``service_uri``."""
        selected_df = candidates_df.filter("ontology_uri = service_uri").selectExpr(
            "text_id", "evidence AS chosen"
        )
        pairs = measure(
            candidates_df.filter("ontology_uri <> service_uri")
            .join(selected_df, "text_id")
            .groupBy(
                "service_uri",
                "ontology_uri",
                F.expr("zip_with(chosen, evidence, (a, b) -> a - b) AS lead"),
            )
            .count(),
            ontologies=F.array_union(
                F.collect_set("service_uri"), F.collect_set("ontology_uri")
            ),
        )
        if pairs.is_empty:
            return cls([1.0] * len(FEATURE_EXPRS), {})
        ontologies = sorted(pairs.figures["ontologies"])
        one_hot_diff_sql = "transform(ontologies, uri -> double(uri = service_uri) - double(uri = ontology_uri))"
        train_df = (
            pairs.rows.withColumn("ontologies", F.lit(ontologies))
            .withColumn("label", F.expr("explode(array(0, 1))"))
            .withColumn(
                "lead",
                F.expr(
                    f"transform(concat(lead, {one_hot_diff_sql}), x -> x * (2 * label - 1))"
                ),
            )
            .withColumn("features", array_to_vector(F.col("lead")))
        )
        estimator = LogisticRegression(
            weightCol="count",
            regParam=REGULARIZATION,
            fitIntercept=False,
            standardization=False,
            maxIter=40,
            tol=1e-4,
        )
        coefficients = estimator.fit(train_df).coefficients.toArray().tolist()
        return cls(
            coefficients[: len(FEATURE_EXPRS)],
            dict(zip(ontologies, coefficients[len(FEATURE_EXPRS) :])),
        )

    def score(self) -> Column:
        score = sum(
            F.get("evidence", i) * weight for i, weight in enumerate(self.weights)
        )
        if not self.liking:
            return score
        bias_map = F.map_from_arrays(
            F.lit(list(self.liking)), F.lit(list(self.liking.values()))
        )
        return score + F.coalesce(
            F.try_element_at(bias_map, "ontology_uri"), F.lit(0.0)
        )


def predict_service_choices(
    recommender_log_df: DataFrame, classes_df: DataFrame
) -> DataFrame:
    """Return the service's and the model's choice for each text with multiple candidates, including the service's."""
    responses_df = latest_successful_responses(recommender_log_df).filter(
        "service_uri IS NOT NULL"
    )
    texts_df = with_text_ids(
        responses_df.select(
            "input_text", "service_uri", is_held_out("input_text").alias("held_out")
        )
    )
    text_window = Window.partitionBy("text_id")
    is_rankable = (F.count("*").over(text_window) > 1) & F.expr(
        "bool_or(ontology_uri = service_uri)"
    ).over(text_window)
    candidates_df = pin(
        rank_ontologies(texts_df, "input_text", classes_df)
        .join(texts_df, "text_id")
        .withColumns(
            {"evidence": F.array(*map(F.expr, FEATURE_EXPRS)), "contested": is_rankable}
        )
        .filter("contested")
        .select(
            "text_id",
            "input_text",
            "held_out",
            "service_uri",
            "ontology_uri",
            "evidence",
        )
    )
    scored_df = candidates_df.withColumn(
        "score", ServiceRanker.fit(candidates_df.filter("NOT held_out")).score()
    )
    top_ranked_df = top_n_per_group(
        scored_df, ["text_id"], [F.desc("score"), "ontology_uri"]
    )
    return top_ranked_df.selectExpr(
        "input_text", "held_out", "service_uri", "ontology_uri AS predicted_uri"
    )

"""Call a remote matching service from the executors and log each call as a row."""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlake.operators.spreading import repartition_by_hash
from termlake.sources.http_calls import HttpClient
from termlake.sources.tables import (
    CLASS_RESPONSES,
    ONTOLOGY_RESPONSES,
    RECOMMENDER_RESPONSES,
    Table,
)

# Endpoint that recommends ontologies for an input text.
RECOMMENDER_PATH = "/recommender?input="

LINK_ORIGIN = r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?/*"


@dataclass(frozen=True)
class MatchingService:
    """Client for an HTTP recommender service. At most ``tasks * caller.connections`` requests are in flight.

    A call that exhausts its retries is logged with its last result and never fails the job. The returned
    DataFrames resend their requests on every evaluation, so materialize them before use.
    """

    base_url: str
    caller: HttpClient
    tasks: int = 8

    def __post_init__(self) -> None:
        if not self.caller.api_key or urlsplit(self.base_url).scheme not in (
            "http",
            "https",
        ):
            raise ValueError(
                "the matching service needs an http(s) address and an access key"
            )

    def recommend(self, texts_df: DataFrame) -> DataFrame:
        """Request recommendations for each row's ``input_text``."""
        endpoint = F.lit(self.base_url.rstrip("/") + RECOMMENDER_PATH)
        return self._call(
            texts_df,
            "input_text",
            F.concat(endpoint, F.url_encode("input_text")),
            RECOMMENDER_RESPONSES,
        )

    def fetch_classes(self, links_df: DataFrame) -> DataFrame:
        """Fetch the class document for each row's ``class_uri``."""
        return self._call(
            links_df, "class_uri", self._on_own_host("class_uri"), CLASS_RESPONSES
        )

    def fetch_ontologies(self, links_df: DataFrame) -> DataFrame:
        """Fetch the ontology document for each row's ``ontology_uri``."""
        return self._call(
            links_df,
            "ontology_uri",
            self._on_own_host("ontology_uri"),
            ONTOLOGY_RESPONSES,
        )

    def _on_own_host(self, link_col: str) -> Column:
        """Rewrite links to the configured host, so URLs from response bodies cannot leak the API key to another."""
        url_parts = urlsplit(self.base_url)
        return F.concat(
            F.lit(f"{url_parts.scheme}://{url_parts.netloc}/"),
            F.regexp_replace(link_col, LINK_ORIGIN, ""),
        )

    def _call(
        self, df: DataFrame, subject_col: str, url: Column, log_table: Table
    ) -> DataFrame:
        requests_df = repartition_by_hash(df, subject_col, tasks=self.tasks).select(
            F.col(subject_col).alias("subject"), url.alias("url")
        )
        return requests_df.mapInPandas(self.caller.log_calls, log_table.schema)

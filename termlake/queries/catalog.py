"""Queries over the ontology class catalog: labels, validation, refreshes and hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termlake.operators import catalog, hierarchy
from termlake.plans.maintenance import STORED_CLASSES, refresh_catalog
from termlake.queries import sql_parts as sql
from termlake.queries.inputs import ResearchLake
from termlake.sources.call_logs import class_documents
from termlake.sources.category import Category

_REFRESHED_CATALOG = f"""{sql.DOCUMENTS},
    fetched AS (
        SELECT class_uri, ontology_uri, pref_label, coalesce(synonyms, []) AS synonyms,
            coalesce(definitions, []) AS definitions
        FROM class_documents WHERE ontology_uri IS NOT NULL),
    stored AS (
        SELECT class_uri, ontology_uri, pref_label, coalesce(synonyms, []) AS synonyms,
            coalesce(definitions, []) AS definitions
        FROM ontology_classes),
    refreshed AS (SELECT * FROM fetched UNION ALL SELECT * FROM stored ANTI JOIN fetched USING (class_uri))"""


def term_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog as a lookup index, with one entry per preferred label and synonym."""
    return ResearchLake(spark, data_dir).index()


TERM_INDEX_SQL = f"""
WITH {sql.LABELS}
SELECT * FROM labels
"""


def catalog_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find errors in catalog classes that cause missing matches or descriptions."""
    lake = ResearchLake(spark, data_dir)
    return catalog.find_catalog_errors(lake.classes(), lake.ontologies())


CATALOG_VALIDATION_SQL = """
WITH entries AS (SELECT class_uri, unnest(synonyms) AS label FROM ontology_classes),
    labels AS (SELECT * FROM entries UNION ALL SELECT class_uri, pref_label FROM ontology_classes),
    parents AS (SELECT class_uri, unnest(parent_uris) AS parent FROM ontology_classes),
    faults AS (
        SELECT class_uri, 'no_pref_label' AS fault FROM ontology_classes WHERE coalesce(pref_label, '') = ''
        UNION SELECT class_uri, 'blank_synonym' FROM entries WHERE coalesce(label, '') = ''
        UNION SELECT class_uri, 'padded_label' FROM labels WHERE label LIKE ' %' OR label LIKE '% '
        UNION SELECT class_uri, 'repeated_label' FROM labels WHERE label <> '' GROUP BY class_uri, lower(label)
            HAVING count(*) > 1
        UNION SELECT class_uri, 'unknown_ontology' FROM ontology_classes ANTI JOIN ontologies USING (ontology_uri)
        UNION SELECT class_uri, 'unknown_parent' FROM parents
        WHERE parent NOT IN (SELECT class_uri FROM ontology_classes)
        UNION SELECT class_uri, 'own_parent' FROM parents WHERE parent = class_uri)
SELECT class_uri, fault, ontology_uri FROM faults JOIN ontology_classes USING (class_uri)
"""


def ambiguous_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels shared by multiple classes, where matching relies on a tie-breaker, with their stored frequency."""
    lake = ResearchLake(spark, data_dir)
    return catalog.find_ambiguous_labels(lake.classes(), lake.history())


AMBIGUOUS_LABELS_SQL = f"""
WITH {sql.LABELS}
SELECT *, (SELECT coalesce(sum(frequency), 0)::BIGINT FROM dictionary_history WHERE lower(field_value) = match_key)
    AS stored_frequency
FROM (SELECT match_key, count(DISTINCT class_uri) AS class_count, count(DISTINCT ontology_uri) AS ontology_count,
        count(*) FILTER (match_type = 'PREF') AS pref_count,
        first(class_uri ORDER BY {sql.LABEL_ORDER}) AS chosen_class_uri
    FROM labels GROUP BY match_key HAVING class_count > 1)
"""


def ontology_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labels shared by each pair of ontologies, which explains near ties for the dominant ontology."""
    return catalog.ontology_overlap(ResearchLake(spark, data_dir).classes())


ONTOLOGY_OVERLAP_SQL = f"""
WITH {sql.LABELS}, held AS (
    SELECT *, count(*) OVER (PARTITION BY ontology_uri) AS size
    FROM (SELECT DISTINCT ontology_uri, match_key FROM labels))
SELECT a.ontology_uri AS ontology_a, b.ontology_uri AS ontology_b, count(*) AS shared_labels, a.size AS a_labels,
    b.size AS b_labels, count(*) / (a.size + b.size - count(*)) AS similarity
FROM held a JOIN held b ON a.match_key = b.match_key AND a.ontology_uri < b.ontology_uri
GROUP BY a.ontology_uri, b.ontology_uri, a.size, b.size
"""


def catalog_refresh(
    spark: SparkSession, data_dir: str, category: Category | None = None
) -> DataFrame:
    """Store the catalog, upsert the latest logged class documents, and return each class with its ``change_kind``."""
    lake = ResearchLake(spark, data_dir)
    category = Category.given(spark, category)
    STORED_CLASSES.upsert(category, lake.classes())
    return refresh_catalog(category, lake.class_log()).drop("parent_uris")


CATALOG_REFRESH_SQL = f"""
WITH {_REFRESHED_CATALOG}
SELECT *, CASE WHEN class_uri NOT IN (SELECT class_uri FROM stored) THEN 'inserted'
    WHEN class_uri IN (SELECT class_uri FROM (FROM fetched EXCEPT FROM stored)) THEN 'updated'
    ELSE 'kept' END AS change_kind
FROM refreshed
"""


def catalog_refresh_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the specimen values whose match would change after a catalog refresh, and the batches to reprocess."""
    lake = ResearchLake(spark, data_dir)
    refreshed_df = catalog.upsert_class_documents(
        lake.classes(), class_documents(lake.class_log())
    )
    return catalog.refresh_impact(lake.feed("specimens"), lake.classes(), refreshed_df)


CATALOG_REFRESH_IMPACT_SQL = f"""
WITH {sql.SPECIMEN_CELLS}, {_REFRESHED_CATALOG}, {sql.LABELS}, {sql.label_ctes("refreshed", "new_")}
SELECT field_name, field_value, o.class_uri AS old_class_uri, o.match_type AS old_type, n.class_uri AS new_class_uri,
    n.match_type AS new_type, sum(frequency)::BIGINT AS frequency, count(*) AS batch_count,
    min(processing_dttm) AS first_dttm
FROM freq LEFT JOIN best o ON o.match_key = lower(field_value) LEFT JOIN new_best n ON n.match_key = lower(field_value)
WHERE o.class_uri IS DISTINCT FROM n.class_uri OR o.match_type IS DISTINCT FROM n.match_type GROUP BY ALL
"""


def class_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ancestors of each catalog class with their shortest-path distance."""
    return hierarchy.class_ancestors(ResearchLake(spark, data_dir).classes())


CLASS_ANCESTORS_SQL = f"""
WITH RECURSIVE {sql.LINEAGE},
    walks AS (
        SELECT class_uri, class_uri AS ancestor_uri, 0 AS distance, count(*) AS reachable FROM lineage
        GROUP BY class_uri
        UNION SELECT w.class_uri, s.parent_uri, distance + 1, reachable
        FROM walks w JOIN steps s ON s.class_uri = w.ancestor_uri WHERE distance < reachable)
SELECT class_uri, ancestor_uri, min(distance) AS distance FROM walks WHERE class_uri <> ancestor_uri GROUP BY ALL
"""


def concept_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched cells per specimen column and class, rolling the counts up to all ancestor classes."""
    lake = ResearchLake(spark, data_dir)
    return hierarchy.concept_rollup(lake.feed("specimens"), lake.classes())


CONCEPT_ROLLUP_SQL = f"""
WITH RECURSIVE {sql.SPECIMEN_CELLS}, {sql.MATCHED}, {sql.LINEAGE}
SELECT field_name, ancestor_uri AS class_uri, sum(if(l.class_uri = ancestor_uri, frequency, 0))::BIGINT AS direct_cells,
    sum(frequency)::BIGINT AS total_cells
FROM matched m JOIN lineage l ON l.class_uri = m.class_uri GROUP BY field_name, ancestor_uri
"""


def field_concept_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's semantic type: the most specific class that covers a majority of its matched values."""
    lake = ResearchLake(spark, data_dir)
    return hierarchy.field_concept_types(lake.history(), lake.classes())


FIELD_CONCEPT_TYPE_SQL = f"""
WITH RECURSIVE {sql.LABELS}, {sql.LINEAGE},
    classified AS (
        SELECT DISTINCT feed_name, field_name, field_value, class_uri
        FROM dictionary_history LEFT JOIN best ON match_key = lower(field_value)),
    fields AS (SELECT feed_name, field_name, count(class_uri) AS matched_values FROM classified GROUP BY ALL),
    covers AS (
        SELECT feed_name, field_name, ancestor_uri, count(*) AS covered_values
        FROM classified JOIN lineage USING (class_uri) GROUP BY ALL),
    depths AS (SELECT class_uri AS uri, count(*) AS depth FROM lineage GROUP BY ALL),
    narrowest AS (
        SELECT c.* FROM covers c JOIN fields USING (feed_name, field_name) JOIN depths ON uri = ancestor_uri
        WHERE 2 * covered_values > matched_values
        QUALIFY row_number() OVER (PARTITION BY feed_name, field_name ORDER BY depth DESC, uri) = 1)
SELECT feed_name, field_name, matched_values, ancestor_uri AS class_uri, covered_values
FROM fields LEFT JOIN narrowest USING (feed_name, field_name)
"""


def synonym_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of classes that share labels across all ontologies. Each may be a single concept."""
    return hierarchy.synonym_clusters(ResearchLake(spark, data_dir).classes())


SYNONYM_CLUSTERS_SQL = f"""
WITH RECURSIVE {sql.LABELS},
    links AS (SELECT DISTINCT a.class_uri AS here, b.class_uri AS there FROM labels a JOIN labels b USING (match_key)),
    reached AS (
        SELECT class_uri, class_uri AS origin FROM ontology_classes
        UNION SELECT there, origin FROM reached JOIN links ON here = class_uri WHERE origin < there),
    members AS (SELECT class_uri, min(origin) AS cluster_uri FROM reached GROUP BY ALL)
SELECT class_uri, cluster_uri, count(*) OVER (PARTITION BY cluster_uri) AS cluster_size,
    count(DISTINCT ontology_uri) OVER (PARTITION BY cluster_uri) AS ontology_count
FROM members JOIN ontology_classes USING (class_uri)
"""

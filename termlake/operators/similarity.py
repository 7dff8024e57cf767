"""Exact set similarity join for finding columns in other feeds that contain the same terms.

Several optimizations avoid an all-pairs comparison:

* Equivalent columns (same term count and same cross-feed terms) are grouped into one *profile*, so a
  code list used by a third of the lake is compared only once.
* Profiles are joined only on their rarest terms, and only if their sizes and the term's positions allow
  them to reach the threshold (prefix and positional filtering; Xiao, Wang, Lin and Yu, 2008).
* Each profile's pairs with the highest upper bounds are verified first. The remaining pairs are verified only if
  they could still enter the top matches of one of its columns.
* Only the first few columns of each profile can be among another column's top matches.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termlake.checkpoints import MaterializedFrame, measure, pin
from termlake.functions.text import match_key
from termlake.operators.dominance import FEED_FIELD_KEY
from termlake.operators.joins import join_lookup
from termlake.operators.ranking import top_n_per_group

BANDS_PER_RARITY = 1024


def similar_fields(
    dictionary: DataFrame, min_similarity: float = 0.5, top_n: int = 3
) -> DataFrame:
    """Return each column's ``top_n`` matches in other feeds, by Jaccard similarity of their lowercased labels."""
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    terms = pin(_column_terms(dictionary))
    columns = pin(_with_profile_hash(terms))
    top_columns = pin(
        _top_candidates_per_profile(
            columns, "feed_name", list(FEED_FIELD_KEY), top_n, rank="leader_no"
        )
    )
    representatives = top_columns.filter("leader_no = 1")

    profile_terms = join_lookup(
        terms.filter("shareable"), representatives.drop("leader_no"), FEED_FIELD_KEY
    )
    profile_terms = measure(_with_suffix_counts(profile_terms))
    candidates = pin(_candidate_pairs(profile_terms, Fraction(str(min_similarity))))
    self_pairs = representatives.selectExpr(
        "profile", "profile", "shareable_terms", "2 * size"
    )

    def select_top_matches(overlaps: DataFrame) -> DataFrame:
        scored_pairs = (
            overlaps.selectExpr(
                "stack(2, a, b, b, a) AS (profile, other)", "shared_terms", "sizes"
            )
            .union(self_pairs)
            .withColumn("similarity", F.expr("shared_terms / (sizes - shared_terms)"))
            .filter(F.col("similarity") >= min_similarity)
        )
        order_by = [F.desc("similarity"), "other_feed", "other_field"]
        others = top_columns.selectExpr(
            "profile AS other", "feed_name AS other_feed", "field_name AS other_field"
        )
        profile_matches = _top_candidates_per_profile(
            join_lookup(scored_pairs, others, ["other"], costly=True),
            "other_feed",
            order_by,
            top_n,
        )
        matches = join_lookup(columns, profile_matches, ["profile"]).filter(
            "feed_name <> other_feed"
        )
        return top_n_per_group(matches, FEED_FIELD_KEY, order_by, top_n, "partner_rank")

    pairs_by_profile = candidates.selectExpr("*", "explode(array(a, b)) AS profile")
    top_pairs = top_n_per_group(
        pairs_by_profile, ["profile"], [F.desc("at_most"), "a", "b"], 2 * top_n
    )
    verified = pin(_count_shared_terms(top_pairs, profile_terms))
    lower_bounds = _similarity_lower_bounds(
        columns, select_top_matches(verified).filter(F.col("partner_rank") == top_n)
    )
    viable_pairs = join_lookup(pairs_by_profile, lower_bounds, ["profile"]).filter(
        "at_most >= floor"
    )
    unverified = viable_pairs.join(verified, ["a", "b"], "left_anti")
    return select_top_matches(
        verified.union(_count_shared_terms(unverified, profile_terms))
    ).select(
        *FEED_FIELD_KEY,
        "partner_rank",
        "other_feed",
        "other_field",
        "shared_terms",
        "similarity",
    )


def _similarity_lower_bounds(columns: DataFrame, nth_matches: DataFrame) -> DataFrame:
    """Return the lowest Nth-best similarity among each profile's columns, or 0 if any has fewer than N matches."""
    column_bounds = columns.join(
        nth_matches.select(*FEED_FIELD_KEY, "similarity"), list(FEED_FIELD_KEY), "left"
    )
    return column_bounds.groupBy("profile").agg(
        F.expr("min(coalesce(similarity, 0)) AS floor")
    )


def _column_terms(dictionary: DataFrame) -> DataFrame:
    """Return each column's distinct terms, with the term's column count (``holders``) and whether it spans feeds."""
    terms = dictionary.select(
        *FEED_FIELD_KEY, match_key("preferred_label").alias("term")
    ).distinct()
    term_stats = terms.groupBy("term").agg(
        F.count("*").alias("holders"),
        F.expr("min(feed_name) <> max(feed_name) AS shareable"),
    )
    return join_lookup(terms, term_stats, ["term"])


def _with_profile_hash(terms: DataFrame) -> DataFrame:
    """Build each column's ``profile`` from its size and a 128-bit hash of its cross-feed terms, without collecting them."""
    hashes = ", ".join(
        f"bit_xor(if(shareable, xxhash64({seed}, term), 0))" for seed in (1, 2)
    )
    return terms.groupBy(*FEED_FIELD_KEY).agg(
        F.expr(f"concat_ws('/', count(*), {hashes}) AS profile"),
        F.expr("count(*) AS size"),
        F.expr("count_if(shareable) AS shareable_terms"),
    )


def _top_candidates_per_profile(
    df: DataFrame, feed_col: str, order_by: list, top_n: int, rank: str | None = None
) -> DataFrame:
    """Keep enough rows per profile to still select the ``top_n`` after excluding any single feed."""
    return top_n_per_group(
        top_n_per_group(df, ["profile", feed_col], order_by, top_n),
        ["profile"],
        order_by,
        2 * top_n,
        rank,
    )


def _with_suffix_counts(terms: DataFrame) -> DataFrame:
    """Bucket terms into bands, rarest first, and add ``rest``: the profile's term count in this and later bands.

    There are few bands, so even a very large column's terms are counted in parallel and never sorted.
    """
    band_expr = f"floor(4 * log2(holders)) * {BANDS_PER_RARITY} + pmod(xxhash64(term), {BANDS_PER_RARITY}) AS band"
    banded = terms.selectExpr("term", "profile", "size", band_expr)
    suffix_window = Window.partitionBy("profile").orderBy(F.desc("band"))
    suffix_counts = (
        banded.groupBy("profile", "band")
        .count()
        .withColumn("rest", F.sum("count").over(suffix_window))
    )
    return banded.join(suffix_counts, ["profile", "band"]).select(
        "term", "profile", "size", "rest"
    )


def _candidate_pairs(terms: MaterializedFrame, threshold: Fraction) -> DataFrame:
    """Return profile pairs that may reach the threshold, with summed ``sizes`` and a similarity bound ``at_most``.

    For a term in the first band that two profiles share, their overlap is at most the smaller of its two suffix
    counts. ``a`` is the smaller profile, which must share more of its terms and so has a shorter prefix than ``b``.
    """
    p, q = threshold.numerator, threshold.denominator
    a_prefixes = terms.rows.filter(f"rest * {p + q} >= size * {2 * p}").toDF(
        "term", "a", "a_size", "a_rest"
    )
    b_prefixes = terms.rows.filter(f"rest * {q} >= size * {p}").toDF(
        "term", "b", "b_size", "b_rest"
    )
    return (
        join_lookup(b_prefixes, terms.narrowed(a_prefixes), ["term"])
        .filter("a_size < b_size OR (a_size = b_size AND a < b)")
        .filter(f"least(a_rest, b_rest) * {p + q} >= (a_size + b_size) * {p}")
        .groupBy("a", "b", F.expr("a_size + b_size AS sizes"))
        .agg(F.expr("max(least(a_rest, b_rest)) AS rest"))
        .selectExpr("a", "b", "sizes", "rest / (sizes - rest) AS at_most")
    )


def _count_shared_terms(pairs: DataFrame, terms: MaterializedFrame) -> DataFrame:
    """Count the ``shared_terms`` of each distinct profile pair."""
    profile_terms = terms.narrowed(terms.rows.select("profile", "term"))
    pairs = pairs.select("a", "b", "sizes").distinct()
    a_terms = join_lookup(pairs, profile_terms.renamed(profile="a"), ["a"], costly=True)
    shared_terms = join_lookup(
        a_terms, profile_terms.renamed(profile="b"), ["b", "term"], "left_semi"
    )
    return shared_terms.groupBy("a", "b", "sizes").agg(
        F.count("*").alias("shared_terms")
    )

"""Entity resolution jobs for learners and institutions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.matching.aliases import build_alias_groups
from rollbook.matching.institutions import build_institution_clusters
from rollbook.matching.learners import find_fuzzy_name_matches, resolve_identifiers
from rollbook.sources.dataset import Dataset


def resolve_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve free-text identifiers in scores, activity and feedback to learner IDs where unambiguous."""
    data = Dataset(spark, data_dir)
    return resolve_identifiers(
        [data.scores, data.activity, data.feedback], data.identity_map
    )


def fuzzy_match_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate learners at edit distance 1 from unmatched names in scores and activity."""
    data = Dataset(spark, data_dir)
    return find_fuzzy_name_matches([data.scores, data.activity], data.identity_map)


def link_learner_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the emails and usernames from all score sheets by person."""
    data = Dataset(spark, data_dir)
    return build_alias_groups(data.exports, data.identity_map)


def cluster_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each institution name variant to the canonical name of its cluster."""
    return build_institution_clusters(Dataset(spark, data_dir).registrations)

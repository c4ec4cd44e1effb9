"""Queries on course history and relationships between courses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring

from courseloom.models import similarity, subjects, topics
from courseloom.reports import history, identity, prerequisites, search
from courseloom.sources.tables import read_table


def description_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions of each course's description across terms."""
    return history.description_history(read_table(spark, data_dir, "course_desc"))


def course_offering_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report in which seasons and how regularly each course is offered."""
    return history.course_offering_patterns(read_table(spark, data_dir, "enrollment"))


def course_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the keyword index of each term's titles and descriptions."""
    return search.course_search_index(
        read_table(spark, data_dir, "enrollment"),
        read_table(spark, data_dir, "course_desc"),
    )


def prerequisite_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the prerequisites in each description, and flag whether the catalog lists them."""
    return prerequisites.prerequisite_edges(read_table(spark, data_dir, "course_desc"))


def prerequisite_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each prerequisite of a scheduled course was last offered."""
    return prerequisites.prerequisite_availability(
        read_table(spark, data_dir, "enrollment"),
        read_table(spark, data_dir, "course_desc"),
    )


def prerequisite_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each course's direct and indirect prerequisites (the transitive closure)."""
    return prerequisites.prerequisite_closure(
        read_table(spark, data_dir, "course_desc")
    )


def prerequisite_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length of each course's longest prerequisite chain, and detect cycles."""
    return prerequisites.prerequisite_levels(read_table(spark, data_dir, "course_desc"))


def cross_listing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the groups of course codes that are taught as one class."""
    return identity.cross_listing_groups(read_table(spark, data_dir, "enrollment"))


def declared_cross_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cross-listings declared in descriptions, and flag whether each is reciprocal."""
    return identity.declared_cross_listings(read_table(spark, data_dir, "course_desc"))


def course_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each course through renumberings to its original number."""
    return identity.course_lineage(read_table(spark, data_dir, "course_desc"))


def similar_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of courses with similar descriptions within each site."""
    return similarity.find_similar_courses(read_table(spark, data_dir, "course_desc"))


def suggest_course_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest subjects for the courses whose number has 0 or 1 as its third character.

    This holds out about a fifth of every subject as a test set for evaluating the suggestions.
    """
    is_holdout = substring("number", 3, 1).isin("0", "1")
    return subjects.suggest_course_subject(
        read_table(spark, data_dir, "course_desc"), is_holdout
    )


def course_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the courses of all sites into twenty topics."""
    return topics.assign_course_topics(read_table(spark, data_dir, "course_desc"))

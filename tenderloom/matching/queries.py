"""Entity matching and network analysis queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tenderloom.matching import double_awards, firms, network
from tenderloom.sources.tables import read_rows


def canonical_party_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent name of each buyer and supplier, alongside the first-seen name used by the models."""
    return firms.get_most_frequent_names(read_rows(spark, data_dir))


def resolve_supplier_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve supplier entries to firms, tolerating renames, spelling variants and missing or mistyped tax numbers."""
    return firms.resolve_identities(read_rows(spark, data_dir))


def similar_supplier_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return near-duplicate supplier names as merge candidates."""
    return firms.find_similar_names(read_rows(spark, data_dir))


def double_published_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return awards published twice under different ids, which deduplication by id misses."""
    return double_awards.find_duplicate_publications(read_rows(spark, data_dir))


def consortium_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of suppliers connected directly or transitively by jointly won contracts."""
    return network.find_consortia(read_rows(spark, data_dir))


def award_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PageRank centrality of each buyer and supplier in the award network."""
    return network.compute_centrality(read_rows(spark, data_dir))

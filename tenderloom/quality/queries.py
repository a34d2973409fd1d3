"""Data quality reports for the extract and the pending export in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tenderloom.plans.model import STAR
from tenderloom.plans.star import build_star
from tenderloom.quality import constraints, design, losses, normal_form
from tenderloom.quality.profile import profile
from tenderloom.quality.validation import violations
from tenderloom.sources.tables import read_rows, read_rows_repartitioned, read_table


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source column for missing values, cardinality, likely type and non-atomic values."""
    return profile(read_rows(spark, data_dir))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate primary keys in the export and whether their rows conflict."""
    return constraints.find_key_conflicts(
        _read_well_formed_export(spark, data_dir), STAR
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each required column of the export."""
    return constraints.count_nulls(_read_well_formed_export(spark, data_dir), STAR)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values in the export that have no matching parent row."""
    return constraints.find_orphans(_read_well_formed_export(spark, data_dir), STAR)


def star_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the constraints that a star schema built from the raw extract would violate on import."""
    return violations(build_star(read_rows(spark, data_dir)), STAR)


def check_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that violate a functional dependency assumed by the models."""
    return design.find_violated_dependencies(read_rows(spark, data_dir))


def relationship_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify contract relationships to buyers, CPV codes, suppliers and places as 1:1, N:1, 1:N or M:N."""
    return design.compute_contract_cardinalities(
        read_rows_repartitioned(spark, data_dir)
    )


def discover_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the approximate functional dependency for each ordered pair of descriptive columns."""
    return design.score_pairwise_dependencies(read_rows(spark, data_dir))


def propose_normal_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a lossless 3NF decomposition of the extract from its inferred keys and dependencies."""
    return normal_form.describe_proposal(
        normal_form.propose_normalization(read_rows_repartitioned(spark, data_dir))
    )


def star_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the input and in each star table, and how many come only from discarded duplicates."""
    return losses.count_table_rows(read_rows(spark, data_dir))


def duplicate_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which duplicate IDs are exact copies and which lose data when deduplicated to their first row."""
    return losses.find_duplicate_ids(read_rows(spark, data_dir))


def star_supplier_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the contract count and value lost per supplier because the star schema links only the first one listed."""
    return losses.find_unlinked_suppliers(read_rows(spark, data_dir))


def _read_well_formed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "import_rows").filter(
        constraints.matches_layout(STAR)
    )

"""Propose third normal form (3NF) tables for an extract based on the dependencies in its data."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderloom.functions.text import code_of, list_items, name_of
from tenderloom.layout import LEVEL_DELIMITER, PLACE_LEVELS, SOURCE_COLUMNS
from tenderloom.operators.decomposition import Decomposition, decompose
from tenderloom.operators.discovery import find_structure
from tenderloom.plans.contracts import split_contracts_and_rejects
from tenderloom.session import run_concurrently


class NormalizationProposal(NamedTuple):
    """The decomposition of each 1NF table and the rejected rows. Together they preserve every source value."""

    decompositions: dict[str, Decomposition]
    rejects: DataFrame


def to_first_normal_form(contracts_df: DataFrame) -> dict[str, DataFrame]:
    """Split composite contract columns and explode each list column into its own table. No text is dropped."""

    def explode_list(column: str) -> DataFrame:
        return contracts_df.select(
            "idcontrato",
            F.posexplode(list_items(column)).alias("list_position", "item"),
        )

    contract_columns = {
        "idadjudicante": code_of("adjudicante"),
        "nomeadjudicante": name_of("adjudicante"),
        "codigocpv": code_of("cpv"),
        "descricaocpv": name_of("cpv"),
    }
    supplier_columns = {
        "idadjudicatario": code_of("item"),
        "nomeadjudicatario": name_of("item"),
    }
    levels = F.split("item", LEVEL_DELIMITER, len(PLACE_LEVELS))
    place_columns = {
        level: F.get(levels, depth) for depth, level in enumerate(PLACE_LEVELS)
    }
    return {
        "contract": contracts_df.withColumns(contract_columns).drop(
            "adjudicante", "cpv", "adjudicatarios", "localexecucao"
        ),
        "contract_supplier": explode_list("adjudicatarios")
        .withColumns(supplier_columns)
        .drop("item"),
        "contract_place": explode_list("localexecucao")
        .withColumns(place_columns)
        .drop("item"),
    }


def propose_normalization(
    df: DataFrame, tolerance: float = 0.25
) -> NormalizationProposal:
    """Convert contracts to first normal form, then decompose each table by its inferred functional dependencies."""
    contracts_df, rejects_df = split_contracts_and_rejects(
        df.select("src_ord", *SOURCE_COLUMNS)
    )
    relations = to_first_normal_form(contracts_df.drop("src_ord"))

    def normalize(relation_df: DataFrame) -> Decomposition:
        return decompose(relation_df, find_structure(relation_df, tolerance))

    decompositions = run_concurrently(df.sparkSession, normalize, relations.values())
    return NormalizationProposal(
        dict(zip(relations, decompositions, strict=True)), rejects_df
    )


def describe_proposal(proposal: NormalizationProposal) -> DataFrame:
    """Return one row per proposed table with its name, `role`, source table (`split_from`), columns and `row_count`."""

    def summarize_table(
        name: str, role: str, source: str, key_columns: Sequence[str], df: DataFrame
    ) -> DataFrame:
        return df.agg(
            F.lit(name).alias("table_name"),
            F.lit(role).alias("role"),
            F.lit(source).alias("split_from"),
            F.lit(",".join(key_columns)).alias("key_columns"),
            F.lit(
                ",".join(column for column in df.columns if column not in key_columns)
            ).alias("other_columns"),
            F.count("*").alias("row_count"),
        )

    summaries = [
        summarize_table(
            "rejected_rows", "rejects", "extract", ["src_ord"], proposal.rejects
        )
    ]
    for source, decomposition in proposal.decompositions.items():
        summaries.append(
            summarize_table(
                source, "core", source, decomposition.key, decomposition.core
            )
        )
        for split in decomposition.splits:
            name = f"{source}_by_{'_'.join(split.determinant)}"
            summaries.append(
                summarize_table(
                    name, "lookup", source, split.determinant, split.members
                )
            )
            summaries.append(
                summarize_table(
                    f"{name}_exceptions",
                    "exceptions",
                    source,
                    decomposition.key,
                    split.exceptions,
                )
            )
    return reduce(DataFrame.union, summaries)

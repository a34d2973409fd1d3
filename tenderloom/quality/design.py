"""Check the functional dependencies and cardinalities that the table models assume."""

from itertools import chain, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderloom.functions.text import (
    ColumnOrName,
    blank_to_null,
    code_of,
    list_items,
    listed_codes,
    name_of,
)
from tenderloom.operators.dependencies import (
    Dependency,
    compute_cardinalities,
    find_dependency_violations,
    score_dependencies,
)
from tenderloom.plans.contracts import (
    get_attribute,
    contracts,
    select_rows_with_valid_id,
)

DESCRIPTIVE_COLUMNS = (
    "tipocontrato",
    "tipoprocedimento",
    "adjudicante",
    "adjudicatarios",
    "cpv",
    "localexecucao",
    "fundamentacao",
    "procedimentocentralizado",
    "descracordoquadro",
)


def find_violated_dependencies(df: DataFrame) -> DataFrame:
    """Find codes with multiple names, places with multiple parents, and contract types with multiple procedures."""

    def parse_code(column: ColumnOrName) -> Column:
        return blank_to_null(code_of(column))

    def parse_name(column: ColumnOrName) -> Column:
        return blank_to_null(name_of(column))

    dependencies = {
        "buyer_name": (
            F.array(parse_code("adjudicante")),
            F.array(parse_name("adjudicante")),
        ),
        "cpv_description": (F.array(parse_code("cpv")), F.array(parse_name("cpv"))),
        "supplier_name": (
            F.transform("supplier_items", parse_code),
            F.transform("supplier_items", parse_name),
        ),
        "district_country": (F.col("places.distrito"), F.col("places.pais")),
        "municipality_district": (F.col("places.concelho"), F.col("places.distrito")),
        "type_procedure": (
            F.array(blank_to_null("tipocontrato")),
            F.array(blank_to_null("tipoprocedimento")),
        ),
    }
    # Pre-aggregate so each distinct value is parsed once. Columns outside a row's grouping set are null.
    grouping_sets = [
        ["adjudicante"],
        ["cpv"],
        ["adjudicatarios"],
        ["localexecucao"],
        ["tipocontrato", "tipoprocedimento"],
    ]
    columns = list(chain(*grouping_sets))
    value_counts = contracts(df, *columns).groupingSets(grouping_sets, *columns).count()
    parsed_df = value_counts.select(
        "*",
        get_attribute("places"),
        list_items("adjudicatarios").alias("supplier_items"),
    )
    return find_dependency_violations(
        parsed_df, dependencies, weight="count"
    ).withColumnRenamed("row_count", "contracts")


def compute_contract_cardinalities(df: DataFrame) -> DataFrame:
    """Compute the cardinality of contracts to buyers, CPV codes, suppliers and places, including republished rows."""
    relationships = {
        "buyer": F.array(code_of("adjudicante")),
        "cpv": F.array(code_of("cpv")),
        "supplier": listed_codes("adjudicatarios"),
        "place": list_items("localexecucao"),
    }
    valid_df = select_rows_with_valid_id(
        df, "adjudicante", "cpv", "adjudicatarios", "localexecucao"
    )
    cardinalities = compute_cardinalities(valid_df, "idcontrato", relationships)
    return cardinalities.withColumnsRenamed(
        {"owners": "contracts", "max_owners": "max_contracts"}
    )


def score_pairwise_dependencies(df: DataFrame) -> DataFrame:
    """Score the approximate functional dependency for each ordered pair of descriptive contract columns."""
    attributes_df = (
        contracts(df, *DESCRIPTIVE_COLUMNS).select(*DESCRIPTIVE_COLUMNS).fillna("")
    )
    candidates = [
        Dependency((left,), right)
        for left, right in permutations(DESCRIPTIVE_COLUMNS, 2)
    ]
    scores = score_dependencies(attributes_df, candidates).withColumn(
        "left_column", F.get("left_columns", 0)
    )
    return scores.select(
        "left_column",
        "right_column",
        "left_values",
        "violating_values",
        "violating_rows",
    )

"""Deduplicated contracts for reporting: one row per valid id, with typed attributes under English names."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderloom.functions.text import (
    blank_to_null,
    code_of,
    hierarchy_pieces,
    list_items,
    listed_codes,
    null_to_blank,
)
from tenderloom.functions.values import (
    as_date,
    as_flag,
    as_price,
    as_whole_number,
    division_of,
    is_contract_id,
)
from tenderloom.layout import PLACE_LEVELS
from tenderloom.operators.first_rows import keep_first, flag_duplicates
from tenderloom.storage.scratch import stage

# With this many source columns or more, a row is much larger than its id, so a separate pass over the ids pays off.
_WIDE_ROW_THRESHOLD = 5


def _parse_places() -> Column:
    """Parse a contract's distinct places in list order. Empty levels become null; all-null places are dropped."""

    def to_place_struct(parts: Column) -> Column:
        return F.struct(
            *(
                blank_to_null(F.get(parts, depth)).alias(name)
                for depth, name in enumerate(PLACE_LEVELS)
            )
        )

    places = F.transform(
        F.transform(list_items("localexecucao"), hierarchy_pieces), to_place_struct
    )
    non_empty_places = F.filter(
        places,
        lambda place: F.coalesce(*(place[name] for name in PLACE_LEVELS)).isNotNull(),
    )
    return F.array_distinct(non_empty_places)


_ATTRIBUTES: dict[str, Callable[[], Column]] = {
    "buyer": lambda: blank_to_null(code_of("adjudicante")),
    "suppliers": lambda: listed_codes("adjudicatarios"),
    "procedure": lambda: null_to_blank("tipoprocedimento"),
    "division": lambda: division_of("cpv"),
    "published_on": lambda: as_date("datapublicacao"),
    "signed_on": lambda: as_date("datacelebracaocontrato"),
    "price": lambda: as_price("precocontratual"),
    "duration": lambda: as_whole_number("prazoexecucao"),
    "centralised": lambda: as_flag("procedimentocentralizado"),
    "places": _parse_places,
}


def get_attribute(name: str) -> Column:
    """Return a source column or a derived attribute by name.

    The derived attributes are `buyer` and `suppliers` (tax numbers), `procedure`, `division`, `published_on`,
    `signed_on`, `price`, `duration`, `centralised` and `places`.
    """
    return _ATTRIBUTES[name]().alias(name) if name in _ATTRIBUTES else F.col(name)


def explode_places(df: DataFrame) -> DataFrame:
    """Explode each row's distinct `places` into one row per place, with its `list_position` and three levels."""
    parsed_df = df.select("*", get_attribute("places"))
    # An inner explode would make Spark add a filter that parses the places a second time.
    exploded_df = parsed_df.select(
        "*", F.posexplode_outer("places").alias("list_position", "place")
    )
    return exploded_df.filter(F.isnotnull("list_position")).select(
        *parsed_df.columns, "list_position", "place.*"
    )


def select_rows_with_valid_id(df: DataFrame, *attributes: str) -> DataFrame:
    """Select `idcontrato`, `src_ord` and the given attributes from rows with a valid id, including duplicates."""
    attribute_cols = (
        get_attribute(name) for name in attributes if name != "idcontrato"
    )
    return df.filter(is_contract_id("idcontrato")).select(
        "idcontrato", "src_ord", *attribute_cols
    )


def contracts(df: DataFrame, *attributes: str) -> DataFrame:
    """Return the first row in file order for each valid id, with `idcontrato`, `src_ord` and the given attributes.

    Attributes are derived before the shuffle, so a few compact values are shuffled instead of the source text.
    When many source columns are requested, only rows with duplicate ids are shuffled.
    """
    source_cols = set(attributes) - {"idcontrato", *_ATTRIBUTES}
    return keep_first(
        select_rows_with_valid_id(df, *attributes),
        ["idcontrato"],
        ["src_ord"],
        wide=len(source_cols) >= _WIDE_ROW_THRESHOLD,
    )


def split_contracts_and_rejects(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split full rows into valid contracts and rejects, which get a `reason` of 'unusable_id' or 'repeated_id'."""
    reason = F.when(~is_contract_id("idcontrato"), "unusable_id").when(
        F.col("is_repeat"), "repeated_id"
    )
    flagged_df = stage(
        flag_duplicates(df, ["idcontrato"], "src_ord").select(
            *df.columns, reason.alias("reason")
        )
    )
    return flagged_df.filter(F.isnull("reason")).drop("reason"), flagged_df.filter(
        F.isnotnull("reason")
    )

"""Pure-Python reference implementation of the star schema, used to validate the Spark jobs."""

from tenderloom.layout import SOURCE_COLUMNS
from tenderloom.plans.model import FACT


def split_code_and_name(value):
    code, delimiter, name = value.partition(" - ")
    return code, name if delimiter else None


def split_location_levels(location):
    return tuple([*location.split(", "), None, None][:3])


def build_reference_star_schema(rows):
    """Build the eight star schema tables from extract rows given in file order."""
    facts = {}
    buyers = {}
    categories = {}
    suppliers = {}
    contract_suppliers = set()
    locations = {}
    contract_types = {}
    legal_bases = {}
    for source_row in rows:
        row = {name: source_row[name] or "" for name in SOURCE_COLUMNS}
        contract_id = (
            "nan" if source_row["idcontrato"] is None else source_row["idcontrato"]
        )
        buyer, category, supplier = (
            split_code_and_name(row[name])
            for name in ("adjudicante", "cpv", "adjudicatarios")
        )
        buyers.setdefault(*buyer)
        categories.setdefault(*category)
        if supplier[0]:
            suppliers.setdefault(*supplier)
            contract_suppliers.add((contract_id, supplier[0]))
        surrogate_keys = (
            locations.setdefault(
                split_location_levels(row["localexecucao"]), len(locations) + 1
            ),
            contract_types.setdefault(
                (row["tipocontrato"], row["tipoprocedimento"]), len(contract_types) + 1
            ),
            legal_bases.setdefault((row["fundamentacao"],), len(legal_bases) + 1),
        )
        facts.setdefault(
            contract_id,
            (
                contract_id,
                *(row[name] for name in FACT.columns[1:8]),
                buyer[0],
                category[0],
                *surrogate_keys,
            ),
        )
    return {
        "T_FATO_CONTRATO": list(facts.values()),
        "T_ADJUDICANTE": list(buyers.items()),
        "T_CPV": list(categories.items()),
        "T_ADJUDICATARIO": list(suppliers.items()),
        "T_CONTRATO_ADJUDICATARIO": list(contract_suppliers),
        "T_LOCALIZACAO": [(key, *attributes) for attributes, key in locations.items()],
        "T_TIPO_CONTRATO": [
            (key, *attributes) for attributes, key in contract_types.items()
        ],
        "T_FUNDAMENTACAO": [
            (key, *attributes) for attributes, key in legal_bases.items()
        ],
    }

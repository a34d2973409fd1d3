"""Table definitions for the star and 3NF models, shared by the builders, constraint checks and importer."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from tenderloom.functions.values import PRICE_TYPE
from tenderloom.layout import PLACE_LEVELS


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema and constraints. Columns are strings unless overridden in `types`."""

    name: str
    key: tuple[str, ...]
    attributes: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    parents: Mapping[str, "Table"] = field(default_factory=dict)
    types: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> tuple[str, ...]:
        """All columns in order, starting with the primary key."""
        return self.key + self.attributes

    @property
    def depth(self) -> int:
        """The length of the longest foreign key chain starting at this table."""
        return max((parent.depth + 1 for parent in self.parents.values()), default=0)

    def type_of(self, column: str) -> str:
        """Return the declared Spark type of a column."""
        return self.types.get(column, "string")


Model = tuple[Table, ...]

# Star schema: one fact table, six dimensions, and a bridge table to each contract's first-listed supplier.
BUYER = Table(
    "T_ADJUDICANTE",
    ("idadjudicante",),
    ("nomeadjudicante",),
    required=("idadjudicante", "nomeadjudicante"),
)
SUPPLIER = Table(
    "T_ADJUDICATARIO",
    ("idadjudicatario",),
    ("nomeadjudicatario",),
    required=("idadjudicatario", "nomeadjudicatario"),
)
CPV = Table("T_CPV", ("codigocpv",), ("descricaocpv",), required=("codigocpv",))
LOCATION = Table(
    "T_LOCALIZACAO", ("idlocalizacao",), PLACE_LEVELS, types={"idlocalizacao": "bigint"}
)
CONTRACT_TYPE = Table(
    "T_TIPO_CONTRATO",
    ("idtipocontrato",),
    ("tipocontrato", "tipoprocedimento"),
    required=("tipocontrato", "tipoprocedimento"),
    types={"idtipocontrato": "bigint"},
)
LEGAL_BASIS = Table(
    "T_FUNDAMENTACAO",
    ("idfundamentacao",),
    ("fundamentacao",),
    required=("fundamentacao",),
    types={"idfundamentacao": "bigint"},
)
FACT = Table(
    "T_FATO_CONTRATO",
    ("idcontrato",),
    (
        "objectocontrato",
        "datapublicacao",
        "datacelebracaocontrato",
        "precocontratual",
        "prazoexecucao",
        "procedimentocentralizado",
        "descracordoquadro",
        "idadjudicante_fk",
        "codigocpv_fk",
        "idlocalizacao",
        "idtipocontrato",
        "idfundamentacao",
    ),
    required=("idcontrato",),
    parents={
        "idadjudicante_fk": BUYER,
        "codigocpv_fk": CPV,
        "idlocalizacao": LOCATION,
        "idtipocontrato": CONTRACT_TYPE,
        "idfundamentacao": LEGAL_BASIS,
    },
    types={
        "precocontratual": PRICE_TYPE,
        "prazoexecucao": "bigint",
        "idlocalizacao": "bigint",
        "idtipocontrato": "bigint",
        "idfundamentacao": "bigint",
    },
)
SUPPLIER_BRIDGE = Table(
    "T_CONTRATO_ADJUDICATARIO",
    ("idcontrato", "idadjudicatario"),
    required=("idcontrato", "idadjudicatario"),
    parents={"idcontrato": FACT, "idadjudicatario": SUPPLIER},
)
NUMBERED_DIMENSIONS = (LOCATION, CONTRACT_TYPE, LEGAL_BASIS)
STAR: Model = (FACT, BUYER, CPV, SUPPLIER, SUPPLIER_BRIDGE, *NUMBERED_DIMENSIONS)

# Third normal form: five entity tables, and bridge tables linking each contract to all its suppliers and places.
BUYERS = Table(
    "ADJUDICANTES",
    ("idadjudicante",),
    ("nomeadjudicante",),
    required=("idadjudicante",),
)
SUPPLIERS = Table(
    "ADJUDICATARIOS",
    ("idadjudicatario",),
    ("nomeadjudicatario",),
    required=("idadjudicatario",),
)
CPV_CODES = Table("CPV_CODIGOS", ("cpv",), ("descrcpv",), required=("cpv",))
PLACES = Table(
    "LOCALIZACOES",
    ("idlocal",),
    PLACE_LEVELS,
    required=("idlocal",),
    types={"idlocal": "bigint"},
)
CONTRACTS = Table(
    "CONTRATOS",
    ("idcontrato",),
    (
        "datapublicacao",
        "datacelebracaocontrato",
        "precocontratual",
        "prazoexecucao",
        "objectocontrato",
        "fundamentacao",
        "procedimentocentralizado",
        "descracordoquadro",
        "idadjudicante",
        "cpv",
    ),
    required=("idcontrato",),
    parents={"idadjudicante": BUYERS, "cpv": CPV_CODES},
    types={
        "datapublicacao": "date",
        "datacelebracaocontrato": "date",
        "precocontratual": PRICE_TYPE,
        "prazoexecucao": "bigint",
        "procedimentocentralizado": "boolean",
    },
)
CONTRACT_SUPPLIERS = Table(
    "CONTRATOS_ADJUDICATARIOS",
    ("idcontrato", "idadjudicatario"),
    required=("idcontrato", "idadjudicatario"),
    parents={"idcontrato": CONTRACTS, "idadjudicatario": SUPPLIERS},
)
CONTRACT_PLACES = Table(
    "CONTRATOS_LOCALIZACOES",
    ("idcontrato", "idlocal"),
    required=("idcontrato", "idlocal"),
    parents={"idcontrato": CONTRACTS, "idlocal": PLACES},
    types={"idlocal": "bigint"},
)
RELATIONAL: Model = (
    CONTRACTS,
    BUYERS,
    SUPPLIERS,
    CPV_CODES,
    PLACES,
    CONTRACT_SUPPLIERS,
    CONTRACT_PLACES,
)

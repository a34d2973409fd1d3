"""Column names and field format conventions for contract extracts."""

# Extract columns in file order, as spelled in the header. Tables use the lowercase names.
HEADER_NAMES = (
    "idcontrato",
    "tipoContrato",
    "tipoprocedimento",
    "objectoContrato",
    "adjudicante",
    "adjudicatarios",
    "dataPublicacao",
    "dataCelebracaoContrato",
    "precoContratual",
    "cpv",
    "prazoExecucao",
    "localExecucao",
    "fundamentacao",
    "ProcedimentoCentralizado",
    "DescrAcordoQuadro",
)
SOURCE_COLUMNS = tuple(name.lower() for name in HEADER_NAMES)

# Geographic hierarchy levels, broadest first: country, district, municipality.
PLACE_LEVELS = ("pais", "distrito", "concelho")

# Delimiters within a field: between code and name, between list items, and between geographic levels.
NAME_DELIMITER = " - "
LIST_DELIMITER = " | "
LEVEL_DELIMITER = ", "

# The two values of the centralised-procedure flag.
YES = "Sim"
NO = "Não"

# Placeholder for a missing key in models that retain such rows.
MISSING_KEY = "nan"

# Values treated as null in source files. Matches the default NA values of pandas readers.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

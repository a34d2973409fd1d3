"""Generate a small synthetic dataset with edge cases in nearly every field and heavily duplicated keys."""

import random
from datetime import datetime, timedelta

from tenderloom.layout import SOURCE_COLUMNS
from tenderloom.plans.model import STAR
from tests.support import fragment, write_tables

# Deliberately malformed values, including mojibake.
PARTIES = [
    "1 - Águas do Vale, S.A.",
    "1 - AGUAS DO VALE SA",
    "2 - Águas do Vale, S.A",
    "2 - Rio - Norte, Lda.",
    "3 - Rio - Norte, Lda",
    "3",
    "4 - ",
    "4 - PÃ£o",
    " - Sem número",
    "- - Sem número",
    "Sem Numero",
    "5 -  - x",
    "6 -",
    " 7 - 𝔘nião😀 das freguesias",
    "7 - 𝔘nião😀 das freguesia",
    "Ａ - ab",
    "𝔘 - ...",
    "x' OR '1'='1 - Quote",
    "",
]
LOCATIONS = [
    "Z",
    "Z, ",
    "Z, D1",
    "z , dí, São Mé",
    "Z, Di, Sao Me",
    "Z, Di, S. Mé😀",
    "Z, D1, M1",
    "Z, D2, M1",
    "Z, D1, M3",
    "Z, D1, M1, street",
    "Z, , M1",
    ", D1",
    ", , ",
    "Y, D1,  ",
    "",
]
DATES = [
    "2024-01-01",
    "2024-01-30",
    "2024-01-31",
    "2024-02-29",
    "2023-12-31",
    "2024-05-05",
    "2019-07-01",
]
BAD_DATES = [
    "2023-02-29",
    "0000-01-01",
    "2024-1-5",
    "05-01-2024",
    "2024-01-05 10:00",
    "2024-01-05\n",
    " 2024-01-05",
]
PRICES = ["10", "10,00", "10.5", "11", "12", "0.05", "-0,05", "0", "99999999.99"]
BAD_PRICES = ["1.234", "1e3", "5\n", "٣"]
VALUES_BY_COLUMN = {
    "tipocontrato": ["A", "B", "C", "D", "E", "a", "Other", "A | B"],
    "tipoprocedimento": [
        "Concurso aberto",
        "Concurso aberto",
        "Concurso aberto ",
        "Convite",
    ],
    "objectocontrato": [
        "Gestão do ARMAZÉM",
        "gestao do armazem sul",
        'armazém;\n"gestão" do lote 2',
        "gestão de armazéns",
        "GestÃ£o do armazÃ©m",
        "um",
        "...",
    ],
    "datapublicacao": DATES * 3 + BAD_DATES,
    "datacelebracaocontrato": DATES * 3 + BAD_DATES,
    "precocontratual": PRICES + BAD_PRICES,
    "cpv": [
        "0300-1 - Grain",
        "0300-1 - Cereal",
        "0300-1",
        "45 - Works | 03 - Grain",
        "4",
        " - None",
        "x5 - ",
    ],
    "prazoexecucao": [
        "1",
        "2",
        "30",
        "30.0",
        "30.5",
        "0",
        "-1",
        "999999999999999999",
        "9999999999999999999",
        "Sim",
    ],
    "fundamentacao": ["Artigo 1.º", "Artigo 1.Âº", "artigo 1.º", "nan"],
    "procedimentocentralizado": ["Sim", "Não", "Não", "sim", "NÃ£o"],
    "descracordoquadro": ["AQ 1", "AQ 2", "AQ 2 "],
}
SKEWED_ID = "7"
EDGE_CASE_IDS = [None, "", "nan", "0", "012", " 12", "12.0", "12\n", "text"]


def write_edge_case_tables(output_dir, seed=1):
    rng = random.Random(seed)
    positions = sorted(
        {rng.choice([1, 2**21, 2**43]) * rng.randrange(-400, 400) for _ in range(500)}
    )
    rows = _rows(rng, positions, highest_id=400)
    updates = _rows(rng, range(120), highest_id=450)
    updates += [
        {
            **rng.choice(rows),
            "src_ord": 200 + n,
            "received_at": _generate_timestamp(rng),
        }
        for n in range(60)
    ]
    updates += rng.choices(updates, k=20)
    rng.shuffle(rows)
    rng.shuffle(updates)
    geo_codes = [
        ("C2", "Z", None, None),
        ("C1", " z", None, None),
        ("D1", "Z", "D1", None),
        ("D2", "Z", "DÍ", None),
        ("M2", "Z", "D1", "M2"),
        ("M1", "Z", "D1", "M1"),
        ("M3", "Z", "Dí", "São Mé"),
        ("M4", "Z", None, "M1"),
        ("M5", "Z", None, "D2"),
        ("M6", "Y", "D1", "abc"),
    ]
    events = [
        (
            n % 50,
            *map(
                rng.choice,
                (
                    [None, _generate_timestamp(rng)],
                    [None, 1, 2, 3],
                    [None, "view", "purchase"],
                ),
            ),
        )
        for n in range(120)
    ]
    export_rows = _generate_export_rows(rng)
    return write_tables(
        output_dir,
        contract_rows=rows,
        contract_updates=updates,
        import_rows=export_rows,
        geo_codes=geo_codes,
        events=events,
    )


def _generate_timestamp(rng):
    """Return a timestamp within a microsecond of midnight on one of a few dates, some exactly 30 days apart."""
    midnight = datetime(2024, 1, 1) + timedelta(rng.choice([0, 1, 2, 29, 30, 31, 60]))
    return midnight + timedelta(microseconds=rng.choice([-1, 0, 0, 1]))


def _rows(rng, positions, highest_id):
    def generate_field(values, max_items=1):
        if rng.random() < 0.1:
            return rng.choice([None, ""])
        return " | ".join(rng.choices(values, k=rng.choice([1, max_items])))

    rows = []
    for position in positions:
        random_id = str(rng.randrange(1, highest_id))
        record = {
            "idcontrato": rng.choices(
                [SKEWED_ID, rng.choice(EDGE_CASE_IDS), random_id], weights=[2, 1, 4]
            )[0],
            "adjudicante": generate_field(PARTIES + PARTIES[:1] * 8),
            "adjudicatarios": generate_field(
                PARTIES + [f"{100 + n} - Firm {n}" for n in range(20)], max_items=3
            ),
            "localexecucao": generate_field(LOCATIONS, max_items=4),
            **{
                name: generate_field(values)
                for name, values in VALUES_BY_COLUMN.items()
            },
        }
        random_value = rng.random()
        if random_value < 0.1:
            record = fragment(
                position,
                *(record[name] for name in SOURCE_COLUMNS[: rng.choice([1, 4])]),
            )
        elif random_value < 0.2:
            record |= {"idcontrato": rng.choice(EDGE_CASE_IDS), "prazoexecucao": "Não"}
        elif random_value < 0.4 and rows:
            record = rng.choice(rows) | {
                name: record[name] for name in ("idcontrato", "objectocontrato")
            }
        rows.append(
            {**record, "src_ord": position, "received_at": _generate_timestamp(rng)}
        )
    return rows


def _generate_export_rows(rng):
    values = [str(n) for n in range(12)] * 6 + [None, None, "", "07", "1,5", "3.0", "x"]
    export_rows = []
    for row_id in rng.sample(range(1000), 500):
        table = rng.choice(STAR)
        table_name = table.name if rng.random() < 0.97 else table.name.lower()
        field_count = len(table.columns) + rng.choice([0] * 30 + [-2, -1, 1])
        export_rows.append((row_id, table_name, rng.choices(values, k=field_count)))
    return [
        row
        for row in export_rows
        if not (row[1] == "T_CPV" and row[2][:1] in (["3"], ["4"], ["5"]))
    ]

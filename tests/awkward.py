"""Generate a small dataset with edge cases in nearly every field.

All of the data is synthetic, including the garbled text and the SQL-like filter values.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

from caretally import model
from tests.builders import make_csv_line, month, make_record

LARGE_INT = 2**40
MAX_INT = 2**31 - 1

NAMES = [
    "Posto Aurora",
    "posto aurora",
    "POSTO AURORA  ",
    " Posto Aurora",
    "Pôsto Aurora",
    "Águas Mansas",
    'Clínica "Boa, Hora"',
    "Zona d'Água\t",
    "",
    "*",
    "=Clínicos",
    "é" * 200,
    "é" * 201,
    "\N{HOSPITAL} Central",
    "\N{REPLACEMENT CHARACTER} Central",
    *[f"Unidade {number}" for number in range(25)],
]
SPECIALTIES = ["Clínicos", "CLÍNICOS", "Exames", "Órteses", "", "*", "x" * 151, None]

EDGE_CASE_VALUES = {
    "ano_mes": [
        None,
        "",
        "000001",
        "000101",
        "158210",
        "999912",
        "202413",
        "20241",
        "202401\n",
        " 202401",
    ],
    "estabelecimento_cnes": [
        None,
        "NA",
        "123456 Curto",
        "12345678 Longo",
        " 0000001 Recuado",
        "0000001",
        "0000001Colado",
        "0000901 ",
        "0000902\n",
        "0000903\xa0\tDuro \n",
        "0000904 Duas\nlinhas",
        "0000905 Duas no fim\n\n",
        "0000906\x85\x1c\nRetorno\r",
        "0000907\N{IDEOGRAPHIC SPACE}Largo\N{LINE SEPARATOR}",
        "\N{ARABIC-INDIC DIGIT ONE}000908 Outro dígito",
        "0000909" + " " * 300 + "Longe",
    ],
    "complexidade": [
        None,
        "",
        "  ",
        "NA",
        "é" * 30,
        "é" * 31,
        "\t" + "x" * 30 + "\xa0",
        "\x00x\x00",
    ],
    "cod_grupo": [None, "", "3", "03 "],
    "grupo": [
        None,
        "\x1fExames\x85",
        "\N{ZERO WIDTH SPACE}Exames",
        "x" * 151,
        " " * 200,
    ],
    "cod_subgrupo": [None, "03011"],
    "cod_procedimento": [None, "", " 7", "0301000001 "],
    "procedimento": [
        None,
        'Curativo, tipo "B"',
        '"',
        '""',
        "x" * 251,
        "ação\N{EM SPACE}",
        "a\\",
    ],
    "quantidade": [
        None,
        "",
        "+",
        "+5",
        "-0",
        "-1",
        "18.0",
        "1_0",
        "1 0",
        "\x005",
        "\xa07\t",
        "0" * 30 + "9",
        "9" * 30,
        str(MAX_INT),
        str(MAX_INT + 1),
        str(-MAX_INT - 1),
    ],
    "cod_carater_atendimento": [None, "1", "07", "\xa002 ", "99\n"],
    "carater_atendimento": [None, "", "nan"],
    "cod_forma_organizacao": [None, " 0301000000 ", "03010000000"],
}


def _random_record(rng: Random, edge_case_rate: float) -> dict:
    facility = 1 if rng.random() < 1 / 3 else rng.randrange(60)
    name = (
        rng.choice(NAMES)
        if rng.random() < edge_case_rate
        else f"Unidade {facility % 45}"
    )
    fields = make_record(
        ano_mes=f"{month(rng.randrange(26, 36)):%Y%m}",
        estabelecimento_cnes=f"{facility:07d} {name}",
        grupo=rng.choice(SPECIALTIES[:4]),
        cod_procedimento=f"{rng.randrange(30):010d}",
        quantidade=f"{rng.randrange(4):>6}",
        cod_carater_atendimento=rng.choice(model.STANDARD_CARE_CODES),
    )
    for field, values in EDGE_CASE_VALUES.items():
        if rng.random() < edge_case_rate:
            fields[field] = rng.choice(values)
    return fields


def _lines(rng: Random, count: int, start: int) -> list[int]:
    line_numbers = [start]
    while len(line_numbers) < count:
        line_numbers.append(
            line_numbers[-1] + rng.choice([1] * 20 + [2, 64, 2**27, 2**47])
        )
    return line_numbers


def extract(rng: Random) -> list[dict]:
    rows: list[dict] = []
    for file_id, count, start in [
        (-3, 90, 0),
        (2, 900, -70),
        (10, 200, 2),
        (LARGE_INT, 300, 2**62),
    ]:
        for line_number in _lines(rng, count, start):
            is_duplicate = rows and rng.random() < 0.15
            fields = (
                rng.choice(rows)
                if is_duplicate
                else _random_record(rng, 0 if file_id < 0 else 0.06)
            )
            rows.append({**fields, "arquivo_id": file_id, "linha": line_number})
    rows.append({**make_record(), "arquivo_id": LARGE_INT, "linha": 2**63 - 1})
    rows.append({**make_record(quantidade="x"), "arquivo_id": 5, "linha": 1})
    rng.shuffle(rows)
    return rows


def generate_csv_lines(rng: Random) -> list[tuple]:
    def make_valid_lines(count: int) -> list[str]:
        return [make_csv_line(_random_record(rng, 0)) for _ in range(count)]

    def make_long_name_line(code: str) -> str:
        return make_csv_line(make_record(estabelecimento_cnes=f"{code} {'x' * 201}"))

    valid_line = make_csv_line(make_record())
    unquoted_line = '202401,0000700 Sem Aspas,Média,03,Clínicos,0301,77,"a ""b"", c",  3,02,NULL,0301\r'
    corrupt_lines = [
        "  ",
        "," * 12,
        valid_line[:-1],
        valid_line + ",",
        valid_line + "x",
        valid_line.replace('"03"', '0"3'),
        '"a"\r"b"',
    ]
    edge_case_lines = [
        make_csv_line(_random_record(rng, 0.08)).replace("\n", " ") for _ in range(250)
    ]
    files = {
        29: [
            "",
            "",
            valid_line,
            *make_valid_lines(40),
            "",
            unquoted_line,
            make_csv_line(make_record(estabelecimento_cnes="N/A")),
            valid_line,
        ],
        28: ["só o cabeçalho"],
        27: [""],
        20: [
            "h",
            make_csv_line(make_record(estabelecimento_cnes="0000801 Recusado")),
            make_long_name_line("0000802"),
        ],
        21: ["h", *make_valid_lines(5), make_long_name_line("0000801")],
        22: [
            "h",
            make_long_name_line("0000700"),
            make_csv_line(make_record(cod_procedimento="77", grupo="")),
            *make_valid_lines(30),
        ],
        23: ["h", *make_valid_lines(5), *corrupt_lines, "," * 11],
        24: ["h", *make_valid_lines(5)],
        26: ["h", *edge_case_lines],
        LARGE_INT
        + 1: ['"cabeçalho cortado', *make_valid_lines(5), ",".join(model.RAW_FIELDS)],
    }
    rows = [
        (file_id, line_number, line.encode("latin-1", "replace"))
        for file_id, lines in files.items()
        for line_number, line in zip(_lines(rng, len(lines), 1), lines)
    ]
    rng.shuffle(rows)
    return rows


def generate_file_lists() -> list[tuple]:
    file_lists = {
        0: [-3, 2],
        1: [29, 28, 27],
        2: [20],
        3: [21],
        4: [22],
        5: [23],
        6: [24, 25],
        7: [26, LARGE_INT],
    }
    return [
        (file_id, list_id, f"lote {file_id % 7}.csv", date(2022, 8, 1 + list_id))
        for list_id, file_ids in file_lists.items()
        for file_id in file_ids
    ]


def star(rng: Random) -> dict[model.Table, list]:
    facilities = [
        (i * LARGE_INT - 5, f"{i % 44:07d}" + "9" * (i == 7), NAMES[i % len(NAMES)])
        for i in range(50)
    ]
    procedures = [
        (
            3 * i,
            f"{i % 21:010d}" + " " * (i == 5),
            None if i == 1 else "Consulta",
            rng.choice(["01", "02", "03", "03", None]),
            SPECIALTIES[i % len(SPECIALTIES)],
            rng.choice(["0101", "0201", "0301", "0302", None]),
        )
        for i in range(26)
    ]
    care_types = [
        (1, "01", "Marcada", "Ambulatorial"),
        (2, "02", "x" * 101, "Emergência"),
        (4, "02", "Imediata", "Emergencia"),
        (5, "99", "Sem dado", "Emergencia"),
        (6, "3", "Curto", "emergencia"),
        (LARGE_INT, "99", "Sem dado", "Ambulatorial"),
    ]

    def sample_foreign_key(dimension_rows: list[tuple]) -> int | None:
        if rng.random() < 0.03:
            return rng.choice([None, 77, -1])
        return rng.choice(dimension_rows)[0]

    facts: list[tuple] = []
    for i in range(2500):
        month_start = month(rng.choice([*range(13), *range(14, 30)]))
        outlier_quantity = (
            rng.choice([MAX_INT, -MAX_INT, 900]) if rng.random() < 0.01 else None
        )
        fact = (
            i * 3 + LARGE_INT,
            month_start + timedelta(days=rng.choice([0] * 30 + [14])),
            (
                facilities[1][0]
                if rng.random() < 1 / 3
                else sample_foreign_key(facilities[: 20 + i % 28])
            ),
            sample_foreign_key(procedures),
            sample_foreign_key(care_types),
            rng.choice(["Básica"] * 12 + ["básica", "", None, "é" * 30, "é" * 31]),
            rng.choice(["030100"] * 20 + [None, "03010000000"]),
            outlier_quantity or rng.choice([-4, -1, 0, 1, 1, 1, 2, 3]),
        )
        facts += [fact] * rng.choice([1] * 30 + [2, 5])
    rng.shuffle(facts)
    return dict(zip(model.STAR_TABLES, [facts, facilities, procedures, care_types]))


def requests(rng: Random) -> list[tuple]:
    def sample_filter(values: list) -> list | None:
        size = rng.choice([None, 0, 1, 1, 2, 3, 5, 30])
        return (
            None
            if size is None
            else rng.choices([*values, None, "x' OR '1'='1"], k=size)
        )

    # This time falls in a daylight saving gap in São Paulo.
    start = datetime(2017, 10, 15, 0, 30, 59, 999_999)
    return [
        (
            i * LARGE_INT,
            start + timedelta(minutes=i),
            sample_filter(NAMES),
            sample_filter(SPECIALTIES),
        )
        for i in range(150)
    ]


def tables(seed: int) -> dict[model.Table, list]:
    rng = Random(seed)
    return {
        model.EXTRACT: extract(rng),
        model.CSV_LINES: generate_csv_lines(rng),
        model.FILE_LISTS: generate_file_lists(),
        model.REQUESTS: requests(rng),
        **star(rng),
    }

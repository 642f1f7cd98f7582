"""Table schemas and constraints for the attendance warehouse.

Column names are Portuguese because the publisher's files and the dashboard use them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, Spark column types and maximum string lengths."""

    name: str
    types: Mapping[str, str]
    limits: Mapping[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def id(self) -> str:
        return self.columns[0]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.types.items()
        )

    def with_columns(self, **types: str) -> Table:
        return replace(self, types={**self.types, **types})


class Dimension(Table):
    """A dimension table, with columns ordered as surrogate key, natural key, then attributes."""

    @property
    def code(self) -> str:
        return self.columns[1]

    @property
    def attributes(self) -> list[str]:
        return self.columns[2:]


# A row's source file and line number. Sorting by both gives source order.
FILE_ID = "arquivo_id"
LINE_NUMBER = "linha"

# The fields of a published extract, in source column order.
RAW_FIELDS = (
    "ano_mes",
    "estabelecimento_cnes",
    "complexidade",
    "cod_grupo",
    "grupo",
    "cod_subgrupo",
    "cod_procedimento",
    "procedimento",
    "quantidade",
    "cod_carater_atendimento",
    "carater_atendimento",
    "cod_forma_organizacao",
)

EXTRACT = Table(
    "extrato_atendimento",
    {FILE_ID: "bigint", LINE_NUMBER: "bigint", **dict.fromkeys(RAW_FIELDS, "string")},
)
CSV_LINES = Table(
    "linha_csv", {FILE_ID: "bigint", LINE_NUMBER: "bigint", "conteudo": "binary"}
)
FILE_LISTS = Table(
    "arquivo_carga",
    {
        FILE_ID: "bigint",
        "lote_id": "bigint",
        "nome_arquivo": "string",
        "mes_arquivo": "date",
    },
)
REQUESTS = Table(
    "filtro_painel",
    {
        "consulta_id": "bigint",
        "consultado_em": "timestamp_ntz",
        "unidades": "array<string>",
        "especialidades": "array<string>",
    },
)
# Attendances from a neighbouring region, which arrive typed and without dimension tables.
REGIONAL = Table(
    "producao_regional",
    {
        "producao_id": "bigint",
        "competencia": "date",
        "cnes_codigo": "string",
        "nome": "string",
        "cod_subgrupo": "string",
        "quantidade": "int",
    },
)

FACILITY = Dimension(
    "dim_estabelecimento",
    {"estabelecimento_id": "bigint", "cnes_codigo": "string", "nome": "string"},
    limits={"cnes_codigo": 7, "nome": 200},
)
PROCEDURE = Dimension(
    "dim_procedimento",
    {
        "procedimento_id": "bigint",
        "cod_procedimento": "string",
        "procedimento": "string",
        "cod_grupo": "string",
        "grupo": "string",
        "cod_subgrupo": "string",
    },
    limits={
        "cod_procedimento": 10,
        "procedimento": 250,
        "cod_grupo": 2,
        "grupo": 150,
        "cod_subgrupo": 4,
    },
)
CARE_TYPE = Dimension(
    "dim_carater_atendimento",
    {
        "carater_id": "bigint",
        "cod_carater_atendimento": "string",
        "carater_atendimento": "string",
        "categoria": "string",
    },
    limits={"cod_carater_atendimento": 2, "carater_atendimento": 100, "categoria": 20},
)
FACT = Table(
    "fato_atendimento",
    {
        "atendimento_id": "bigint",
        "competencia": "date",
        "estabelecimento_id": "bigint",
        "procedimento_id": "bigint",
        "carater_id": "bigint",
        "complexidade": "string",
        "cod_forma_organizacao": "string",
        "quantidade": "int",
    },
    limits={"complexidade": 30, "cod_forma_organizacao": 10},
)

DIMENSIONS = (FACILITY, PROCEDURE, CARE_TYPE)
STAR_TABLES = (FACT, *DIMENSIONS)

VIEW_NAME = "vw_atendimentos_dashboard"

# Maps each dashboard view column to its SQL expression over the joined star schema.
VIEW_COLUMNS = {
    "atendimento_id": "atendimento_id",
    "competencia": "competencia",
    "ano": "year(competencia)",
    "mes": "month(competencia)",
    "cnes_codigo": "cnes_codigo",
    "estabelecimento": "nome",
    "cod_procedimento": "cod_procedimento",
    "procedimento": "procedimento",
    "especialidade": "grupo",
    "complexidade": "complexidade",
    "carater_atendimento": "carater_atendimento",
    "categoria_atendimento": "categoria",
    "quantidade": "quantidade",
}

OUTPATIENT = "Ambulatorial"
EMERGENCY = "Emergencia"

# A code, its official label and its dashboard category.
CareType = tuple[str, str, str]

# The standard care types, with labels spelt as published. Only elective care is outpatient, so
# "no information" counts as an emergency.
STANDARD_CARE_TYPES: tuple[CareType, ...] = (
    ("01", "Eletivo", OUTPATIENT),
    ("02", "Urgência", EMERGENCY),
    ("03", "Acidente no local trabalho ou a serviço da empresa", EMERGENCY),
    ("04", "Acidente no trajeto para o trabalho", EMERGENCY),
    ("05", "Outros tipo de acidente de trânsito", EMERGENCY),
    (
        "06",
        "Outros tipos lesões/envenenamentos por agentes químicos/físicos",
        EMERGENCY,
    ),
    ("99", "Informação inexistente  (bpa-c)", EMERGENCY),
)
STANDARD_CARE_CODES = tuple(code for code, _, _ in STANDARD_CARE_TYPES)
ELECTIVE_CARE = "01"
UNSPECIFIED_CARE = "99"

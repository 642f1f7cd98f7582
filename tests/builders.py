"""Test data builders. All facilities, procedures and figures in the tests are synthetic."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from caretally import model
from caretally.model import (
    CARE_TYPE,
    EXTRACT,
    FACILITY,
    FACT,
    PROCEDURE,
    RAW_FIELDS,
    Table,
)
from caretally.operators.star import Star

TABLES = (
    EXTRACT,
    model.CSV_LINES,
    model.FILE_LISTS,
    model.REQUESTS,
    model.REGIONAL,
    *model.STAR_TABLES,
)

ARROW_TYPES = {
    "array<string>": pa.list_(pa.string()),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

VALID_RECORD = {
    "ano_mes": "202401",
    "estabelecimento_cnes": "0000001 Posto Aurora",
    "complexidade": "Básica",
    "cod_grupo": "03",
    "grupo": "Clínicos",
    "cod_subgrupo": "0301",
    "cod_procedimento": "0301000001",
    "procedimento": "Consulta",
    "quantidade": "     5",
    "cod_carater_atendimento": "01",
    "carater_atendimento": "Marcada",
    "cod_forma_organizacao": "030100",
}


def make_record(**overrides) -> dict:
    """Return the twelve fields of a valid record, with the given overrides applied."""
    return {**VALID_RECORD, **overrides}


def make_extract_row(file_id: int, line_number: int, **overrides) -> dict:
    return {"arquivo_id": file_id, "linha": line_number, **make_record(**overrides)}


def month(offset: int) -> date:
    """Return the first day of the month ``offset`` months after January 2020."""
    return date(2020 + offset // 12, offset % 12 + 1, 1)


def make_arrow_table(table: Table, rows: Iterable[Mapping | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(table.columns, row))
        for row in rows
    ]
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in table.types.items()}
    )
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, table: Table, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def write_table(path: Path, table: Table, rows: Iterable[Mapping | tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), path, row_group_size=500)


def write_folder(folder: Path, tables: Mapping[Table, list]) -> str:
    """Write every table to ``folder`` as Parquet. Omitted tables are written empty."""
    for table in TABLES:
        write_table(folder / f"{table.name}.parquet", table, tables.get(table, []))
    return str(folder)


def read_rows(data_dir: str, table: Table) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def make_csv_line(fields: Mapping) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, quoting=csv.QUOTE_ALL, lineterminator="")
    writer.writerow([fields[name] for name in RAW_FIELDS])
    return buffer.getvalue()


def write_csv(path: Path, lines: Iterable[Mapping | str], line_end: str = "\n") -> str:
    """Write a Latin-1 CSV file with a header. Each line is either a record or literal text."""
    csv_lines = [
        line if isinstance(line, str) else make_csv_line(line) for line in lines
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        line_end.join([",".join(RAW_FIELDS), *csv_lines, ""]).encode("latin-1")
    )
    return str(path)


def make_star(spark: SparkSession, visits: Iterable[Mapping]) -> Star:
    """Build a star schema with one fact per visit and the dimension rows the visits reference.

    A visit may set ``code``, ``name``, ``month``, ``subgroup``, ``specialty``, ``care`` and
    ``quantity``.
    """
    facilities, procedures, facts = {}, {}, []
    care_ids = {
        code: care_id for care_id, code in enumerate(model.STANDARD_CARE_CODES, 1)
    }
    for fact_id, visit in enumerate(visits, 1):
        code, subgroup = visit.get("code", "0000001"), visit.get("subgroup", "0301")
        facility = (code, visit.get("name", f"Posto {code}"))
        procedure = (
            subgroup,
            "Consulta",
            subgroup[:2],
            visit.get("specialty", "Clínicos"),
            subgroup,
        )
        facts.append(
            (
                fact_id,
                month(visit.get("month", 0)),
                facilities.setdefault(facility, len(facilities) + 1),
                procedures.setdefault(procedure, len(procedures) + 1),
                care_ids[visit.get("care", "01")],
                "Básica",
                "030100",
                visit.get("quantity", 1),
            )
        )
    rows_by_table = {
        FACT: facts,
        FACILITY: [(member_id, *member) for member, member_id in facilities.items()],
        PROCEDURE: [(member_id, *member) for member, member_id in procedures.items()],
        CARE_TYPE: [
            (care_ids[care_type[0]], *care_type)
            for care_type in model.STANDARD_CARE_TYPES
        ],
    }
    return Star(
        {table: make_df(spark, table, rows) for table, rows in rows_by_table.items()}
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

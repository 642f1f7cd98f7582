"""Pure-Python reference implementations used to verify Spark parsing, cleaning and strict loads."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date

from caretally.model import RAW_FIELDS

FIELD_PATTERN = r'("(?:[^"]|"")*"|[^",]*)'
RECORD_PATTERN = re.compile(",".join([FIELD_PATTERN] * 12))
FACT_LIMITS = {"complexidade": 30, "cod_forma_organizacao": 10}
PROCEDURE_LIMITS = {
    "cod_procedimento": 10,
    "procedimento": 250,
    "cod_grupo": 2,
    "grupo": 150,
    "cod_subgrupo": 4,
}
STRIPPED_FIELDS = ("grupo", "procedimento", "cod_carater_atendimento", *FACT_LIMITS)


def split_line(line: str) -> dict | None:
    """Parse a CSV line into its fields, or return None if it is corrupt."""
    match = RECORD_PATTERN.fullmatch(line)
    if match is None:
        return None
    fields = [
        text[1:-1].replace('""', '"') if text[:1] == '"' else text
        for text in match.groups()
    ]
    values = [
        None if text in ("", "NA", "N/A", "NULL", "nan") else text for text in fields
    ]
    return dict(zip(RAW_FIELDS, values))


def decode_lines_by_file(csv_lines: Iterable[dict]) -> dict[int, list[str]]:
    """Return the decoded lines of each file, excluding empty lines and the header."""
    files: dict[int, list[str]] = {}
    for row in sorted(csv_lines, key=lambda row: row["linha"]):
        files.setdefault(row["arquivo_id"], []).append(
            row["conteudo"].decode("latin-1")
        )
    return {
        file_id: [line for line in lines if line][1:]
        for file_id, lines in files.items()
    }


def clean(raw: dict) -> dict:
    """Return the cleaned row with its ``defects``; ``quantidade`` may be out of range."""
    row = {
        name: value.strip() if value and name in STRIPPED_FIELDS else value
        for name, value in raw.items()
    }
    facility_match = re.match(r"([0-9]{7})\s+(.*)$", raw["estabelecimento_cnes"] or "")
    row["cnes_codigo"], row["nome"] = (
        facility_match.groups() if facility_match else (None, None)
    )
    quantity_text = (raw["quantidade"] or "").strip()
    row["quantidade"] = (
        int(quantity_text) if re.fullmatch("[+-]?[0-9]+", quantity_text) else None
    )
    year_month = (
        int(raw["ano_mes"]) if re.fullmatch("[0-9]{6}", raw["ano_mes"] or "") else 0
    )
    year, month = divmod(year_month, 100)
    row["competencia"] = date(year, month, 1) if year and 1 <= month <= 12 else None
    care_code = row["cod_carater_atendimento"]
    row["categoria_atendimento"] = "Ambulatorial" if care_code == "01" else "Emergencia"

    def is_null_or_too_long(limits: dict) -> bool:
        return any(
            row[name] is None or len(row[name]) > limit
            for name, limit in limits.items()
        )

    defects = {
        "facility": facility_match is None,
        "month": row["competencia"] is None,
        "quantity": row["quantidade"] is None or not 0 <= row["quantidade"] < 2**31,
        "care_type": care_code not in ("01", "02", "03", "04", "05", "06", "99"),
        "fact_text": is_null_or_too_long(FACT_LIMITS),
        "name": len(row["nome"] or "") > 200,
        "procedure": is_null_or_too_long(PROCEDURE_LIMITS),
    }
    return {
        **row,
        "defects": [name for name, has_defect in defects.items() if has_defect],
    }


def sound_rows(raw_rows: Iterable[dict]) -> list[dict]:
    """Return the cleaned valid rows, with the first-seen facility name and specialty per code."""
    facility_names, specialties, rows = {}, {}, []
    for row in map(clean, raw_rows):
        if not row["defects"]:
            row["estabelecimento"] = facility_names.setdefault(
                row["cnes_codigo"], row["nome"]
            )
            row["especialidade"] = specialties.setdefault(
                row["cod_procedimento"], row["grupo"]
            )
            rows.append(row)
    return rows


def _load_list(
    lines: Iterable[str], facts: list, facilities: dict, procedures: dict
) -> bool:
    for raw in map(split_line, lines):
        if raw is None:
            return False
        row = clean(raw)
        defects = set(row["defects"])
        if row["quantidade"] is None or (
            raw["ano_mes"] is not None and "month" in defects
        ):
            return False
        if "facility" in defects:
            continue
        if row["cnes_codigo"] in facilities:
            defects.discard("name")
        if row["cod_procedimento"] in procedures:
            defects.discard("procedure")
        if defects:
            return False
        facility = {
            "estabelecimento_id": len(facilities) + 1,
            "estabelecimento": row["nome"],
        }
        procedure = {
            "procedimento_id": len(procedures) + 1,
            "procedimento": row["procedimento"],
            "especialidade": row["grupo"],
        }
        row.update(facilities.setdefault(row["cnes_codigo"], facility))
        row.update(procedures.setdefault(row["cod_procedimento"], procedure))
        facts.append({**row, "atendimento_id": len(facts) + 1})
    return True


def simulate_strict_load(
    file_lists: Iterable[list[int]], files: dict[int, list[str]]
) -> list[dict]:
    """Load each file list atomically, in order, and return the facts with dimension attributes."""
    state = ([], {}, {})
    for file_ids in file_lists:
        staged_state = tuple(table.copy() for table in state)
        if all(file_id in files for file_id in file_ids):
            lines = [line for file_id in file_ids for line in files[file_id]]
            state = staged_state if _load_list(lines, *staged_state) else state
    return state[0]


def simulate_block_load(
    file_lists: dict[int, list[int]], files: dict[int, list[str]], block_size: int
) -> list[tuple]:
    """Load the file lists in order, block by block, and return each block's status and metrics."""
    state, rows = ([], {}, {}), []
    for list_id, file_ids in file_lists.items():
        running = all(file_id in files for file_id in file_ids)
        for file_id in file_ids:
            if file_id not in files:
                rows.append((list_id, file_id, 0, "missing", *[0] * 6))
            lines = files.get(file_id, [])
            cumulative_facts = 0
            for block_number, start in enumerate(range(0, len(lines), block_size), 1):
                block, status, prev_state = (
                    lines[start : start + block_size],
                    "not_run",
                    state,
                )
                if running:
                    staged_state = tuple(table.copy() for table in state)
                    running = _load_list(block, *staged_state)
                    state, status = (
                        (staged_state, "committed") if running else (state, "failed")
                    )
                fact_count, *member_counts = (
                    len(new) - len(old) for new, old in zip(state, prev_state)
                )
                total = sum(
                    fact["quantidade"] for fact in state[0][len(prev_state[0]) :]
                )
                cumulative_facts += fact_count
                metrics = (
                    len(block),
                    fact_count,
                    cumulative_facts,
                    total,
                    *member_counts,
                )
                rows.append((list_id, file_id, block_number, status, *metrics))
    return rows

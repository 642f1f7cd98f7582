"""Tests for loading CSV files in blocks. The invalid lines are synthetic."""

from caretally.plans.loading.csv_blocks import load_lists_in_blocks
from caretally.sources.csv_extracts import ExtractFile
from caretally.sources.warehouse import Warehouse
from tests import by_hand
from tests.builders import make_csv_line, make_record, write_csv
from tests.comparison import assert_same_rows


def visits(*facilities, name="Posto"):
    return [
        make_csv_line(
            make_record(
                estabelecimento_cnes=f"{code:07d} {name}",
                cod_procedimento=str(code % 4),
            )
        )
        for code in facilities
    ]


def test_block_load_matches_sequential_reference(spark, tmp_path):
    oversized_name = {"name": "x" * 201}
    lines_by_file = {
        9: visits(1, 2, 1, 3),
        8: [*visits(4, 4, 5, 6), '"cut off', *visits(7, 8)],
        7: visits(9),
        6: [
            *visits(5, **oversized_name),
            *visits(10, 11, 12),
            *visits(6, **oversized_name),
            "?",
            "?",
        ],
        5: visits(13),
        3: [],
        2: [*visits(12, 13, 6), *visits(12, **oversized_name)],
    }
    file_ids_by_list = {1: [9, 8, 7], 2: [6], 3: [5, 4], 4: [3, 2]}
    for file_id, lines in lines_by_file.items():
        write_csv(tmp_path / f"{file_id}.csv", lines)
    files_by_list = {
        list_id: [
            ExtractFile(file_id, str(tmp_path / f"{file_id}.csv"))
            for file_id in file_ids
        ]
        for list_id, file_ids in file_ids_by_list.items()
    }
    blocks_df = load_lists_in_blocks(
        Warehouse.temporary(spark), files_by_list, block_rows=3
    )
    assert_same_rows(
        blocks_df.collect(),
        by_hand.simulate_block_load(file_ids_by_list, lines_by_file, 3),
    )


def test_reloading_modified_file_fails_at_first_block(spark, tmp_path):
    warehouse = Warehouse.temporary(spark)
    messages = []
    for lines in (visits(1), visits(2, 3)):
        files = [ExtractFile(1, write_csv(tmp_path / "a.csv", lines))]
        blocks_df = load_lists_in_blocks(warehouse, {1: files}, tell=messages.append)
    assert blocks_df.select("status", "facts_stored").collect() == [("failed", 1)]
    assert "changed" in messages[-1]

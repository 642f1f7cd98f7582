"""Tests for writing and reading WARC archives. The pages, URLs and corruption are synthetic."""

import base64
import gzip
import hashlib
import re
import zlib
from random import Random

import pytest
from pyspark import TaskContext

from caretally.llm import warc
from caretally.llm.__main__ import main
from caretally.llm.warc import ArchiveFormat
from tests.comparison import assert_same_rows
from tests.llm import corpus

SMALL_FILES = ArchiveFormat(file_bytes=4000, shard_bytes=30_000)


def make_pages_df(spark, rows):
    return spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)


def make_site_pages():
    rng = Random(1)
    bodies = [f"<p>{corpus.prose(rng, 80)}</p>" for _ in range(90)] + [
        "<p>Not found</p>"
    ] * 40
    rng.shuffle(bodies)
    return [
        (3 * index, f"http://a.example/{index}", body)
        for index, body in enumerate(bodies)
    ]


def build_expected_records(rows, min_bytes=0):
    page_id_by_payload, records = {}, []
    for page_id, _, html in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if payload in page_id_by_payload and len(payload) >= min_bytes:
            records.append(
                (page_id, len(payload), digest, "revisit", page_id_by_payload[payload])
            )
        else:
            records.append((page_id, len(payload), digest, "response", None))
            page_id_by_payload[payload] = page_id
    return records


def archives(archive_dir):
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


def test_cli_round_trips_all_pages(spark, small_dir, tmp_path):
    main(
        [
            "archived_pages",
            small_dir,
            str(tmp_path / "result"),
            "--target",
            str(tmp_path),
        ]
    )
    assert archives(tmp_path)
    pages = corpus.read_pandas_table(small_dir, "pages").itertuples(index=False)
    actual = spark.read.parquet(str(tmp_path / "result")).collect()
    assert_same_rows([row[:5] for row in actual], build_expected_records(pages))


@pytest.mark.parametrize("min_bytes", [0, 5])
def test_edge_case_pages_round_trip(spark, tmp_path, min_bytes):
    urls = [None, "", "http://a.example/é b\r\nWARC-Type: forged"]
    rows = [
        (key, urls[(key or 0) % 3], text) for key, text in corpus.make_edge_case_rows()
    ]
    rows.append(
        (60, "http://a.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n")
    )
    pages_df = corpus.with_conflicting_columns(
        make_pages_df(spark, rows), "payload", "original", "size"
    )
    warc.write_archives(pages_df, str(tmp_path), ArchiveFormat(2000, 2000, min_bytes))
    actual = warc.read_archives(spark, str(tmp_path)).collect()
    assert_same_rows(
        [row[:5] for row in actual], build_expected_records(rows, min_bytes)
    )
    records_by_id = {row.record_id: row for row in actual}
    assert len(records_by_id) == len(rows)
    resolved_payloads = [
        records_by_id[row.refers_to_record or row.record_id].payload for row in actual
    ]
    assert sorted(resolved_payloads) == sorted(
        (html or "").encode() for *_, html in rows
    )
    assert {row.url for row in actual} == {
        "about:blank",
        "http://a.example/",
        "http://a.example/%C3%A9%20b%0D%0AWARC-Type:%20forged",
    }


def test_files_are_sorted_rolled_over_by_size_and_listed_in_manifest(spark, tmp_path):
    manifest = warc.write_archives(
        make_pages_df(spark, make_site_pages()), str(tmp_path), SMALL_FILES
    ).collect()
    files, page_ids = archives(tmp_path), []
    assert len(files) > len({entry.shard for entry in manifest}) > 2
    for entry in sorted(manifest):
        content, members = files.pop(entry.file), []
        assert entry.bytes == len(content) <= SMALL_FILES.file_bytes
        assert entry.sha256 == hashlib.sha256(content).hexdigest()
        while content:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(content))
            content = decompressor.unused_data
        assert (
            b"WARC-Type: warcinfo" in members[0] and len(members) == entry.records + 1
        )
        page_ids += [
            int(re.search(rb"\nPage-Id: (\d+)", record)[1]) for record in members[1:]
        ]
    assert not files and page_ids == [page_id for page_id, *_ in make_site_pages()]


def test_output_is_deterministic_across_row_order_and_task_retries(
    spark, tmp_path, monkeypatch
):
    warc.write_archives(
        make_pages_df(spark, make_site_pages()), str(tmp_path / "first"), SMALL_FILES
    )
    write_shard = warc._write_shard

    def fail_after_one_file(output_dir, archive_format, batches):
        for entry in write_shard(output_dir, archive_format, batches):
            yield entry
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

    monkeypatch.setattr(warc, "_write_shard", fail_after_one_file)
    shuffled_df = make_pages_df(spark, make_site_pages()[::-1]).repartition(5, "url")
    warc.write_archives(shuffled_df, str(tmp_path / "second"), SMALL_FILES)
    assert archives(tmp_path / "first") == archives(tmp_path / "second")
    first_manifest, second_manifest = (
        path.read_bytes() for path in tmp_path.glob("*/manifest.jsonl")
    )
    assert first_manifest == second_manifest


def test_rejects_missing_manifest_overwrite_and_corrupt_archive(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        warc.read_archives(spark, str(tmp_path))
    warc.write_archives(make_pages_df(spark, make_site_pages()), str(tmp_path))
    with pytest.raises(FileExistsError):
        warc.write_archives(make_pages_df(spark, []), str(tmp_path))
    ((name, content),) = archives(tmp_path).items()
    (tmp_path / name).write_bytes(
        gzip.compress(gzip.decompress(content).replace(b"Not", b"Now"))
    )
    with pytest.raises(Exception, match="cut off or altered"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_manifest(spark, tmp_path):
    assert warc.write_archives(make_pages_df(spark, []), str(tmp_path)).collect() == []
    assert warc.read_archives(spark, str(tmp_path)).collect() == []

import base64
import gzip
import hashlib

import pytest

from fleet_telemetry.llm.common import read_table
from fleet_telemetry.llm.warc import (
    find_candidate_records,
    build_page_index,
    read_warc,
    warc_round_trip,
    write_warc,
)
from tests.llm.corpus import make_edge_case_texts, with_colliding_columns
from tests.support import create_df, values

PAGE_SCHEMA = "page_id bigint, url string, html string"
INDEX_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def resource(payload: bytes) -> bytes:
    header = (
        b"WARC/1.0\r\nWARC-Type: resource\r\nX-Note: two\r\n lines\r\ncontent-length: %d\r\n\r\n"
        % len(payload)
    )
    return header + payload + b"\r\n\r\n"


def build_expected_index(pages):
    first_page_ids, rows = {}, []
    for page_id, _, html in sorted(pages):
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", first_page_ids[payload])
            if payload in first_page_ids
            else ("response", None)
        )
        rows.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
        first_page_ids.setdefault(payload, page_id)
    return rows


@pytest.mark.parametrize("zipped", [False, True])
def test_edge_case_pages_round_trip(spark, tmp_path, zipped):
    texts = [
        *make_edge_case_texts(),
        (resource(b"inner") * 40).decode(),
        "\r\n\r\n",
    ] * 2
    urls = [None, "", "http://é.net/a b\r\nWARC-Type: forged"]
    pages = [(100 - i, urls[i % 3], html) for i, html in enumerate(texts)]
    output_dir = str(tmp_path / "a b%20c")
    assert write_warc(
        with_colliding_columns(create_df(spark, pages, PAGE_SCHEMA)).coalesce(2),
        output_dir,
        zipped,
    ) == len(pages)
    records_df = read_warc(spark, output_dir, split_bytes=3000)
    assert values(build_page_index(records_df), *INDEX_COLUMNS) == build_expected_index(
        pages
    )
    assert set(map(bytes, values(records_df, "payload"))) == {
        (text or "").encode() for text in texts
    }


@pytest.mark.parametrize(
    ("name", "split_bytes"), [("a.warc", 37), ("a.warc", 10**6), ("a.warc.gz", 150)]
)
def test_records_embedded_in_payloads_are_candidates_but_not_returned(
    spark, tmp_path, name, split_bytes
):
    def serialize_record(payload):
        return (
            gzip.compress(resource(payload), compresslevel=0)
            if name.endswith(".gz")
            else resource(payload)
        )

    # The last embedded record has no terminator, so it uses the enclosing record's and ends where a real record starts.
    payloads = [
        b"%d" % i + serialize_record(b"decoy") * 3 + serialize_record(b"tail")[:-4]
        for i in range(9)
    ]
    (tmp_path / name).write_bytes(archive := b"".join(map(serialize_record, payloads)))
    files_df = create_df(
        spark, [(str(tmp_path / name), len(archive))], "file string, size bigint"
    )
    assert find_candidate_records(files_df, split_bytes).count() >= 4 * len(payloads)
    records = sorted(read_warc(spark, str(tmp_path), split_bytes).collect())
    assert [record.payload for record in records] == payloads
    assert records[0].fields["x-note"] == "two lines"


def test_reports_one_damaged_record_per_corrupt_file(spark, tmp_path):
    # The first two files are intentionally corrupted.
    (tmp_path / "cut.warc").write_bytes((resource(b"abc") * 3)[:-6])
    (tmp_path / "junk.warc").write_bytes(b"junk" + resource(b"abc"))
    (tmp_path / "none.warc").touch()
    record_size = len(resource(b"abc"))
    actual = values(
        read_warc(spark, str(tmp_path)), "record_type", "offset", by=["file", "offset"]
    )
    assert actual == [
        ("resource", 0),
        ("resource", record_size),
        ("damaged", 2 * record_size),
        ("damaged", 0),
    ]


@pytest.mark.usefixtures("tight_limits")
def test_deduplicates_skewed_payloads_unless_below_min_revisit_bytes(spark, tmp_path):
    pages = [(page_id, "u", "hot page") for page_id in (*range(1, 60), 1, None)] + [
        (70, "u", "ab"),
        (71, "u", "ab"),
    ]
    write_warc(create_df(spark, pages, PAGE_SCHEMA), str(tmp_path), min_revisit_bytes=3)
    actual = values(
        build_page_index(read_warc(spark, str(tmp_path))), "page_id", "refers_to"
    )
    assert actual == [
        (None, 1),
        (1, None),
        (1, None),
        *((page_id, 1) for page_id in range(2, 60)),
        (70, None),
        (71, None),
    ]
    assert (
        sum(
            gzip.decompress(file.read_bytes()).count(b"hot page")
            for file in tmp_path.iterdir()
        )
        == 2
    )


def test_handles_empty_input_and_rejects_non_empty_output_dir(spark, tmp_path):
    assert write_warc(create_df(spark, [], PAGE_SCHEMA), str(tmp_path)) == 0
    assert build_page_index(read_warc(spark, str(tmp_path))).collect() == []
    (tmp_path / "other").touch()
    with pytest.raises(FileExistsError):
        write_warc(create_df(spark, [], PAGE_SCHEMA), str(tmp_path))


def test_job_indexes_every_page(spark, small_fleet):
    pages = read_table(spark, small_fleet, "pages").collect()
    assert values(
        warc_round_trip(spark, small_fleet), *INDEX_COLUMNS
    ) == build_expected_index(pages)

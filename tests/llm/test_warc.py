import gzip
import hashlib
import io
import random
from itertools import accumulate

import pytest
from pyspark.errors import PythonException

from millcast.llm.queries import warc_round_trip
from millcast.llm.warc import read_warc, write_warc
from millcast.llm.warc_format import WarcReader, encode_member
from tests.llm.corpus import to_multiset, documents, generate_text

PAGE_COLUMNS = ("page_id", "url", "html")


def make_resource_record(block, level=6):
    return encode_member({"WARC-Type": "resource"}, block, level)


def read_member_offsets(data, split_bytes, **options):
    reader = WarcReader(io.BytesIO(data), len(data))
    splits = (
        (start, min(start + split_bytes, len(data)))
        for start in range(0, len(data), split_bytes)
    )
    return [
        (start, member.offset)
        for start, stop in splits
        for member in reader.members(start, stop, **options)
    ]


@pytest.mark.parametrize("split_bytes", [7, 1000, 70_000, 10**9])
def test_assigns_members_to_splits_by_start_offset_and_ignores_embedded_members(
    split_bytes,
):
    embedded = b"".join(
        make_resource_record(random.Random(seed).randbytes(3000)) for seed in range(50)
    )
    blocks = [
        b"",
        b"\x1f\x8b\x08" * 50,
        gzip.compress(b"WARC/1.1\r\nno header"),
        make_resource_record(b"inner"),
        embedded,
        b"last",
    ]
    members = [make_resource_record(block, level=0) for block in blocks]
    starts = list(accumulate(map(len, members), initial=0))[:-1]
    assert read_member_offsets(b"".join(members), split_bytes) == [
        (start - start % split_bytes, start) for start in starts
    ]


@pytest.mark.parametrize("split_bytes", [50, 999, 10**9])
def test_corrupt_members_raise_or_are_skipped_without_losing_valid_members(split_bytes):
    members = [
        make_resource_record(generate_text(200, seed).encode()) for seed in range(9)
    ]
    # Deliberately corrupt two members: overwrite bytes in one and truncate the last.
    members[4], members[8] = (
        members[4][:99] + b"\0\0\0" + members[4][102:],
        members[8][:-5],
    )
    starts = list(accumulate(map(len, members), initial=0))
    with pytest.raises(ValueError, match=f"byte {starts[4]}"):
        read_member_offsets(b"".join(members), split_bytes)
    member_offsets = read_member_offsets(
        b"".join(members), split_bytes, skip_damaged=True
    )
    assert [offset for _, offset in member_offsets] == starts[:4] + starts[5:8]


def test_pages_round_trip_with_any_split_size(spark, tmp_path):
    rows = [
        (
            n,
            f"https://example.org/{n}",
            f"<p>é\r\n\r\nWARC/1.1\r\n{generate_text(n * 9, n)}",
        )
        for n in range(60)
    ]
    output_dir = tmp_path / "with space%20"
    assert write_warc(documents(spark, rows, PAGE_COLUMNS), str(output_dir)) == 60
    assert (
        sum(
            gzip.decompress(path.read_bytes()).count(b"WARC-Type: ")
            for path in output_dir.glob("*.warc.gz")
        )
        == 60
    )
    for split_bytes in (2500, 1 << 20):
        records_df = read_warc(spark, str(output_dir), split_bytes)
        assert to_multiset(
            records_df.selectExpr("bigint(fields['page-id'])", "url", "string(payload)")
        ) == to_multiset(rows)
    with pytest.raises(FileExistsError):
        write_warc(documents(spark, rows, PAGE_COLUMNS), str(output_dir))


def test_reads_third_party_archive_and_reports_truncated_file_name(spark, tmp_path):
    warcinfo = b"WARC/1.0\r\nwarc-type:warcinfo\r\nNote: folded\r\n  line\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress(warcinfo * 2) + gzip.compress(warcinfo)[:20]
    )
    records_df = read_warc(spark, str(tmp_path), skip_damaged=True)
    actual_df = records_df.selectExpr(
        "record_type", "fields.note", "url", "http_headers", "string(payload)"
    )
    assert to_multiset(actual_df) == to_multiset(
        [("warcinfo", "folded line", None, None, "hi")] * 2
    )
    with pytest.raises(PythonException, match="a.warc.gz: no valid WARC member"):
        read_warc(spark, str(tmp_path)).collect()


def test_writes_revisit_records_only_for_duplicate_payloads_of_at_least_100_bytes(
    spark, tmp_path
):
    min_size_html = "é" * 50
    small_html = "x" * 99
    large_html = generate_text(400_000, 1)
    pages = [
        (5, min_size_html, 2),
        (2, min_size_html, None),
        (2, min_size_html, None),
        (None, min_size_html, 2),
    ]
    pages += [
        (3, small_html, None),
        (4, small_html, None),
        (6, None, None),
        (7, "", None),
    ]
    pages += [
        (8, large_html, None),
        (9, large_html, 8),
        (9, min_size_html, 2),
        (None, "y" * 200, None),
    ]
    rows = [
        (page_id, "http://a/ b\r\nPage-ID: 0" if page_id == 3 else None, html)
        for page_id, html, _ in pages
    ]
    documents(spark, rows, PAGE_COLUMNS).write.parquet(str(tmp_path / "pages.parquet"))

    def make_expected_row(page_id, html, original_page_id):
        payload = (html or "").encode()
        record_type = "revisit" if original_page_id else "response"
        return (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            record_type,
            original_page_id,
        )

    assert to_multiset(warc_round_trip(spark, str(tmp_path))) == to_multiset(
        make_expected_row(*page) for page in pages
    )


def test_empty_input_writes_directory_with_no_records(spark, tmp_path):
    assert write_warc(documents(spark, [], PAGE_COLUMNS), str(tmp_path / "none")) == 0
    assert read_warc(spark, str(tmp_path / "none")).isEmpty()

import base64
import gzip
import hashlib
import io
import random
from collections import Counter
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from hypothesis import given
from hypothesis import strategies as st

from haulwatt.llm import capture_index, jobs, warc, warc_format
from tests.llm.corpus import make_df, count_row_values, generate_prose
from tests.support import at, records

# Synthetic test pages; one URL and one payload deliberately imitate WARC syntax.
PAGES = [
    (1, "https://example.org/a", "<p>shared é</p>"),
    (5, "https://example.org/b", "<p>shared é</p>"),
    (3, None, "<p>shared é</p>"),
    (None, "https://example.org/no-id", "<p>shared é</p>"),
    (5, "https://example.org/b", "<p>shared é</p>"),
    (1, "https://example.org/same-id", "<p>another</p>"),
    (6, "", None),
    (7, "https://example.org/å ä", ""),
    (
        8,
        "https://example.org/\r\nWARC-Type: revisit\r\n\r\n",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00",
    ),
    (-9, "https://example.org/long", generate_prose("page", 300_000)),
]
ROWS = [dict(zip(("page_id", "url", "html"), page)) for page in PAGES]


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def local(uri):
    return Path(unquote(urlparse(uri).path))


def test_pages_round_trip_with_duplicate_payloads_as_revisits_of_max_id(spark, corpus):
    result = jobs.archive_pages(spark, corpus(pages=ROWS))
    payloads = [(html or "").encode() for _, _, html in PAGES]
    expected = Counter(
        (
            page[0],
            len(payload),
            digest(payload),
            "revisit" if refers_to else "response",
            refers_to,
        )
        for page, payload, refers_to in zip(
            PAGES, payloads, [5, None, 5, 5, None, None, 7, None, None, None]
        )
    )
    assert (
        count_row_values(
            result,
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
        )
        == expected
    )


def test_archives_are_valid_gzip_and_support_fetch_by_offset(spark, tmp_path):
    pages_df = make_df(spark, ROWS, "pages").coalesce(1)
    manifest_df = warc.write_archives(
        pages_df, str(tmp_path / "an archive"), min_revisit_bytes=1, file_bytes=1_500
    )
    manifest = records(manifest_df)
    assert len(manifest) > 1 and sum(file["records"] for file in manifest) == len(PAGES)
    assert all(local(file["path"]).stat().st_size == file["bytes"] for file in manifest)
    contents = [gzip.decompress(local(file["path"]).read_bytes()) for file in manifest]
    assert all(
        content.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        for content in contents
    )

    # Simulate a partial file left behind by a lost executor.
    (tmp_path / "an archive" / "pages-00000-lost.warc.gz").write_bytes(b"cut")
    captures = records(warc.read_archives(manifest_df, with_payloads=True))
    responses = [
        capture for capture in captures if capture["record_type"] == "response"
    ]
    stored_pages = [PAGES[1], *PAGES[4:]]
    assert count_row_values(responses, "page_id", "payload") == Counter(
        (i, (html or "").encode()) for i, _, html in stored_pages
    )
    assert all(
        warc.fetch_payload(c["path"], c["offset"], c["length"]) == c["payload"]
        for c in responses
    )
    original_record_id = next(
        capture["record_id"] for capture in responses if capture["page_id"] == 5
    )
    assert (
        b"".join(contents).count(f"WARC-Refers-To: {original_record_id}\r\n".encode())
        == 3
    )


@given(st.lists(st.binary(max_size=200), max_size=4))
def test_records_round_trip(blocks):
    encoded = b"".join(
        warc_format.encode_record({"WARC-Type": "resource"}, block, 6)
        for block in blocks
    )
    assert [
        record.block for record in warc_format.read_records(io.BytesIO(encoded))
    ] == blocks


def test_corrupt_archive_raises_error():
    # These archives are deliberately corrupted.
    record = warc_format.encode_record({"WARC-Type": "resource"}, b"content", 6)
    wrong_length = gzip.compress(
        gzip.decompress(record).replace(b"content", b"longer content")
    )
    for corrupt_record in (
        record[:-3],
        record[:20] + b"\xff" + record[21:],
        wrong_length,
    ):
        with pytest.raises(warc_format.CorruptArchiveError):
            list(warc_format.read_records(io.BytesIO(record + corrupt_record)))


@given(st.lists(st.lists(st.integers(0, 20)), max_size=11))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    merged = capture_index.loser_tree_merge([sorted(run) for run in runs])
    assert list(merged) == sorted(item for run in runs for item in run)


def test_url_key_canonicalizes_urls():
    assert (
        capture_index.url_key("https://www.Example.org:443/a/?y=2&x=1#top")
        == "org,example)/a?x=1&y=2"
    )
    assert capture_index.url_key("http://user@example.org") == "org,example)/"
    assert (
        capture_index.url_key("http://blog.example.org:8080/")
        == "org,example,blog:8080)/"
    )
    assert capture_index.url_key("About:blank") == "about:blank"


def test_index_is_globally_sorted_and_splits_hot_url_across_partitions(spark, out_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    rng = random.Random(0)
    captures = [
        (n, "hot" if n % 2 else f"site{rng.randrange(40)}", at(rng.randrange(10**6)))
        for n in range(600)
    ]
    rows = [
        (n, f"http://www.{site}.example/", f"version {n % 50}", captured_at)
        for n, site, captured_at in captures
    ]
    pages_df = session.createDataFrame(
        rows, "page_id long, url string, html string, captured_at timestamp"
    )
    index = capture_index.build_index(
        warc.read_archives(warc.write_archives(pages_df)), out_dir, part_rows=100
    )

    index_rows = records(capture_index.with_capture_positions(index), "position")
    assert [row["position"] for row in index_rows] == list(range(600))
    sort_keys = [(row["url_key"], row["captured_at"]) for row in index_rows]
    assert sort_keys == sorted(
        (f"example,{site})/", captured_at) for _, site, captured_at in captures
    )
    hot_rows = [row for row in index_rows if row["url_key"] == "example,hot)/"]
    assert [row["capture_number"] for row in hot_rows] == list(range(300)) and len(
        {row["part"] for row in hot_rows}
    ) >= 3
    stored_rows = records(
        session.read.parquet(out_dir), "_metadata.file_name", "_metadata.row_index"
    )
    assert [(row["url_key"], row["captured_at"]) for row in stored_rows] == sort_keys


@pytest.mark.parametrize(
    "given",
    ["timestamp_ntz'2025-02-03'", "'2025-02-03T01:00:00+01:00'", "date'2025-02-03'"],
)
def test_captured_at_is_preserved_across_input_types(spark, given):
    pages_df = make_df(spark, ROWS[:1], "pages").selectExpr(
        "*", f"{given} AS captured_at"
    )
    assert [
        row["captured_at"]
        for row in records(warc.read_archives(warc.write_archives(pages_df)))
    ] == [at()]


def test_job_matches_brute_force_on_random_pages(spark, corpus):
    rng = random.Random(0)
    bodies = [
        None,
        "",
        *(f"<p>{generate_prose(seed, 20, 'fr')}</p>" for seed in range(60)),
    ]
    pages = [
        (n, f"https://example.org/{rng.randrange(30)}", rng.choice(bodies))
        for n in range(-20, 230)
    ]
    expected = Counter()
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = max(n for n, _, other in pages if (other or "") == (html or ""))
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected[page_id, len(payload), digest(payload), *type_and_ref] += 1
    result = records(
        jobs.archive_pages(
            spark, corpus(pages=(dict(zip(ROWS[0], page)) for page in pages))
        ),
        "position",
    )
    assert (
        count_row_values(
            result,
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
        )
        == expected
    )
    keys = sorted(
        url.replace("https://example.org", "org,example)") for _, url, _ in pages
    )
    expected_index = [
        (position, key, position - keys.index(key)) for position, key in enumerate(keys)
    ]
    assert [
        (row["position"], row["url_key"], row["capture_number"]) for row in result
    ] == expected_index

"""ARC-to-WARC conversion tests. All captures are synthetic, and some files are deliberately corrupted."""

import base64
import gzip
import hashlib
import io

import pytest
from pyspark.sql import functions as F

from moneytrail.llm.archive_formats import CorruptArchiveError, read_arc
from moneytrail.llm.web_archives import (
    convert_arc_files,
    read_warc_files,
    resolve_revisits,
)

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# A payload with lines that look like ARC and WARC record headers.
BODY_WITH_RECORD_HEADERS = b"\n\nhttp://inner.example/ 0.0.0.0 19990101000000 text/html 5\r\n\r\nWARC/1.1\r\n\xff\x00"


def make_arc_record(
    version, url, block, date="20010203040506", content_type="text/html"
):
    v2_fields = " 200 - - 0 made-up.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.7 {date} {content_type}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_arc_file(version, *captures, compress=False):
    records = [
        (
            "filedesc://made-up.arc",
            b"%d 0 Test\nURL IP-address Archive-date\n" % version,
        ),
        *captures,
    ]
    encoded_records = [make_arc_record(version, *record) for record in records]
    return b"".join(
        map(gzip.compress, encoded_records) if compress else encoded_records
    )


def run_conversion(spark, folder, files, **options):
    (folder / "arc").mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / "arc" / name).parent.mkdir(exist_ok=True)
        (folder / "arc" / name).write_bytes(content)
    manifest = convert_arc_files(
        spark, str(folder / "arc"), str(folder / "warc"), **options
    ).collect()
    records = resolve_revisits(
        read_warc_files(spark, str(folder / "warc")), "url", "payload"
    ).collect()
    assert all(record.intact for record in records) and len(
        {record.record_id for record in records}
    ) == len(records)
    return manifest, {
        record.url: record for record in records if record.record_type != "warcinfo"
    }


def test_round_trips_arc_v1_and_v2(spark, tmp_path):
    large_payload = "é".encode() * 2_000_000
    payloads = {
        "http://a/": BODY_WITH_RECORD_HEADERS,
        "http://b/with%20space": large_payload,
        "http://c/": b"",
    }
    files = {
        "old one.arc": make_arc_file(
            1,
            ("http://a/", HTTP_HEADERS + BODY_WITH_RECORD_HEADERS),
            ("dns:a", b"192.0.2.7", "bad-date", "text/dns"),
        ),
        "sub/new.arc.gz": make_arc_file(
            2, ("http://b/with space", HTTP_HEADERS + large_payload), compress=True
        )
        + make_arc_file(
            1, ("http://c/", b"HTTP/1.0 200 OK\n\n", "199912312359"), compress=True
        ),
    }
    manifest, records = run_conversion(spark, tmp_path, files)
    assert sorted(tuple(row[2:]) for row in manifest) == [
        (1, 0, 1, None),
        (2, 0, 0, None),
    ]
    for url, payload in payloads.items():
        digest = f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
        record = records[url]
        assert (record.record_type, record.payload, record.payload_digest) == (
            "response",
            payload,
            digest,
        )
    assert (records["dns:a"].record_type, records["dns:a"].payload) == (
        "resource",
        b"192.0.2.7",
    )
    dates = [records[url].date for url in ("http://a/", "http://c/", "dns:a")]
    assert dates == [
        "2001-02-03T04:05:06Z",
        "1999-12-31T23:59:00Z",
        "1970-01-01T00:00:00Z",
    ]


class TestPayloadDeduplication:
    FILES = {
        "a.arc": make_arc_file(
            1,
            ("http://1/", HTTP_HEADERS + b"same", "20030101000000"),
            ("http://2/", HTTP_HEADERS),
        ),
        "b.arc": make_arc_file(
            2,
            ("http://3/", HTTP_HEADERS + b"same", "20020101000000"),
            ("http://4/", HTTP_HEADERS),
            ("http://5/", b"HTTP/1.1 203 Other\r\n\r\nsame", "20020101000000"),
        ),
    }

    @staticmethod
    def references(records):
        return {
            url: record.original.url
            for url, record in records.items()
            if record.record_type == "revisit"
        }

    def test_earliest_capture_keeps_payload_and_rerun_is_idempotent(
        self, spark, tmp_path
    ):
        _, records = run_conversion(spark, tmp_path, self.FILES)
        expected = {
            "http://1/": "http://3/",
            "http://5/": "http://3/",
            "http://4/": "http://2/",
        }
        assert self.references(records) == expected
        revisit = records["http://5/"]
        assert (revisit.payload, revisit.original.payload) == (
            b"",
            b"same",
        ) and "203" in revisit.http_headers
        assert revisit.payload_digest == records["http://3/"].payload_digest

        first_run_output = {
            path: path.read_bytes() for path in (tmp_path / "warc").iterdir()
        }
        convert_arc_files(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
        assert {
            path: path.read_bytes() for path in (tmp_path / "warc").iterdir()
        } == first_run_output

    @pytest.mark.usefixtures("no_broadcasts")
    def test_respects_custom_preference_and_min_revisit_bytes(self, spark, tmp_path):
        sort_key = F.nullif("url", F.lit("http://1/"))
        _, records = run_conversion(
            spark, tmp_path, self.FILES, prefer=sort_key, min_revisit_bytes=1
        )
        assert self.references(records) == {
            "http://1/": "http://5/",
            "http://3/": "http://5/",
        }


def test_converts_records_preceding_corruption(spark, tmp_path):
    captures = [(f"http://{n}/", HTTP_HEADERS + b"%d" % n * 50) for n in range(4)]
    files = {
        "cut.arc": make_arc_file(1, *captures[:2])[:-20],
        "cut.arc.gz": make_arc_file(2, *captures[2:], compress=True)[:-20],
    }
    manifest, records = run_conversion(
        spark, tmp_path, files | {"other.arc": b"not an archive"}
    )
    assert sorted(records) == ["http://0/", "http://2/"]
    assert len(manifest) == 3 and all(row.damage for row in manifest)


def test_modified_payload_fails_integrity_check(spark, tmp_path):
    run_conversion(
        spark,
        tmp_path,
        {"a.arc": make_arc_file(1, ("http://a/", HTTP_HEADERS + b"payload"))},
    )
    (path,) = (tmp_path / "warc").iterdir()
    (tmp_path / "changed").mkdir()
    (tmp_path / "changed/a.warc").write_bytes(
        gzip.decompress(path.read_bytes()).replace(b"\npayload", b"\nPayload")
    )
    assert [
        row.intact
        for row in read_warc_files(spark, str(tmp_path / "changed")).collect()
    ] == [True, False]


def test_handles_empty_input_directory(spark, tmp_path):
    assert run_conversion(spark, tmp_path, {}) == ([], {})


@pytest.mark.parametrize(
    "content",
    [
        make_arc_file(3),
        make_arc_record(1, "http://no-version-block/", b""),
        make_arc_file(2) + make_arc_record(1, "http://too-few-fields/", b""),
        make_arc_file(1)
        + b"http://a/ 192.0.2.7 20010203040506 text/html 999999999999999\nshort",
    ],
)
def test_rejects_malformed_arc_framing(content):
    with pytest.raises(CorruptArchiveError):
        list(read_arc(io.BytesIO(content)))

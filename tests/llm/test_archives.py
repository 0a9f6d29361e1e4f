"""Round-trip tests for the ARC-to-WARC converter and the WARC reader. All crawl data is synthetic."""

import base64
import gzip
import hashlib
import io
import random
import re
import zlib
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, rows_of
from tierlake.llm import arc, salvage, warc

HTTP = b"HTTP/1.0 200 OK\r\nServer: made-up\r\n\r\n"
HTTP_TYPE = "application/http;msgtype=response"


def record(
    version,
    url,
    content,
    date="20010203040506",
    content_type="text/html",
    ip_address="192.0.2.7",
):
    v2_fields = " 200 - - 0 crawl.arc" * (version == 2)
    return (
        f"{url} {ip_address} {date} {content_type}{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
    )


def make_version_block(version):
    block = f"{version} 0 Made Up\nURL IP-address Archive-date Content-type Archive-length\n\n".encode()
    return record(
        version,
        "filedesc://crawl.arc",
        block,
        "19990101000000",
        "text/plain",
        "0.0.0.0",
    )


def parse_captures(*parts):
    return list(arc.read_captures([io.BytesIO(b"".join(parts))], "crawl.arc"))


def salvage_captures(*gzip_members):
    return list(
        arc.read_captures(
            salvage.iter_gzip_segments(io.BytesIO(b"".join(gzip_members))),
            "crawl.arc.gz",
        )
    )


def sha1(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def members(path):
    """Yield the decompressed content of each gzip member in a file."""
    data = path.read_bytes()
    while data:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(data)
        data = decompressor.unused_data


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([1, 2]),
            st.lists(st.binary() | st.just(record(1, "dns:in.test", b"x"))),
        )
    )
)
def test_splits_records_by_declared_length_in_mixed_version_files(files):
    parts = [
        make_version_block(v)
        + b"".join(record(v, "http://a.test/", HTTP + body) for body in bodies)
        for v, bodies in files
    ]
    captures = parse_captures(*parts)
    assert [c.payload for c in captures if c.record_type != "warcinfo"] == [
        body for _, bodies in files for body in bodies
    ]
    assert len({capture.record_id for capture in captures}) == len(captures)


@pytest.mark.parametrize("version", [1, 2])
def test_normalizes_types_dates_and_addresses_from_malformed_headers(version):
    captures = parse_captures(
        make_version_block(version),
        record(
            version,
            "http://a.test/a b/é",
            HTTP + b"page",
            "200102030405",
            "text/html; charset=x",
        ),
        record(
            version,
            "dns:a.test",
            b"a.test. IN A 192.0.2.7",
            "20010203040506789",
            "text/dns",
            "-",
        ),
        record(
            version,
            "ftp://a.test/x",
            b"plain",
            "20011399000000",
            "text/plain; charset=x",
            "2001:db8::1",
        ),
        record(version, "http://a.test/old", b"", "-", "no-type"),
    )
    assert [capture[2:7] for capture in captures] == [
        (
            "warcinfo",
            "1999-01-01T00:00:00Z",
            "filedesc://crawl.arc",
            None,
            "application/warc-fields",
        ),
        (
            "response",
            "2001-02-03T04:05:00Z",
            "http://a.test/a%20b/%C3%A9",
            "192.0.2.7",
            HTTP_TYPE,
        ),
        ("response", "2001-02-03T04:05:06Z", "dns:a.test", None, "text/dns"),
        (
            "resource",
            "1999-01-01T00:00:00Z",
            "ftp://a.test/x",
            "2001:db8::1",
            "text/plain; charset=x",
        ),
        (
            "resource",
            "1999-01-01T00:00:00Z",
            "http://a.test/old",
            "192.0.2.7",
            "application/octet-stream",
        ),
    ]


def test_preserves_corrupt_data_and_resumes_parsing():
    page = record(2, "http://a.test/", HTTP + b"whole")
    v1_record = record(1, "http://b.test/", b"stray")
    captures = parse_captures(
        make_version_block(2), b"\x00junk\n", page, v1_record, page[:-3]
    )[1:]
    assert [(c.record_type, c.payload.strip(), c.truncated) for c in captures] == [
        ("metadata", b"\x00junk", False),
        ("response", b"whole", False),
        ("metadata", v1_record.strip(), False),
        ("response", b"who", True),
    ]


def test_corrupt_gzip_member_affects_only_its_own_record():
    pages = (
        record(2, "http://a.test/", HTTP + body) for body in (b"one", b"two", b"three")
    )
    version_block, before, member, after = map(
        gzip.compress, [make_version_block(2), *pages]
    )
    for offset in range(1, len(member)):
        flipped = (
            member[:offset] + bytes([member[offset] ^ 0x11]) + member[offset + 1 :]
        )
        for corrupted in (flipped, member[:offset]):
            actual = [
                (c.record_type, c.payload)
                for c in salvage_captures(version_block, before, corrupted, after)[1:]
            ]
            assert actual[::2] == [("response", b"one"), ("response", b"three")]
            assert (
                actual[1] in [("metadata", corrupted), ("response", b"two")]
                and len(actual) == 3
            )


def test_recovers_records_from_truncated_single_member_gzip():
    bodies = [random.Random(seed).randbytes(3_000_000) for seed in range(4)]
    compressed = gzip.compress(
        make_version_block(1)
        + b"".join(record(1, "http://a.test/", HTTP + body) for body in bodies),
        1,
    )
    *complete, last = salvage_captures(compressed[:-100_000])[1:]
    assert [c.payload for c in complete] == bodies[:3] and not any(
        c.truncated for c in complete
    )
    assert (
        last.truncated
        and len(last.payload) > 2_800_000
        and bodies[3].startswith(last.payload)
    )


def test_preserves_long_line_resembling_header():
    line = b"a - " * 250_000 + b"\n"
    assert [
        c.payload.strip() for c in parse_captures(make_version_block(2), line)[1:]
    ] == [line.strip()]


def test_converts_corrupt_and_misnamed_files(spark, tmp_path):
    parts = [
        make_version_block(1),
        *(record(1, f"http://{name}.test/", HTTP + name.encode()) for name in "ab"),
    ]
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc/zeroed.arc.gz").write_bytes(
        bytes(20) + b"".join(map(gzip.compress, parts))[20:]
    )
    (tmp_path / "arc/unpacked.arc.gz").write_bytes(b"".join(parts))
    report_df = arc.convert_to_warc(
        spark, str(tmp_path / "arc"), str(tmp_path / "warc")
    )
    assert report_df.groupBy().sum("response", "revisit", "metadata").first() == (
        2,
        2,
        1,
    )


def test_validates_digests_in_common_encodings(spark, tmp_path):
    sha1_hex = hashlib.sha1(b"x").hexdigest()
    sha256_base64 = base64.b64encode(hashlib.sha256(b"x").digest()).decode()
    with open(tmp_path / "a.warc", "w") as file:
        for block_digest in (
            f"sha1:{sha1_hex}",
            f"SHA1:{sha1(b'x').lower()}",
            f"sha-256:{sha256_base64}",
        ):
            fields = f"WARC-Type: revisit\nWARC-Payload-Digest: sha1:{sha1_hex}\nWARC-Block-Digest: {block_digest}"
            file.writelines(
                f"WARC/1.1\n{fields}\nContent-Length: 1\n\n{block}\n\n"
                for block in "xy"
            )
    actual_df = warc.read_warc(spark, str(tmp_path)).select(
        "number", "intact", "payload_digest"
    )
    assert_rows_equal(actual_df, [(i, i % 2 == 0, sha1(b"x")) for i in range(6)])


@pytest.fixture
def crawl(tmp_path):
    """Write an empty ARC file and three with duplicate payloads: uncompressed, gzipped whole and gzipped per record."""

    def make_arc_records(version, *pages):
        records = (
            record(version, f"http://{name}.test/", HTTP + body, f"200{y}0101")
            for name, y, body in pages
        )
        return [make_version_block(version), *records]

    crawl_dir = tmp_path / "old crawl"
    large_payload = b"\r\n\r\nWARC/1.1\r\n\xff" * 800_000
    (crawl_dir / "sub").mkdir(parents=True)
    (crawl_dir / "a.arc").write_bytes(
        b"".join(
            make_arc_records(
                1, ("a", 5, b"shared"), ("b", 5, b""), ("c", 5, large_payload)
            )
        )
    )
    (crawl_dir / "b.arc.gz").write_bytes(
        gzip.compress(b"".join(make_arc_records(2, ("d", 1, b"shared"), ("e", 6, b""))))
    )
    truncated_record = record(1, "http://g.test/", HTTP + b"shared and more")[:-10]
    (crawl_dir / "sub/b.arc.gz").write_bytes(
        b"".join(
            map(
                gzip.compress,
                [*make_arc_records(1, ("f", 9, b"shared")), truncated_record],
            )
        )
    )
    (crawl_dir / "empty.arc").touch()
    payloads = {
        "a": b"shared",
        "b": b"",
        "c": large_payload,
        "d": b"shared",
        "e": b"",
        "f": b"shared",
        "g": b"shared",
    }
    return str(crawl_dir), {
        f"http://{name}.test/": payload for name, payload in payloads.items()
    }


@pytest.mark.parametrize(
    ("options", "originals"),
    [
        ({}, {"a": "d", "f": "d", "e": "b"}),
        ({"min_revisit_bytes": 1, "prefer": "target_uri"}, {"d": "a", "f": "a"}),
    ],
)
def test_payloads_round_trip_and_are_deduplicated(
    spark, tmp_path, crawl, options, originals
):
    crawl_dir, payloads = crawl
    options = {
        name: F.col(value) if name == "prefer" else value
        for name, value in options.items()
    }
    report_df = arc.convert_to_warc(spark, crawl_dir, str(tmp_path / "warc"), **options)
    assert report_df.agg(F.sum("response"), F.sum("revisit")).first() == (
        7 - len(originals),
        len(originals),
    )
    records_df = warc.resolve_revisits(
        warc.read_warc(spark, str(tmp_path / "warc")), "target_uri", "payload"
    )
    payload_md5 = F.md5(F.coalesce("payload", "original.payload"))
    pages_df = records_df.filter("record_type <> 'warcinfo'").select(
        "target_uri", payload_md5, "payload_digest", "original.target_uri", "intact"
    )
    original_uris = {
        f"http://{name}.test/": f"http://{original}.test/"
        for name, original in originals.items()
    }
    expected = [
        (uri, hashlib.md5(p).hexdigest(), sha1(p), original_uris.get(uri), True)
        for uri, p in payloads.items()
    ]
    assert_rows_equal(pages_df, expected)


def test_output_conforms_to_warc_spec_and_is_deterministic(spark, tmp_path, crawl):
    def convert():
        arc.convert_to_warc(spark, crawl[0], str(tmp_path / "warc"))
        return {
            path.name: list(members(path))
            for path in (tmp_path / "warc").glob("*.warc.gz")
        }

    files = convert()
    assert convert() == files
    fields_by_id = {}
    for member in (
        member for file_members in files.values() for member in file_members
    ):
        header, _, rest = member.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (
            version == "WARC/1.1"
            and rest[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        )
        assert fields["WARC-Block-Digest"] == f"sha1:{sha1(rest[:-4])}"
        assert re.fullmatch(r"<urn:uuid:[0-9a-f-]{36}>", fields["WARC-Record-ID"])
        fields_by_id[fields["WARC-Record-ID"]] = fields
    fields_by_uri = {
        fields.get("WARC-Target-URI"): fields for fields in fields_by_id.values()
    }
    revisit = fields_by_uri["http://a.test/"]
    assert len(fields_by_id) == 10 and fields_by_uri["http://g.test/"]["WARC-Truncated"]
    assert (
        fields_by_id[revisit["WARC-Refers-To"]]["WARC-Date"]
        == revisit["WARC-Refers-To-Date"]
        == "2001-01-01T00:00:00Z"
    )
    assert (
        fields_by_id[revisit["WARC-Warcinfo-ID"]]["WARC-Filename"] in files
        and "identical" in revisit["WARC-Profile"]
    )


def test_reader_accepts_third_party_records_and_detects_corruption(spark, tmp_path):
    def make_third_party_record(block, digest):
        fields = "warc-type: response\nWARC-Date: 2020-01-02T03:04:05Z\nWARC-Target-URI:\n http://a.test/\n"
        header = f"WARC/1.0\n{fields}WARC-Block-Digest: {digest}\nContent-Length: {len(block)}\n\n"
        return header.encode() + block + b"\n\n"

    (tmp_path / "a.warc").write_bytes(
        make_third_party_record(HTTP + b"one", "md5:unchecked")
        + make_third_party_record(HTTP + b"two", "sha1:WRONG")
    )
    records_df = warc.read_warc(spark, str(tmp_path))
    server_header = warc.http_header(F.col("http_headers"), "SERVER")
    actual = rows_of(
        records_df, "payload", "intact", "date", "target_uri", server_header
    )
    common_fields = datetime(2020, 1, 2, 3, 4, 5), "http://a.test/", "made-up"
    assert actual == [(b"one", True, *common_fields), (b"two", False, *common_fields)]
    (tmp_path / "b.warc").write_bytes(b"something else")
    with pytest.raises(Exception, match="is no WARC record"):
        warc.read_warc(spark, str(tmp_path)).collect()


def resource(body):
    return warc.compress_record({"WARC-Type": "resource"}, body, 6)


def test_corrupt_warc_member_affects_only_its_own_record():
    before, member, after = map(resource, (b"one", b"two", b"three"))
    for offset in range(1, len(member)):
        for corrupted in (
            member[:offset] + bytes([member[offset] ^ 0x11]) + member[offset + 1 :],
            member[:offset],
        ):
            segments = salvage.iter_gzip_segments(
                io.BytesIO(before + corrupted + after)
            )
            actual = [
                (bool(fields), block)
                for segment in segments
                for fields, block in warc.parse_records(segment)
            ]
            assert actual[::2] == [(True, b"one"), (True, b"three")]
            assert (
                actual[1] in [(False, corrupted), (True, b"two")] and len(actual) == 3
            )


def test_lenient_reader_isolates_corrupt_records_and_continues(spark, tmp_path):
    first, second, third = map(resource, (b"one", b"WARC/1.1\r\n\r\n", b"three"))
    zeroed = bytes(9) + first[9:]
    truncated_header = b"WARC/1.1\nWARC-Ty\n"
    invalid_length_header = b"WARC/1.0\nContent-Length: x\n\n"
    (tmp_path / "a.warc.gz").write_bytes(zeroed + second + third)
    (tmp_path / "b.warc").write_bytes(
        truncated_header
        + gzip.decompress(second)
        + invalid_length_header
        + gzip.decompress(third)
        + b"junk"
    )
    records_df = warc.read_warc(spark, str(tmp_path), strict=False)
    assert rows_of(
        records_df,
        F.substring_index("file", "/", -1),
        "number",
        "record_type",
        "intact",
        "payload",
    ) == [
        ("a.warc.gz", 0, None, False, zeroed),
        ("a.warc.gz", 1, "resource", True, b"WARC/1.1\r\n\r\n"),
        ("a.warc.gz", 2, "resource", True, b"three"),
        ("b.warc", 0, None, False, truncated_header),
        ("b.warc", 1, "resource", True, b"WARC/1.1\r\n\r\n"),
        ("b.warc", 2, None, False, invalid_length_header),
        ("b.warc", 3, "resource", True, b"three"),
        ("b.warc", 4, None, False, b"\r\n\r\njunk"),
    ]
    with pytest.raises(Exception, match="zlib inflate failed"):
        warc.read_warc(spark, str(tmp_path / "a.warc.gz")).collect()


def test_empty_directory_produces_no_records(spark, tmp_path):
    assert (
        arc.convert_to_warc(spark, str(tmp_path), str(tmp_path / "warc")).count() == 0
    )
    assert warc.read_warc(spark, str(tmp_path)).count() == 0

"""Tests for WARC I/O and replica fixity audits. Pages are synthetic, and the corruption is intentional."""

import base64
import gzip
import hashlib
from datetime import UTC, datetime
from itertools import accumulate
from random import Random

import pytest

from stallbook.llm.fixity import audit_replicas, build_merkle_trees
from stallbook.llm.tables import PAGES
from stallbook.llm.warc import (
    read_warc_files,
    iter_records,
    resource_record,
    write_warc,
)
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import with_conflicting_columns

RANGES = (1 << 10, 1 << 13)


def make_warc_record(record_id, block=None):
    block = f"page {record_id} ".encode() * 9 if block is None else block
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    headers = f"warc-record-id: <{record_id}>\r\nWARC-Date: 2026\r\nWARC-Block-Digest: sha1:{digest}"
    return (
        f"WARC/1.0\r\n{headers}\r\nContent-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


RECORDS = [make_warc_record(record_id) for record_id in range(300)]
OFFSETS = [0, *accumulate(map(len, RECORDS))]


def make_corrupted_archive(replacements):
    return b"".join(replacements.get(i, record) for i, record in enumerate(RECORDS))


def run_audit(spark, **replicas):
    def build_trees(files):
        files_df = spark.createDataFrame(
            list(files.items()), "file string, content binary"
        ).coalesce(1)
        return build_merkle_trees(
            with_conflicting_columns(files_df, "level", "offset", "replica"), RANGES
        )

    return audit_replicas(
        {name: build_trees(files) for name, files in replicas.items()}, RANGES
    )


def select_faults(audit):
    return audit.faults.select("replica", "record_id", "fault", "offset")


def test_warc_round_trip_preserves_page_bytes(spark, tmp_path):
    pages = [
        (1, "http://a.example/é\r\nX: y", "<p>é🙂\r\n\r\nWARC/1.1\r\n"),
        (None, None, None),
    ]
    pages.append((3, "u", "x" * 3_000_000))
    df = make_df(spark, PAGES, pages + pages[:1]).repartition(2)
    fetched_at = datetime(2026, 1, 1, tzinfo=UTC)
    write_warc(
        df.select(resource_record(df.page_id, df.url, df.html, fetched_at)),
        str(tmp_path / "a b/crawl"),
    )

    files = dict(read_warc_files(spark, str(tmp_path / "a b")).collect())
    records = [
        record for content in files.values() for record in iter_records(bytes(content))
    ]
    assert "crawl/part-00000.warc.gz" in files
    assert all(record.is_sound for record in records)
    assert sorted(
        (record.url, record.data.partition(b"\r\n\r\n")[2][:-4].decode())
        for record in records
    ) == [
        ("about:blank", ""),
        *[("http://a.example/é%20%20X:%20y", pages[0][2])] * 2,
        ("u", pages[2][2]),
    ]


def test_reader_preserves_all_bytes_and_recovers_from_corruption():
    rng, archive = Random(1), b"".join(RECORDS[:20])
    for _ in range(500):
        offset = rng.randrange(len(archive))
        content = (
            archive[:offset]
            + rng.randbytes(rng.randrange(3))
            + archive[offset + rng.randrange(40) :]
        )
        records = list(iter_records(content))
        assert b"".join(record.data for record in records) == content
        assert (
            len({record.data for record in records if record.is_sound} & set(RECORDS))
            >= 18
        )


def test_corrupt_gzip_member_affects_only_its_own_record():
    members = [gzip.compress(record) for record in RECORDS[:5]]
    members[2] = members[2][:30] + b"\xff\xff" + members[2][32:]
    records = list(iter_records(b"".join(members)[:-3]))
    assert [record.record_id for record in records if record.is_sound] == [
        "<0>",
        "<1>",
        "<3>",
        "<4>",
    ]
    assert sum(not record.is_sound for record in records) == 2


def test_merkle_roots_match_regardless_of_compression_and_skip_traversal(spark):
    uncompressed = make_corrupted_archive({})
    file_gzip = gzip.compress(make_corrupted_archive({}))
    record_gzip = b"".join(map(gzip.compress, RECORDS))
    audit = run_audit(
        spark,
        a={"f": uncompressed, "e": b""},
        b={"f": file_gzip, "e": None},
        c={"f": record_gzip, "e": b""},
    )
    report_df = audit.report().select("file", "n_records", "roots_agree", "fault")
    assert_same_rows(report_df, [("f", 300, True, None), ("e", 0, True, None)] * 3)
    assert audit.visited.isEmpty()


def test_locates_bit_flip_by_visiting_one_node_per_level(spark):
    audit = run_audit(
        spark,
        a={
            "f": make_corrupted_archive(
                {200: RECORDS[200].replace(b"page", b"pagd", 1)}
            )
        },
        b={"f": make_corrupted_archive({})},
    )
    assert_same_rows(select_faults(audit), [("a", "<200>", "damaged", OFFSETS[200])])
    expected_nodes = [
        ("f", level, OFFSETS[200] // size * size)
        for level, size in enumerate([*RANGES, 1 << 40], start=1)
    ]
    assert_same_rows(audit.visited, expected_nodes)


def test_attributes_faults_to_correct_replica_and_ignores_shifted_records(spark):
    audit = run_audit(
        spark,
        a={
            "f": make_corrupted_archive(
                {10: RECORDS[10].replace(b"2026", b"1999"), 250: b""}
            )
        },
        b={"f": make_corrupted_archive({20: RECORDS[20][:-30]})},
        c={
            "f": make_corrupted_archive(
                {298: b"noise" + make_warc_record("new") + RECORDS[298]}
            )
        },
    )
    assert_same_rows(
        select_faults(audit),
        [
            ("a", "<10>", "altered", OFFSETS[10]),
            ("b", "<20>", "damaged", OFFSETS[20]),
            ("a", "<250>", "missing", OFFSETS[250] - 30),
            ("c", None, "unreadable", OFFSETS[298]),
            ("c", "<new>", "surplus", OFFSETS[298] + 5),
        ],
    )


@pytest.mark.parametrize(
    ("first", "second", "faults"),
    [
        pytest.param(
            make_warc_record(1, b"x"),
            make_warc_record(1, b"y"),
            [("b", "<1>", "altered", 0)],
            id="a tie goes to the first",
        ),
        pytest.param(
            RECORDS[0] * 2,
            RECORDS[0],
            [("b", "<0>", "missing", OFFSETS[1])],
            id="repeated records",
        ),
        pytest.param(
            RECORDS[0], None, [("b", "<0>", "missing", 0)], id="an absent file"
        ),
        pytest.param(
            *[RECORDS[0][:-9]] * 2,
            [(name, "<0>", "damaged", 0) for name in "ab"],
            id="copied damage",
        ),
    ],
)
def test_reports_faults_with_two_replicas(spark, first, second, faults):
    assert_same_rows(
        select_faults(
            run_audit(spark, a={"f": first}, b={"f": second} if second else {})
        ),
        faults,
    )


def test_empty_replicas_produce_empty_report(spark):
    assert run_audit(spark, a={}, b={}).report().collect() == []

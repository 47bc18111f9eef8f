"""Test feed file parsing. All file contents, including the malformed ones, are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from retailtide.schemas import FEED_FILES
from retailtide.sources.feed_files import LARGE_FILE_BYTES, parse_feed_files
from retailtide.sources.landing import read_landing
from tests.building import make_df, values


def parse_files(spark, *files):
    rows = [
        {"file_id": n, "format": file_format, "body": body}
        for n, (file_format, body) in enumerate(files)
    ]
    return parse_feed_files(make_df(spark, FEED_FILES, rows))


def test_matches_fields_by_name_ignoring_case_and_order(spark):
    parsed_df = parse_files(
        spark,
        (
            "csv",
            '\N{BYTE ORDER MARK}"Close(%)",Extra,Extra,TICKER,Trade Type\r\n1.5,x,y, A ,\r\n',
        ),
        (
            "json",
            '{"trade type": "retail", "Ticker": "B", "close(%)": "-2", "EPS": "NaN"}',
        ),
    )
    assert values(
        parsed_df, "ticker", "trade_type", "close_percent", "eps", "malformed"
    ) == [
        (" A ", None, 1.5, None, False),
        ("B", "retail", -2.0, None, False),
    ]


def test_flags_malformed_lines_and_skips_blank_lines_without_renumbering(spark):
    parsed_df = parse_files(
        spark, ("csv", 'ticker,eps\n\nA,1\nB\n \t\nC,1,2\nD,"1\nA,1')
    )
    assert values(parsed_df, "line_no", "malformed", "ticker", "unparsed") == [
        (3, False, "A", None),
        (4, True, None, "B"),
        (6, True, None, "C,1,2"),
        (7, True, None, 'D,"1'),
        (8, False, "A", None),
    ]


def test_files_without_data_lines_produce_no_rows(spark):
    files = ("csv", None), ("csv", ""), ("csv", "busy"), ("xml", "a\nb"), (None, "a\nb")
    assert parse_files(spark, *files).isEmpty()


def test_parses_all_lines_of_large_file(spark):
    num_rows = LARGE_FILE_BYTES // 100
    body = "ticker,eps,name\n" + "".join(
        f"A,{n},{'x' * 100}\n" for n in range(num_rows)
    )
    assert values(parse_files(spark, ("csv", body)), "line_no", "eps") == [
        (n + 2, n) for n in range(num_rows)
    ]


def test_read_landing_handles_mixed_formats_and_corrupt_files(spark, tmp_path):
    (tmp_path / "late").mkdir()
    (tmp_path / "a.CSV").write_text("Ticker,Close(%)\nA,1\n")
    (tmp_path / "late" / "b.jsonl").write_bytes(
        b'{"ticker": "B", "close(%)": 2}\n\xff\xfe\n'
    )
    pq.write_table(pa.table({"Close(%)": [3], "TICKER": ["C"]}), tmp_path / "c.parquet")
    pq.write_table(
        pa.table({"ticker": ["D"], "close_percent": [0.1 + 0.2]}),
        tmp_path / "d.parquet",
    )
    (tmp_path / "e.parquet").write_text("cut off")
    (tmp_path / "notes.txt").write_text("ticker\nX\n")

    assert values(
        read_landing(spark, str(tmp_path)), "malformed", "ticker", "close_percent"
    ) == [
        (False, "A", 1.0),
        (False, "B", 2.0),
        (False, "C", 3.0),
        (False, "D", 0.1 + 0.2),
        (True, None, None),
        (True, None, None),
    ]


@pytest.mark.parametrize(
    "line",
    [
        '{"ticker":"A"}] junk {"ticker":"B"}',
        '{},{"sentinel":""}]',
        "{},{}",
        "[{}]",
        "null",
    ],
)
def test_json_line_must_be_exactly_one_object(spark, line):
    assert values(parse_files(spark, ("json", line)), "malformed", "ticker") == [
        (True, None)
    ]


def test_tolerates_invalid_utf8_and_corrupt_pages_in_parquet(spark, tmp_path):
    invalid_utf8 = pa.array([b"A\xff"]).view(pa.string())
    for name in ("bad text [1]", "damaged", "sound"):
        tickers = invalid_utf8 if name.startswith("bad") else [name]
        pq.write_table(
            pa.table({"Ticker": tickers, "eps": ["7"]}), tmp_path / f"{name}.parquet"
        )
    content = (tmp_path / "damaged.parquet").read_bytes()
    (tmp_path / "damaged.parquet").write_bytes(content[:4] + bytes(40) + content[44:])
    assert values(read_landing(spark, str(tmp_path)), "malformed", "ticker", "eps") == [
        (False, "A\N{REPLACEMENT CHARACTER}", 7.0),
        (False, "sound", 7.0),
        (True, None, None),
    ]


def test_preserves_line_numbers_when_file_is_split_across_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 500)
    body = "".join(f"{n},A\r\n\r\n" for n in range(400))
    (tmp_path / "long.csv").write_bytes(
        f"\N{BYTE ORDER MARK}eps,ticker\r\n{body}".encode()
    )
    parsed_df = read_landing(session, str(tmp_path))
    assert values(parsed_df, "line_no", "eps", "ticker") == [
        (2 * n + 2, n, "A") for n in range(400)
    ]

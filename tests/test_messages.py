"""Tests for message encoding and decoding. The corrupted values are synthetic."""

import json
import random

from tests.comparing import assert_rows_equal
from tests.samples import make_df, make_messages
from tillroll.jobs.quarantine import decode_and_quarantine
from tillroll.sources.tables import SnapshotTable

# Message value -> (expected status, expected invoice number).
DECODE_CASES = {
    b' {"InvoiceNo": " 7 "}\n': ("ok", " 7 "),
    b'{"InvoiceNo": "1", "InvoiceNo": "2"}': ("ok", "2"),
    b'{"InvoiceNo": "1", "InvoiceNo": null}': ("ok", None),
    b'{"invoiceno": "1", "Shop": {"InvoiceNo": "2"}}': ("ok", None),
    b'{"InvoiceNo" : 1e2}': ("ok", "1e2"),
    b'{"InvoiceNo":-2.50}': ("ok", "-2.50"),
    b'{"InvoiceNo": true}': ("ok", "true"),
    b'{"InvoiceNo": [1,"a"]}': ("ok", '[1,"a"]'),
    rb'{"InvoiceNo": "\"Quantity\": 5\t"}': ("ok", '"Quantity": 5\t'),
    b'{"InvoiceNo":{"Quantity":5}}': ("ok", '{"Quantity":5}'),
    b'{"InvoiceNo":[1e2,2.50]}': ("ok", "[1e2,2.50]"),
    rb'{"Invoice\u004eo": 1e2, "Note": "a, [b"}': ("ok", "1e2"),
    rb' { "A": 1, "InvoiceNo" : [ {"}\"": [ ]} , "a," ] } ': (
        "ok",
        r'[ {"}\"": [ ]} , "a," ]',
    ),
    b"{}": ("ok", None),
    **dict.fromkeys([b"", None], ("empty", None)),
    **dict.fromkeys(
        [
            b" ",
            b"null",
            b"7",
            b'[{"InvoiceNo": "1"}]',
            b'[{"InvoiceNo": 1}]',
            b'{"InvoiceNo": [1,]}',
            b'{"InvoiceNo": "1"',
            b'{"InvoiceNo": "1",}',
            b'{"InvoiceNo": "1"} and more',
            b'{"InvoiceNo": "1"},{"InvoiceNo": "2"}',
            b'{"InvoiceNo": "1"},{"InvoiceNo": "2"}]',
            b"{'InvoiceNo': '1'}",
            b'{"InvoiceNo": 01}',
            b'{"InvoiceNo": NaN}',
            b'{"InvoiceNo": "a\nb"}',
            b'{"InvoiceNo": "\xe9", "Quantity": 1}',
        ],
        ("malformed", None),
    ),
}


def test_undecodable_messages_are_quarantined_with_raw_bytes(spark, tmp_path):
    quarantine = SnapshotTable(spark, tmp_path)
    decoded_df = decode_and_quarantine(
        make_df(spark, "topic_messages", make_messages(DECODE_CASES)), quarantine
    )
    assert decoded_df.count() == len(DECODE_CASES)
    expected = [
        (value, status) for value, (status, _) in DECODE_CASES.items() if status != "ok"
    ]
    assert_rows_equal(quarantine.read().select("msg_value", "status"), expected)

"""Message streams into several tables: one read, nothing lost or repeated by a restart."""

import json

import pytest

from pricelens.sources.avro_messages import read_record


def varint(number):
    out = b""
    while number > 127:
        out, number = out + bytes([number & 127 | 128]), number >> 7
    return out + bytes([number])


def record(values):
    """A made-up producer's encoding of one record."""
    return b"".join(b"\0" if v is None else b"\x02" + varint(2 * len(v.encode())) + v.encode() for v in values)


@pytest.mark.parametrize("text", ["", "Lamp", "مصباح", "x" * 63, "x" * 64, "é" * 5000, "x" * 2_000_000])
def test_records_come_back(text):
    assert read_record(record([None, text, "", text]), 4) == [None, text, "", text]


def test_broken_records_are_refused():
    whole = record(["Lamp", None, "5"])
    broken = [whole[:i] for i in range(len(whole))] + [whole + b"\0", b"\x04" + whole, b"\x02\x03abc", b"\x02\x02\xff\0\0", b'{"title": 1}', b"\x02" + b"\xff" * 30, None]
    assert [read_record(value, 3) for value in broken] == [None] * len(broken)

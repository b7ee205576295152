"""Writing small dBASE files for tests of the DBF reader."""

from __future__ import annotations

import struct


def write_dbf(path: str, fields: list[tuple[str, str, int, int]], rows: list[dict],
              deleted: list[bool] | None = None, encoding: str = "cp866") -> None:
    """Write rows as a dBASE III file.

    ``fields`` holds (name, type, length, decimals) with types C, N, D or L;
    a None value is written blank and a date value is 'YYYY-MM-DD' text.
    """
    deleted = deleted or [False] * len(rows)
    record_length = 1 + sum(f[2] for f in fields)
    header_length = 32 + 32 * len(fields) + 1
    out = bytearray(struct.pack("<B3BIHH20x", 0x03, 124, 1, 1, len(rows), header_length, record_length))
    for name, kind, length, decimals in fields:
        out += struct.pack("<11sc4xBB14x", name.upper().encode("ascii"), kind.encode("ascii"), length, decimals)
    out += b"\r"
    for row, gone in zip(rows, deleted):
        out += b"*" if gone else b" "
        for name, kind, length, _ in fields:
            value = row.get(name)
            if value is None:
                text = ""
            elif kind == "D":
                text = value.replace("-", "")
            elif kind == "L":
                text = "T" if value else "F"
            else:
                text = str(value)
            raw = text.encode(encoding)
            if len(raw) > length:
                raise ValueError(f"{name} value wider than {length}: {text!r}")
            out += raw.rjust(length) if kind == "N" else raw.ljust(length)
    out += b"\x1a"
    with open(path, "wb") as f:
        f.write(bytes(out))

"""Helpers for writing small monthly source files. All trips and file corruption are synthetic."""

from __future__ import annotations

import gzip
from pathlib import Path

YELLOW_HEADER = "VendorID,tpep_pickup_datetime,PULocationID,DOLocationID,payment_type,fare_amount,total_amount"
GREEN_HEADER = YELLOW_HEADER.replace("tpep", "lpep")


def make_trip_line(
    pickup_datetime: str, total_amount: float = 10.0, payment_type: int = 1
) -> str:
    return f"1,{pickup_datetime},1,2,{payment_type},8.0,{total_amount}"


def write_csv(path: Path, header: str, *lines: str) -> Path:
    """Write a CSV header and data lines, gzip-compressed if the path ends in ``.gz``."""
    content = "".join(f"{line}\n" for line in (header, *lines)).encode()
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    return path


def truncate_file(path: Path) -> None:
    """Truncate a file to half its size to simulate an interrupted download."""
    content = path.read_bytes()
    path.write_bytes(content[: len(content) // 2])

"""Helpers for writing input files and reading job output."""

import csv
import json
import shutil
from pathlib import Path

import pyarrow.parquet as pq

from gleanery.sources.store import TableStore


def write_files(target_dir: Path, contents: dict[str, str | None]) -> str:
    for name, content in contents.items():
        (target_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (target_dir / name).write_bytes((content or "").encode())
    return str(target_dir)


def deliver_table_part(
    data_dir: str, table_name: str, target_dir: Path, part_index: int, n_parts: int
) -> str:
    """Write one of `n_parts` round-robin partitions of a table to `target_dir`."""
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    target_dir.mkdir(exist_ok=True)
    pq.write_table(
        arrow_table.take(list(range(part_index, len(arrow_table), n_parts))),
        target_dir / f"{part_index}.parquet",
    )
    return str(target_dir)


def copy_with_partial_table(
    data_dir: str, table_name: str, target_dir: Path, fraction: float
) -> str:
    """Copy all tables to `target_dir`, truncating `table_name` to the first `fraction` of its rows."""
    shutil.copytree(data_dir, target_dir)
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    pq.write_table(
        arrow_table[: int(fraction * len(arrow_table))],
        target_dir / f"{table_name}.parquet",
    )
    return str(target_dir)


def read_part_texts(store: TableStore, table_name: str) -> list[str]:
    part_files = [
        path
        for folder in store.folders(table_name)
        for path in sorted(Path(folder).glob("part-*"))
    ]
    return [path.read_bytes().decode() for path in part_files]


def read_output_lines(store: TableStore, table_name: str) -> list[str]:
    return "".join(read_part_texts(store, table_name)).split("\n")[:-1]


def read_json_output(store: TableStore, table_name: str) -> list[dict]:
    return [json.loads(line) for line in read_output_lines(store, table_name)]


def read_csv_output(store: TableStore, table_name: str) -> list[dict]:
    return [
        row
        for text in read_part_texts(store, table_name)
        for row in csv.DictReader(text.splitlines(keepends=True))
    ]

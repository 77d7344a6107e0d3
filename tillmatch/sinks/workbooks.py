"""One multi-sheet ``.xlsx`` workbook per store, written by executor tasks.

All tables of a run are stacked as rows of (store, sheet, sort keys, cells).
First, tasks render stretches of them as compressed sheet rows; a store's table is
cut by day and rank, so a large store spreads over many tasks. Then one task per
store joins its finished stretches, which are a small part of the rows' size, into
the workbook. The job returns a manifest: rows per (store, sheet) and the
workbook's path.
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.parse
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillmatch.session import ship_package
from tillmatch.sinks.xlsx import MAX_SHEET_ROWS, Piece, WorkbookJoiner, packed_rows

MANIFEST_SCHEMA = "store string, sheet string, rows bigint, path string"
PIECE_SCHEMA = "store string, sheet int, day date, part bigint, turn int, rows bigint, size bigint, crc bigint, data binary"
# Rows of a stretch, and parts that a table without a rank is cut into.
PIECE_ROWS = 50_000
UNRANKED_PARTS = 16


@dataclass(frozen=True)
class Sheet:
    """A table to split by store: its sheet name, the column holding the
    store, the day and rank columns that order its rows where present, and
    the columns written (all by default)."""

    name: str
    df: DataFrame
    store_col: str
    day_col: str | None = None
    rank_col: str | None = None
    columns: Sequence[str] | None = None

    def written_columns(self) -> list[str]:
        return list(self.columns) if self.columns is not None else list(self.df.columns)

    def readers(self) -> list[Callable | None]:
        """For each written column, what turns its JSON form into a cell value."""
        kinds = {T.DateType: dt.date.fromisoformat, T.TimestampNTZType: dt.datetime.fromisoformat}
        return [kinds.get(type(self.df.schema[name].dataType)) for name in self.written_columns()]


def workbook_name(store: str | None) -> str:
    """File name of a store's workbook; a missing store gets its own name."""
    if store is None:
        return "no-store.xlsx"
    return "store=" + urllib.parse.quote(store, safe="") + ".xlsx"


def continued_name(name: str, part: int) -> str:
    """Name of the ``part``-th sheet of a table, within the 31-character limit."""
    suffix = f" ({part})"
    return name[: 31 - len(suffix)] + suffix


def _stacked(sheets: Sequence[Sheet]) -> DataFrame:
    parts = []
    for index, sheet in enumerate(sheets):
        cells = F.to_json(F.struct(*[F.col(c) for c in sheet.written_columns()]), {"ignoreNullFields": "false"})
        day = F.col(sheet.day_col).cast("date") if sheet.day_col else F.lit(None).cast("date")
        rank = F.col(sheet.rank_col).cast("bigint") if sheet.rank_col else F.lit(None).cast("bigint")
        part = F.floor(rank / PIECE_ROWS) if sheet.rank_col else F.pmod(F.xxhash64(cells), F.lit(UNRANKED_PARTS))
        parts.append(
            sheet.df.select(
                F.col(sheet.store_col).cast("string").alias("_store"), F.lit(index).alias("_sheet"), day.alias("_day"),
                part.cast("bigint").alias("_part"), rank.alias("_rank"), cells.alias("_cells"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _renderer(sheets: Sequence[Sheet], piece_rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns sorted rows into stretches of one store, sheet, day and part, each compressed by itself."""
    names, readers = [s.written_columns() for s in sheets], [s.readers() for s in sheets]

    def cells_of(sheet: int, cells: str) -> list:
        values = json.loads(cells)
        found = [values.get(name) for name in names[sheet]]
        return [read(v) if read and v is not None else v for v, read in zip(found, readers[sheet])]

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, turn, rows = None, 0, []
        pieces: list[tuple] = []

        def end_piece() -> None:
            done = packed_rows(rows)
            pieces.append((*place, turn, len(rows), done.size, done.crc, done.data))

        def handed_over() -> pa.RecordBatch:
            types = [pa.string(), pa.int32(), pa.date32(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            batch = pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*pieces), types)], ["store", "sheet", "day", "part", "turn", "rows", "size", "crc", "data"])
            pieces.clear()
            return batch

        for batch in batches:
            for *here, cells in zip(*(batch.column(i).to_pylist() for i in range(5))):
                if rows and (here != place or len(rows) >= piece_rows):
                    end_piece()
                    turn, rows = turn + 1 if here == place else 0, []
                place = here
                rows.append(cells_of(here[1], cells))
            # Most pieces hold one day of a store, so they go on together.
            if pieces:
                yield handed_over()
        if rows:
            end_piece()
            yield handed_over()

    return render


def _rendered(stacked: DataFrame, sheets: Sequence[Sheet], piece_rows: int) -> DataFrame:
    keys = ["_store", "_sheet", "_day", "_part"]
    ordered = stacked.repartition(*keys).sortWithinPartitions(*keys, "_rank", "_cells")
    return ordered.select(*keys, "_cells").mapInArrow(_renderer(sheets, piece_rows), PIECE_SCHEMA)


def write_store_workbooks(
    sheets: Sequence[Sheet], root: str, max_sheet_rows: int = MAX_SHEET_ROWS, piece_rows: int = PIECE_ROWS
) -> DataFrame:
    """Write one workbook per store under ``root`` and return the manifest.

    Dates and times are date cells, numbers are number cells. A sheet holds at
    most ``max_sheet_rows`` rows, its header included (the format's own limit by
    default); a table with more rows for one store continues on sheets named
    ``<name> (2)``, ``<name> (3)`` and so on, and the manifest still counts it
    under its own name."""
    stacked = _stacked(sheets)
    ship_package(stacked.sparkSession)
    names, headers = [s.name for s in sheets], [s.written_columns() for s in sheets]
    root = root.rstrip("/")
    piece_rows = min(piece_rows, max_sheet_rows - 1)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = pafs.FileSystem.from_uri(root) if "://" in root else (pafs.LocalFileSystem(), root.removeprefix("file:"))
        fs.create_dir(base, recursive=True)
        book = stream = store = sheet = None
        counts: dict[int, int] = {}

        def finished() -> pa.RecordBatch:
            book.close()
            stream.close()
            path = f"{root}/{workbook_name(store)}"
            columns = [[store] * len(counts), [names[i] for i in counts], list(counts.values()), [path] * len(counts)]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(columns, (pa.string(), pa.string(), pa.int64(), pa.string()))], ["store", "sheet", "rows", "path"])

        for batch in batches:
            for row in batch.to_pylist():
                if book is None or row["store"] != store:
                    if book:
                        yield finished()
                    store, sheet, counts = row["store"], None, {}
                    stream = fs.open_output_stream(f"{base}/{workbook_name(store)}")
                    book = WorkbookJoiner(stream)
                if row["sheet"] != sheet:
                    sheet, continued, held = row["sheet"], 1, 1
                    counts[sheet] = 0
                    book.start_sheet(names[sheet], headers[sheet])
                elif held + row["rows"] > max_sheet_rows:
                    continued, held = continued + 1, 1
                    book.start_sheet(continued_name(names[sheet], continued), headers[sheet])
                book.add(Piece(row["data"], row["size"], row["crc"]))
                held += row["rows"]
                counts[sheet] += row["rows"]
        if book:
            yield finished()

    last = lambda name: F.col(name).asc_nulls_last()
    pieces = _rendered(stacked, sheets, piece_rows).repartition("store")
    return pieces.sortWithinPartitions(last("store"), "sheet", last("day"), last("part"), "turn").mapInArrow(join, MANIFEST_SCHEMA)

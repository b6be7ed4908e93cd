"""Executor-side decoding of raw file bytes into string columns.

Null handling, type casting and cleaning are left to Spark expressions.
"""

import csv
import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from decimal import Context, Decimal
from itertools import chain, islice, zip_longest
from string import ascii_uppercase, digits
from xml.etree import ElementTree

import pyarrow as pa
from pyarrow import csv as arrow_csv

# Spark reads staged blocks in batches of thousands, so blocks must be small for a batch to fit in memory.
RECORDS_PER_BLOCK = 100
_BYTES_PER_BATCH = 8 << 20
_MAX_CELL_LENGTH = 2**31 - 1
_MAX_COLUMN_LETTERS = 3
_MAX_INTEGER_DIGITS = 19
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-F]{2})_")
_DECODE_ERRORS = (
    ValueError,
    LookupError,
    EOFError,
    OSError,
    RuntimeError,
    csv.Error,
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
)

Record = Sequence[str | None]


def decode_files(
    batches: Iterable[pa.RecordBatch],
    required: Mapping[str, Sequence[str]],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Decode each file into numbered record blocks. A rejected file yields one empty block with the reason."""
    blocks, buffered_bytes = [], 0
    for file in _rows(batches):
        file_metadata = {
            "file_id": file["file_id"],
            "source_table": file["source_table"],
        }
        for block_index, block in enumerate(_decode_file_blocks(file, required)):
            blocks.append(file_metadata | block | {"block": block_index})
            buffered_bytes += block["cells"].nbytes
            if buffered_bytes >= _BYTES_PER_BATCH:
                yield _to_record_batch(blocks, schema)
                blocks, buffered_bytes = [], 0
    if blocks:
        yield _to_record_batch(blocks, schema)


def csv_records(content: bytes) -> Iterator[Record]:
    """Yield the header and records of a UTF-8 CSV file, skipping empty lines."""
    csv.field_size_limit(_MAX_CELL_LENGTH)
    lines = io.TextIOWrapper(io.BytesIO(content), encoding="utf-8-sig", newline="")
    header = None
    # Append an empty sentinel line, which parses as an empty record unless a quote is unclosed.
    for record in csv.reader(chain(lines, ["\n"])):
        if record:
            header = header or record
            if len(record) > len(header):
                raise ValueError("a record is longer than the header")
            yield record
    if record:
        raise ValueError("a quote is left open")


def workbook_records(content: bytes) -> Iterator[Record]:
    """Yield the rows of an XLSX workbook's first sheet in tab order, skipping rows with no cells."""
    with zipfile.ZipFile(io.BytesIO(content)) as package:
        if corrupt_part := package.testzip():
            raise ValueError(f"the part {corrupt_part} is damaged")
        sheet_path, shared_strings = _find_first_sheet(package)
        for row in _iter_elements(package, sheet_path, "row"):
            cells, column_index, namespace = {}, -1, _namespace(row)
            for cell in row.findall(f"{namespace}c"):
                address = cell.get("r")
                column_index = (
                    _column_letters_to_index(address.rstrip(digits))
                    if address
                    else column_index + 1
                )
                cells[column_index] = _cell_text(cell, namespace, shared_strings)
            if cells:
                yield list(map(cells.get, range(max(cells) + 1)))


READERS = {".csv": csv_records, ".xlsx": workbook_records}


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for index in range(batch.num_rows):
            yield batch.slice(index, 1).to_pylist()[0]


def _to_record_batch(blocks: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    cells = [block.pop("cells") for block in blocks]
    batch = pa.RecordBatch.from_pylist(blocks, schema)
    return batch.set_column(
        schema.get_field_index("cells"), "cells", pa.concat_arrays(cells)
    )


def _decode_file_blocks(
    file: dict, required: Mapping[str, Sequence[str]]
) -> list[dict]:
    """Decode all blocks of a file eagerly, since even its last record can cause the whole file to be rejected."""
    readers = [
        reader
        for extension, reader in READERS.items()
        if file["file_name"].endswith(extension)
    ]
    if not readers or file["source_table"] not in required:
        return [
            _make_block(
                "unsupported",
                reason="unknown source" if readers else "unknown file extension",
            )
        ]
    if file.get("fault"):
        return [_make_block("unreadable", reason=file["fault"])]
    try:
        records = readers[0](file["file_bytes"] or b"")
        header = next(records, [])
        indices = _column_indices(
            header, required[file["source_table"]], file.get("headers")
        )
        table = (
            _try_read_csv_with_arrow(file["file_bytes"], len(header))
            if readers[0] is csv_records
            else None
        )
        chunks = (
            _to_columnar_batches(records, header)
            if table is None
            else table.to_batches(RECORDS_PER_BLOCK)
        )
        blocks = [
            _make_block(
                "loaded", len(chunk), {name: chunk[i] for name, i in indices.items()}
            )
            for chunk in chunks
        ]
        return blocks or [
            _make_block("loaded", 0, dict.fromkeys(indices, pa.array([], pa.string())))
        ]
    except _DECODE_ERRORS as error:
        return [_make_block("unreadable", reason=str(error))]


def _column_indices(
    header: Record, required: Sequence[str], renames: Sequence[dict] | None
) -> dict[str, int]:
    """Validate the header and map each column name to the index of its first occurrence."""
    if not header:
        raise ValueError("the file is empty")
    if renames:
        header = list(
            map(
                {rename["header"]: rename["column_name"] for rename in renames}.get,
                header,
            )
        )
    if missing := [name for name in required if name not in header]:
        raise ValueError(f"the header lacks {', '.join(missing)}")
    return {name: header.index(name) for name in header if name is not None}


def _try_read_csv_with_arrow(content: bytes, num_columns: int) -> pa.Table | None:
    """Parse CSV records with Arrow. Return None if the file is malformed or a record has the wrong field count."""
    names = list(map(str, range(num_columns)))
    # Append a sentinel record, which parses unchanged unless a quote is unclosed.
    content += b"\n" + b"," * (num_columns - 1) + b"end\n"
    try:
        table = arrow_csv.read_csv(
            pa.BufferReader(content),
            arrow_csv.ReadOptions(
                column_names=names, use_threads=False, block_size=len(content)
            ),
            arrow_csv.ParseOptions(newlines_in_values=True),
            arrow_csv.ConvertOptions(column_types=dict.fromkeys(names, pa.string())),
        )
    except pa.ArrowInvalid:
        return None
    return table.slice(1, len(table) - 2) if table[-1][-1].as_py() == "end" else None


def _to_columnar_batches(
    records: Iterator[Record], header: Record
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(records, RECORDS_PER_BLOCK)):
        columns = enumerate(zip_longest(header, *chunk))
        yield pa.record_batch(
            {str(i): pa.array(cells[1:], pa.string()) for i, cells in columns}
        )


def _make_block(
    status: str,
    num_records: int = 0,
    columns: dict | None = None,
    reason: str | None = None,
) -> dict:
    columns = columns or {}
    values = pa.concat_arrays([pa.array([], pa.string()), *columns.values()])
    values_by_column = pa.ListArray.from_arrays(
        [num_records * i for i in range(len(columns) + 1)], values
    )
    cells = pa.ListArray.from_arrays([0, len(columns)], values_by_column)
    return {
        "status": status,
        "reason": reason,
        "records": num_records,
        "names": list(columns),
        "cells": cells,
    }


def _find_first_sheet(package: zipfile.ZipFile) -> tuple[str, dict[int, str]]:
    """Return the path of the first sheet and the workbook's shared strings, keyed by index."""
    workbook_path = _read_relationships(package, "")["officeDocument"]
    rels = _read_relationships(package, workbook_path)
    sheet_ids = [
        value
        for sheet in _iter_elements(package, workbook_path, "sheet")
        for attribute, value in sheet.items()
        if attribute.endswith("}id")
    ]
    shared_strings = (
        _iter_elements(package, rels["sharedStrings"], "si")
        if "sharedStrings" in rels
        else ()
    )
    return rels[sheet_ids[0]], dict(enumerate(map(_rich_text, shared_strings)))


def _read_relationships(package: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return a package part's relationship targets, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    rels = {}
    for rel in _iter_elements(
        package, posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        rels[rel.attrib["Id"]] = rels[posixpath.basename(rel.attrib["Type"])] = target
    return rels


def _iter_elements(
    package: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream the XML elements matching `tag` in any namespace, to avoid loading a large sheet into memory."""
    namespaced_suffix = f"}}{tag}"
    with package.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(namespaced_suffix) or element.tag == tag:
                yield element
                element.clear()


def _namespace(element: ElementTree.Element) -> str:
    return element.tag[: element.tag.find("}") + 1]


def _column_letters_to_index(letters: str) -> int:
    """Convert spreadsheet column letters to a zero-based index, e.g. A to 0 and AA to 26."""
    if len(letters) > _MAX_COLUMN_LETTERS:
        raise ValueError(f"{letters!r} is no column of a sheet")
    number = 0
    for letter in letters:
        number = number * 26 + ascii_uppercase.index(letter) + 1
    return number - 1


def _cell_text(
    cell: ElementTree.Element, namespace: str, shared_strings: dict[int, str]
) -> str | None:
    cell_type = cell.get("t")
    if cell_type == "inlineStr":
        return "".join(map(_rich_text, cell.findall(f"{namespace}is")))
    value = cell.findtext(f"{namespace}v")
    if not value or cell_type == "e":
        return None
    if cell_type == "s":
        return shared_strings[int(value)]
    if cell_type == "b":
        return str(value == "1")
    return (
        _normalize_integer_text(value)
        if cell_type in (None, "n") and not value.isdigit()
        else value
    )


def _normalize_integer_text(text: str) -> str:
    """Format whole numbers as integers. XLSX has no integer type and may store 3 as `3.0` or `3E0`."""
    value = Decimal(text, Context(traps=[]))
    is_integer = (
        value.is_finite()
        and value.adjusted() < _MAX_INTEGER_DIGITS
        and value == value.to_integral_value()
    )
    return str(int(value)) if is_integer else text


def _rich_text(item: ElementTree.Element) -> str:
    namespace = _namespace(item)
    text = "".join(
        run.findtext(f"{namespace}t", "")
        for run in (item, *item.findall(f"{namespace}r"))
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)

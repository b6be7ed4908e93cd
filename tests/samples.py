"""Synthetic test data, including deliberately mis-decoded text and corrupt files."""

import csv
import io
import math
import random
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from offercast.schemas import SOURCE_SCHEMAS, FeatureSpec
from offercast.sizing import create_summary_df

FILE_COLUMNS = (
    "file_id bigint, source_table string, file_name string, file_bytes binary"
)
SMALL_SPEC = FeatureSpec(numeric=("strong", "weak", "noise"), categorical=("color",))

_SPREADSHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def table(schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return create_summary_df(SparkSession.active(), rows, schema)


def source(name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame for one of the five source tables. Columns omitted from a row are null."""
    schema = SOURCE_SCHEMAS[name]
    return create_summary_df(
        SparkSession.active(),
        [[row.get(n) for n in schema.names] for row in rows],
        schema,
    )


def make_labelled_rows(count: int, seed: int = 0) -> DataFrame:
    """Generate rows for `SMALL_SPEC` whose label depends on `strong`, on `color` being red, and weakly on `weak`."""
    rng = np.random.default_rng(seed)
    strong, weak, noise = rng.normal(size=(3, count))
    color = rng.choice(["red", "green", "blue"], count)
    label = rng.random(count) < 1 / (
        1 + np.exp(-(2.5 * strong + 0.7 * weak + 2 * (color == "red") - 0.6))
    )
    columns = {
        "panel_key": np.arange(count).astype(str),
        "strong": 100 + 20 * strong,
        "weak": weak,
    }
    columns |= {"noise": noise, "color": color, "label": label.astype(np.int32)}
    return SparkSession.active().createDataFrame(pa.table(columns)).coalesce(2)


def make_csv_bytes(rows: Iterable[Sequence]) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    return buffer.getvalue().encode()


def make_sheet_xml(rows: Iterable[Sequence]) -> str:
    """Serialize rows as worksheet XML with inline strings. Cells whose value is None are omitted."""

    def render_cell(address: str, value) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value, {chr(13): "&#13;"})}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    return "".join(
        "<row>"
        + "".join(
            render_cell(f"{chr(65 + i)}{row_number}", value)
            for i, value in enumerate(row)
        )
        + "</row>"
        for row_number, row in enumerate(rows, start=1)
    )


def make_workbook(*sheets: str, shared_strings: str = "") -> bytes:
    """Build an XLSX workbook from `sheets`. Parts are numbered in reverse, so the first sheet's part sorts last."""

    def render_relationships(targets: Mapping[str, tuple[str, str]]) -> str:
        items = (
            f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in targets.items()
        )
        return f"<Relationships>{''.join(items)}</Relationships>"

    sheet_rels = {
        f"tab{i}": ("worksheet", f"worksheets/sheet{len(sheets) - i}.xml")
        for i in range(len(sheets))
    }
    sheets_xml = "".join(
        f'<sheet name="{rel_id}" r:id="{rel_id}"/>' for rel_id in sheet_rels
    )
    parts = {
        "_rels/.rels": render_relationships(
            {"book": ("officeDocument", "xl/workbook.xml")}
        ),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": render_relationships(
            sheet_rels | {"text": ("sharedStrings", "/xl/sharedStrings.xml")}
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NAMESPACE}">{shared_strings}</sst>',
    }
    for (_, part), rows_xml in zip(sheet_rels.values(), sheets, strict=True):
        parts[f"xl/{part}"] = (
            f'<worksheet xmlns="{_SPREADSHEET_NAMESPACE}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def make_skewed_tables(num_customers: int = 90, seed: int = 7) -> dict[str, list[dict]]:
    """Generate the five source tables. One customer has a third of the rows, and each panel has many duplicates."""
    rng = random.Random(seed)

    def maybe_replace(value, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.03 else value

    def random_amount(scale: float) -> float | None:
        return maybe_replace(
            rng.random() * scale,
            None,
            math.nan,
            math.inf,
            -math.inf,
            -scale,
            1000 * scale,
            0.0,
        )

    def random_category(*common_values: str) -> str | None:
        edge_cases = (
            None,
            "",
            " ",
            "None",
            "aÃ±o",
            "año",
            "a=b",
            'it\'s \\ "€"',
            "😀",
            "￮",
            "a,b\r\nc",
        )
        return rng.choice(edge_cases if rng.random() < 0.2 else common_values)

    def make_ids(customer_id: int, obligation_id: int) -> dict:
        return {
            "customer_id": maybe_replace(customer_id, None),
            "obligation_id": maybe_replace(obligation_id, None),
        }

    def random_compact_date(month: int) -> int | None:
        return maybe_replace(
            rng.choice([month, month * 100 + 28, month * 10**9]),
            None,
            0,
            -month,
            202413,
            20241,
        )

    def random_load_time() -> datetime | None:
        return rng.choice(
            [
                None,
                datetime(2024, 12, 31, 23, 59, 59),
                datetime(2024, 6, 1),
                datetime(2025, 1, 1),
            ]
        )

    tables = {name: [] for name in SOURCE_SCHEMAS}
    months = [202410, 202411, 202412, 202501, 202502]
    for i in range(num_customers):
        customer_id = -(2**62) if i == 0 else i
        for obligation_id in range(
            1000 * i, 1000 * i + (num_customers // 2 if i == 0 else 1)
        ):
            for month, next_month in zip(months, months[1:], strict=False):
                propensity = rng.random()
                for _ in range(rng.choice([0, *[1] * 10, 2])):
                    fields = {
                        "installment": random_amount(900),
                        "paid": random_amount(700),
                        "payment_flag": random_category("AL DÍA", "MORA"),
                    }
                    fields |= {
                        "cutoff": random_compact_date(month),
                        "loaded_at": random_load_time(),
                    }
                    tables["payments"].append(
                        make_ids(customer_id, obligation_id) | fields
                    )
                for _ in range(rng.choice([0, *[1] * 10, 2])):
                    fields = {
                        "p_propensity": maybe_replace(propensity, -1.0, 0.5),
                        "p_early_alert": random_amount(1),
                    }
                    fields |= {
                        "p_self_cure": random_amount(1),
                        "batch": maybe_replace(rng.choice([1, 2, 10]), None, -3),
                    }
                    fields |= {
                        "cutoff": random_compact_date(month),
                        "loaded_at": random_load_time(),
                    }
                    tables["obligation_scores"].append(
                        make_ids(customer_id, obligation_id) | fields
                    )
                row = make_ids(customer_id, obligation_id) | {
                    "period": random_compact_date(next_month)
                }
                row["origin_obligation_id"] = maybe_replace(obligation_id, None, 5)
                if next_month == months[-1]:
                    tables["score_spine"].append(row)
                else:
                    label = int(propensity + rng.gauss(0, 0.15) > 0.5)
                    tables["train_spine"].append(
                        row | {"label": maybe_replace(label, None, -1, 9)}
                    )
        for _ in range(30 if i == 0 else rng.choice([0, 1, 1, 1, 2, 2, 2, 3, 3, 5])):
            row = {
                "snapshot_id": len(tables["customer_snapshots"]),
                "customer_id": maybe_replace(customer_id, None),
            }
            row |= {
                "snapshot_year": maybe_replace(
                    rng.choice([2024, 2025]), None, 0, 10_000
                )
            }
            row |= {"snapshot_month": maybe_replace(rng.choice([1, 12]), None, 0, 13)}
            row |= {
                "ingestion_day": rng.choice([1, 31, None]),
                "last_maintained": random_compact_date(202301),
            }
            row |= {
                name: random_amount(5000)
                for name in ("income", "assets", "expenses", "net_worth", "min_wage")
            }
            row |= {
                "customer_type": random_category("INDIVIDUO", "COMPAÑÍA"),
                "segment": random_category("HOGARES", "CAMPO"),
            }
            row |= {
                "subsegment": random_category("Pequena", "peque#o", "PEQUEÑA", "ALTO"),
                "remarks": random_category("NA", " x "),
            }
            tables["customer_snapshots"].append(row)

    for position, (name, rows) in enumerate(tables.items(), start=1):
        rows += [rows[-7 * position]] * 25
        if name in ("payments", "obligation_scores"):
            rows += [
                [row for row in rows if row["cutoff"] == months[-2]][position]
            ] * 25
        rng.shuffle(rows)
    return tables


def write_portfolio(output_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write the source tables, the same rows as landing files, and saved models covering every model family."""
    files = []
    for name, schema in SOURCE_SCHEMAS.items():
        rows, arrow_schema = tables.get(name, []), to_arrow_schema(schema)
        if "cutoff" in schema.names:
            arrow_schema = arrow_schema.append(
                pa.field("loaded_at", pa.timestamp("us"))
            )
        pq.write_table(
            pa.Table.from_pylist(rows, arrow_schema), output_dir / f"{name}.parquet"
        )
        if records := [[row[column] for column in schema.names] for row in rows]:
            files += [
                (name, "a.csv", make_csv_bytes([schema.names, *records[n::4]]))
                for n in range(3)
            ]
            files += [
                (
                    name,
                    "b.xlsx",
                    make_workbook(make_sheet_xml([schema.names, *records[3::4]])),
                )
            ]
    if files:
        files.append(("payments", "cut.xlsx", files[-1][2][:100]))
    file_schema = pa.schema(
        {
            "file_id": pa.int64(),
            "source_table": pa.string(),
            "file_name": pa.string(),
            "file_bytes": pa.binary(),
        }
    )
    deliveries = [
        dict(zip(file_schema.names, (file_id, *file), strict=True))
        for file_id, file in enumerate(files)
    ]
    pq.write_table(
        pa.Table.from_pylist(deliveries, file_schema),
        output_dir / "landing_files.parquet",
    )
    pq.write_table(
        pa.Table.from_pylist(_make_saved_models()), output_dir / "saved_models.parquet"
    )
    return str(output_dir)


def _make_saved_models() -> list[dict]:
    def make_tree(
        tree_id: int, threshold: float, leaf_values: Sequence[float]
    ) -> list[dict]:
        splits = [
            (1, "p_propensity", None, threshold, None),
            (3, "payment_flag", "año", 0.5, None),
        ]
        nodes = splits + [
            (node, None, None, None, value)
            for node, value in zip((2, 6, 7), leaf_values, strict=True)
        ]
        fields = ("tree", "node", "feature", "category", "threshold", "leaf_value")
        return [dict(zip(fields, (tree_id, *node), strict=True)) for node in nodes]

    terms = [
        {
            "feature": "p_propensity",
            "category": None,
            "center": 0.5,
            "spread": 0.25,
            "weight": 1.5,
        },
        {
            "feature": "batch",
            "category": "10",
            "center": 0.25,
            "spread": 2.0,
            "weight": -0.5,
        },
    ]
    models = {
        40: ("logistic", 0.1, terms, []),
        3: (
            "forest",
            0.0,
            [],
            make_tree(9, 0.8, [0.25, 0.5, 1.0]) + make_tree(2, 0.2, [0.0, 0.75, 1.0]),
        ),
        7: ("tree", 0.0, [], make_tree(1, 0.5, [0.5, 1.0, 0.0])),
        8: (
            "boosted",
            -0.1,
            [],
            make_tree(1, 0.6, [-0.4, 0.7, 0.2]) + make_tree(2, 0.3, [-0.3, 0.15, 0.9]),
        ),
        41: ("logistic", 0.1, terms, []),
    }
    fields = ("model_id", "model_family", "intercept", "terms", "nodes")
    return [
        dict(zip(fields, (model_id, *model), strict=True))
        for model_id, model in models.items()
    ]

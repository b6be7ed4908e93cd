"""Model persistence as Parquet rows of terms or tree nodes, which any SQL engine can query."""

import re
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, size

from offercast.ml.encoding import EncodedColumn
from offercast.ml.models import LogisticModel, Model, TreeModel, validate_node_count
from offercast.sources.folders import create_marker, list_names

# Parquet cannot split a row, so a champion with more nodes than this is stored as several rows, one per file.
NODES_PER_ROW = 250_000

_TEXT, _DOUBLE = pa.string(), pa.float64()
_TERM_TYPE = pa.struct(
    {
        "feature": _TEXT,
        "category": _TEXT,
        "center": _DOUBLE,
        "spread": _DOUBLE,
        "weight": _DOUBLE,
    }
)
_NODE_TYPE = pa.struct(
    {
        "tree": pa.int32(),
        "node": pa.int32(),
        "feature": _TEXT,
        "category": _TEXT,
        "threshold": _DOUBLE,
        "leaf_value": _DOUBLE,
    }
)


class NoModelError(LookupError):
    """Scoring was asked for, but no model is saved."""


def read_models(models_df: DataFrame) -> dict[int, Model]:
    """Load all models from a table with one row per model, in ascending `model_id` order."""
    return {
        row["model_id"].as_py(): _deserialize_model(row)
        for row in _collect_model_rows(models_df)
    }


def load_serving_model(models_df: DataFrame) -> Model:
    """Load the model with the smallest `model_id` from a table of saved models."""
    (model,) = read_models(models_df.orderBy("model_id").limit(1)).values()
    return model


def model_to_dataframe(spark: SparkSession, model_id: int, model: Model) -> DataFrame:
    """Serialize the model to one or more rows, each holding at most `NODES_PER_ROW` nodes."""
    terms, nodes = [], pa.array([], _NODE_TYPE)
    if isinstance(model, LogisticModel):
        terms = [
            asdict(c) | {"weight": w}
            for c, w in zip(model.columns, model.weights, strict=True)
        ]
    else:
        nodes = pa.RecordBatch.from_pandas(
            model.nodes, pa.schema(_NODE_TYPE)
        ).to_struct_array()
    offsets = [*range(0, max(len(nodes), 1), NODES_PER_ROW), len(nodes)]
    row_count = len(offsets) - 1
    data = {
        "model_id": [model_id] * row_count,
        "model_family": [model.family] * row_count,
        "intercept": pa.array([model.intercept] * row_count, _DOUBLE),
        "terms": pa.array([terms] * row_count, pa.list_(_TERM_TYPE)),
        "nodes": pa.ListArray.from_arrays(offsets, nodes),
    }
    return spark.createDataFrame(pa.table(data)).withColumn(
        "saved_at", current_timestamp()
    )


@dataclass(frozen=True)
class ChampionStore:
    """Versioned, folder-based store for the champion model used in scoring.

    Each promotion adds a version, which is committed only once its marker file exists. Readers never see
    a partially written model, and previous champions remain available.
    """

    spark: SparkSession
    folder: str

    def version(self) -> int:
        """Return the latest promoted version, or 0 if there is none."""
        names = list_names(self.spark, self.folder)
        return max(
            (
                int(m[1])
                for name in names
                if (m := re.fullmatch(r"(\d+)\.promoted", name))
            ),
            default=0,
        )

    def promote(self, model: Model) -> int:
        """Save the model as the new champion and return its version."""
        version = self.version() + 1
        writer = model_to_dataframe(self.spark, version, model).write.option(
            "maxRecordsPerFile", 1
        )
        writer.parquet(f"{self.folder}/{version}", mode="overwrite")
        create_marker(self.spark, f"{self.folder}/{version}.promoted")
        return version

    def load(self, version: int | None = None) -> Model:
        """Load the given version, defaulting to the current champion. Raise if it does not exist."""
        version = version or self.version()
        if not version:
            raise NoModelError(f"no model is saved in {self.folder}; train one first")
        return _deserialize_model(
            *_collect_model_rows(self.spark.read.parquet(f"{self.folder}/{version}"))
        )

    def incumbent(self) -> Model | None:
        """Return the current champion, or None if no model has been promoted."""
        return self.load() if self.version() else None


def _collect_model_rows(models_df: DataFrame) -> pa.ChunkedArray:
    """Validate the total model size, then collect the rows in ascending `model_id` order."""
    row_count, node_count = models_df.agg(
        count("*"), F.sum(size("nodes") + size("terms") + 1)
    ).first()
    if not row_count:
        raise NoModelError("the table of saved models is empty")
    validate_node_count(node_count)
    arrow_table = models_df.select(
        "model_id", "model_family", "intercept", "terms", "nodes"
    ).toArrow()
    return arrow_table.sort_by("model_id").to_struct_array()


def _deserialize_model(row: pa.StructScalar, *extra_rows: pa.StructScalar) -> Model:
    family = row["model_family"].as_py()
    intercept = row["intercept"].as_py()
    if family in ("tree", "forest", "boosted"):
        nodes = pa.concat_arrays(
            [chunk["nodes"].values for chunk in (row, *extra_rows)]
        )
        return TreeModel(
            family, intercept, pa.RecordBatch.from_struct_array(nodes).to_pandas()
        )
    if family != "logistic":
        raise ValueError(
            f"saved model {row['model_id']} has the unknown family {family!r}"
        )
    terms = row["terms"].as_py()
    weights = tuple(term.pop("weight") for term in terms)
    return LogisticModel(
        intercept, tuple(EncodedColumn(**term) for term in terms), weights
    )

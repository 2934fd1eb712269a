"""Save and load trained classifiers, so that every batch of a corpus is scored by the same model.

A model is stored as a small Parquet table with one row per parameter, on any storage Spark supports. Arrays use NumPy's
format and other values use JSON. Nothing is pickled, so loading a model cannot execute arbitrary code.
"""

import json
from collections.abc import Iterator, Mapping
from dataclasses import fields, is_dataclass
from io import BytesIO
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

Model = TypeVar("Model")

_PARAMETERS_SCHEMA = pa.schema(
    {"name": pa.string(), "array": pa.binary(), "json": pa.string()}
)


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Write a ``LanguageModel`` or ``ToxicityModel`` to ``path``, which must not exist yet."""
    spark.createDataFrame(
        pa.Table.from_pylist(list(_serialize_parameters(model)), _PARAMETERS_SCHEMA)
    ).write.parquet(path)


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load a model written by :func:`save_model`. Raises ``ValueError`` if it does not match ``model_class``."""
    rows = spark.read.parquet(path).select(*_PARAMETERS_SCHEMA.names).collect()
    params = {
        name: np.load(BytesIO(array)) if array else json.loads(json_text)
        for name, array, json_text in rows
    }
    try:
        return _deserialize_model(model_class, params)
    except KeyError as missing_key:
        raise ValueError(
            f"{path} holds no {model_class.__name__}: it lacks {missing_key}"
        ) from None


def _serialize_parameters(model: object, prefix: str = "") -> Iterator[dict]:
    for field in fields(model):
        name = prefix + field.name
        value = getattr(model, field.name)
        if is_dataclass(value):
            yield from _serialize_parameters(value, f"{name}.")
        elif isinstance(value, np.ndarray):
            np.save(buffer := BytesIO(), value, allow_pickle=False)
            yield {"name": name, "array": buffer.getvalue()}
        else:
            yield {"name": name, "json": json.dumps(value)}


def _deserialize_model(
    model_class: type[Model], params: Mapping[str, object], prefix: str = ""
) -> Model:
    kwargs = {}
    for field in fields(model_class):
        name = prefix + field.name
        value = (
            _deserialize_model(field.type, params, f"{name}.")
            if is_dataclass(field.type)
            else params[name]
        )
        kwargs[field.name] = tuple(value) if isinstance(value, list) else value
    return model_class(**kwargs)

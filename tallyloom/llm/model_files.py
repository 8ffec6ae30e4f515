"""Save and load fitted models, so a model can be fitted once and reused for the rest of a crawl.

A model file is a NumPy archive containing the model's arrays and a JSON header describing everything else. Unlike a
pickle, it executes no code when loaded. It can be stored on any file system that Spark can access.
"""

from __future__ import annotations

import io
import json
from dataclasses import fields
from typing import Any, get_args

import numpy as np
from pyspark.sql import SparkSession

from tallyloom.llm.crf import ChainCrf
from tallyloom.llm.decision_list import Condition, DecisionList, Rule
from tallyloom.llm.language_id import LanguageModel
from tallyloom.llm.line_quality import LineQualityModel
from tallyloom.llm.lstm import BiLstm
from tallyloom.sources import filesystem

Model = BiLstm | DecisionList | LanguageModel | LineQualityModel

# Increment this when the meaning of a model's features or fields changes.
FORMAT_VERSION = 1

_CLASSES = {cls.__name__: cls for cls in (*get_args(Model), ChainCrf, Rule, Condition)}


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write a model to a new file, failing if the file already exists."""
    arrays: dict[str, np.ndarray] = {}

    def serialise(value: Any) -> Any:
        if isinstance(value, np.ndarray):
            name = f"array_{len(arrays)}"
            arrays[name] = value
            return {"array": name}
        if type(value) in _CLASSES.values():
            members = {
                field.name: serialise(getattr(value, field.name))
                for field in fields(value)
            }
            return {"class": type(value).__name__, "members": members}
        if isinstance(value, dict):
            return {
                "members": {name: serialise(member) for name, member in value.items()}
            }
        if isinstance(value, tuple):
            return list(map(serialise, value))
        return value.item() if isinstance(value, np.generic) else value

    header = json.dumps({"version": FORMAT_VERSION, "model": serialise(model)})
    archive = io.BytesIO()
    np.savez_compressed(archive, header=header, **arrays)
    filesystem.write_new_file(spark, path, archive.getvalue())


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model written by :func:`save_model`. It produces exactly the same results as the original."""
    _, size = filesystem.get_disk_usage(spark, path)
    archive = np.load(
        io.BytesIO(filesystem.read_first_bytes(spark, path, size)), allow_pickle=False
    )
    header = json.loads(archive["header"].item())
    if header["version"] != FORMAT_VERSION:
        raise ValueError(
            f"{path} has format {header['version']} instead of {FORMAT_VERSION}; fit the model again"
        )

    def deserialise(value: Any) -> Any:
        if isinstance(value, list):
            return tuple(map(deserialise, value))
        if not isinstance(value, dict):
            return value
        if "array" in value:
            return archive[value["array"]]
        members = {
            name: deserialise(member) for name, member in value["members"].items()
        }
        return _CLASSES[value["class"]](**members) if "class" in value else members

    return deserialise(header["model"])

"""Model storage: whole pipelines saved over older ones and loaded back.

A scoring job loads its model once; loaded pipelines are kept per path in
this process, and saving to a path drops the kept copy so the next load
reads the new model.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from granary.session import read_text_file, write_text_file

_LOADED: dict[str, PipelineModel] = {}


def save_model(model: PipelineModel, path: str) -> None:
    """Store the whole fitted pipeline, replacing any model at ``path``."""
    _LOADED.pop(path, None)
    model.write().overwrite().save(path)


def load_model(path: str, reuse: bool = True) -> PipelineModel:
    """Load the pipeline at ``path``; ``reuse`` returns this process's copy if loaded."""
    if reuse and path in _LOADED:
        return _LOADED[path]
    model = PipelineModel.load(path)
    _LOADED[path] = model
    return model


def serve_model(spark: SparkSession, service: str, path: str) -> None:
    """Put the model stored at ``path`` into service.

    Only a small file that names it is replaced, after the model is complete,
    so a service that loads its model meanwhile gets the old or the new one.
    """
    write_text_file(spark, f"{service}.path", path)


def served_path(spark: SparkSession, service: str) -> str:
    """Where the model in service is stored."""
    return read_text_file(spark, f"{service}.path")

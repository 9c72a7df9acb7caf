"""File-based model registry that stores models, logs training runs and tracks each model's current run."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from quayline.ml.boosting import BoostedModel
from quayline.ml.isolation_forest import IsolationForest
from quayline.sources import files
from quayline.sources.literals import literal_frame
from quayline.sources.reports import Record

Model = BoostedModel | IsolationForest

_MODEL_CLASSES = {cls.__name__: cls for cls in (BoostedModel, IsolationForest)}
_ENTRY_SCHEMA = "model_id string, stage string, feature_rows bigint, metric_name string, metric_value double, run_id string"


@dataclass(frozen=True)
class TrainingRun:
    """Training result. ``model`` is None if there was too little data; ``headline`` names the primary metric."""

    model_id: str
    model: Model | None
    feature_rows: int
    parameters: Mapping[str, Any]
    metrics: Mapping[str, float | None]
    headline: str
    scored: DataFrame


@dataclass(frozen=True)
class Registry:
    """Registry with an append-only log of numbered runs per model ID. The latest run is the model's entry."""

    spark: SparkSession
    folder: str

    def register(self, run: TrainingRun, stage: str = "staging") -> None:
        """Save the model, then log the run, so an interruption never leaves an entry without its model."""
        run_id = None if run.model is None else files.unique_name()
        if run_id:
            run.model.save(self.spark, self._model_folder(run_id))
        record = {
            "model_id": run.model_id,
            "run_id": run_id,
            "stage": stage,
            "kind": run_id and type(run.model).__name__,
            "feature_rows": run.feature_rows,
            "metric_name": run.headline,
            "metric_value": run.metrics.get(run.headline),
            "parameters": run.parameters,
            "metrics": run.metrics,
        }
        run_number = len(self._log_files(run.model_id)) + 1
        files.create_json(
            self.spark,
            files.join(self.folder, "runs", run.model_id, f"{run_number:06d}.json"),
            record,
        )

    def runs(self, model_id: str) -> list[Record]:
        """Return all logged runs of a model with their parameters and metrics, oldest first."""
        return [files.read_json(self.spark, path) for path in self._log_files(model_id)]

    def entry(self, model_id: str) -> Record:
        """Return a model's latest run. Raises ``KeyError`` if the ID is not registered."""
        if not (log_paths := self._log_files(model_id)):
            raise KeyError(f"no model is registered as {model_id!r}")
        return files.read_json(self.spark, log_paths[-1])

    def model_ids(self) -> list[str]:
        return list(
            filter(
                self._log_files,
                files.list_names(self.spark, files.join(self.folder, "runs")),
            )
        )

    def entries(self) -> DataFrame:
        """Return one row per registered model."""
        return literal_frame(
            self.spark, map(self.entry, self.model_ids()), _ENTRY_SCHEMA
        )

    def load(self, model_id: str) -> Model | None:
        """Load the model from the latest run, or return None if that run produced no model."""
        entry = self.entry(model_id)
        return entry["run_id"] and _MODEL_CLASSES[entry["kind"]].load(
            self.spark, self._model_folder(entry["run_id"])
        )

    def _model_folder(self, run_id: str) -> str:
        return files.join(self.folder, "models", run_id)

    def _log_files(self, model_id: str) -> list[str]:
        log_dir = files.join(self.folder, "runs", model_id)
        return [
            files.join(log_dir, name)
            for name in files.list_names(self.spark, log_dir)
            if name.endswith(".json")
        ]

"""Checkpointing for resuming an interrupted boosting run."""

from __future__ import annotations

from pyspark.sql import SparkSession

from clickloom.ml.model import BoostedModel
from clickloom.runtime import files


class CheckpointMismatchError(ValueError):
    """Raised when a checkpoint was created with different settings or input data."""


class TrainingCheckpoint:
    """A folder containing the partially trained model and fingerprints of its settings and input data."""

    def __init__(self, spark: SparkSession, folder: str, fingerprints: dict[str, str]):
        self._spark = spark
        self._model_folder = files.join(folder, "model")
        fingerprints_path = files.join(folder, "origin.json")
        if not files.exists(spark, fingerprints_path):
            files.write_json(spark, fingerprints_path, fingerprints)
        saved_fingerprints = files.read_json(spark, fingerprints_path)
        if mismatched_keys := [
            key
            for key in fingerprints
            if saved_fingerprints.get(key) != fingerprints[key]
        ]:
            raise CheckpointMismatchError(
                f"the progress in {folder} is from other {' and '.join(mismatched_keys)}"
            )

    def saved_model(self) -> BoostedModel | None:
        """Load the checkpointed model, or return None if no rounds have been saved."""
        if not files.exists(self._spark, self._model_folder):
            return None
        model = BoostedModel.load(self._spark, self._model_folder)
        model.restored_rounds = len(model.rounds)
        return model

    def save_last_round(self, model: BoostedModel) -> None:
        """Save the most recently completed round to the checkpoint."""
        if len(model.rounds) == 1:
            model.save(self._spark, self._model_folder)
        else:
            model.save_round(self._spark, self._model_folder, len(model.rounds))

"""Versioned storage for named models."""

import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from meterhouse.sources.versioned import ManifestLog
from meterhouse.sources.warehouse import Warehouse

FARE_MODEL = "fare_model"
TUNED_FARE_MODEL = "fare_model_tuned"
CANDIDATE_FARE_MODEL = "fare_model_candidate"


@dataclass(frozen=True)
class StoredModel:
    """A tree ensemble model loaded from ``path``."""

    spark: SparkSession
    path: str
    pipeline: PipelineModel

    @property
    def tree_weights(self) -> list[float]:
        """The weight of each tree in the ensemble."""
        return self.pipeline.stages[-1].treeWeights

    def nodes(self) -> DataFrame:
        """Read one row per tree node saved by MLlib. The hyperparameters bound the row count."""
        node_data = self.spark.read.parquet(
            f"{self.path}/stages/*_{self.pipeline.stages[-1].uid}/data"
        )
        return node_data.selectExpr(
            "treeID AS tree",
            "nodeData.id AS node",
            "nodeData.prediction AS value",
            "nodeData.impurityStats[0] AS row_count",
            "nodeData.gain AS gain",
            "nodeData.leftChild < 0 AS is_leaf",
            "nodeData.leftChild AS left_child",
            "nodeData.rightChild AS right_child",
            "nodeData.split.featureIndex AS feature",
            "get(nodeData.split.leftCategoriesOrThreshold, 0) AS threshold",
        )


class ModelStore:
    """A directory of named, versioned models.

    Each version is written to its own folder and committed only once the write completes. Readers
    never see a partially written model, and a failed save leaves the previous version active.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)
        self._loaded: dict[str, StoredModel] = {}

    @classmethod
    def of(cls, warehouse: Warehouse) -> "ModelStore":
        """Return the model store for a warehouse."""
        return cls(warehouse.spark, f"{warehouse.root}/models")

    def exists(self, name: str = FARE_MODEL) -> bool:
        """Return whether a committed model exists under ``name``."""
        return bool(self._log(name).latest()[1])

    def save(self, model: PipelineModel, name: str = FARE_MODEL) -> None:
        """Save the model as the latest version of ``name``."""
        log = self._log(name)
        version = log.latest()[0] + 1
        folder = f"{version:010d}-{uuid.uuid4().hex[:8]}"
        model.save(f"{self.root}/{name}/{folder}")
        log.commit(version, {"folder": folder})

    def promote(self, source: str, name: str = FARE_MODEL) -> None:
        """Atomically point ``name`` at the model stored as ``source``."""
        log = self._log(name)
        log.commit(log.latest()[0] + 1, {"saved_as": source} | self._manifest(source))

    def load(self, name: str = FARE_MODEL) -> StoredModel:
        """Load the active version of ``name``, caching it because model files are immutable."""
        manifest = self._manifest(name)
        path = f"{self.root}/{manifest.get('saved_as', name)}/{manifest['folder']}"
        if name not in self._loaded or self._loaded[name].path != path:
            self._loaded[name] = StoredModel(self.spark, path, PipelineModel.load(path))
        return self._loaded[name]

    def _manifest(self, name: str) -> dict[str, str]:
        _, manifest = self._log(name).latest()
        if not manifest:
            raise FileNotFoundError(f"No model named {name} in {self.root}")
        return manifest

    def _log(self, name: str) -> ManifestLog:
        return ManifestLog(self.spark, f"{self.root}/{name}/manifests")

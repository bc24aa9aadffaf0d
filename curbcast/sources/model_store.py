"""Versioned storage for named models."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbcast.sources import files
from curbcast.sources.tables import read_table

MANIFEST_FILE = "manifest.json"


@dataclass(frozen=True)
class StoredModel:
    """The directory and manifest of a fully written model version."""

    folder: str
    manifest: dict[str, Any]


@dataclass(frozen=True)
class ModelStore:
    """A file-based model registry in which each name resolves to its latest saved version.

    Each save goes to a new version directory and writes its manifest last. Readers therefore never see
    a partially written model, and a failed training run leaves the previous version active.
    """

    spark: SparkSession
    root: str

    def save(
        self, name: str, write_fn: Callable[[str], None], manifest: dict[str, Any]
    ) -> None:
        """Call ``write_fn`` with a new directory, then publish it as the current version of ``name``."""
        previous = self.find(name)
        version = previous.manifest["version"] + 1 if previous else 1
        version_dir = f"{self.root}/{name}/{version:08d}-{uuid.uuid4().hex[:8]}"
        write_fn(version_dir)
        files.write_json_atomic(
            self.spark,
            f"{version_dir}/{MANIFEST_FILE}",
            {**manifest, "version": version},
        )

    def find(self, name: str) -> StoredModel | None:
        if not re.fullmatch(r"\w[\w.-]*", name):
            raise ValueError(
                f"a model's name consists of letters, digits, '_', '.' and '-', got {name!r}"
            )
        manifest_paths = files.glob_paths(
            self.spark, f"{self.root}/{name}/*/{MANIFEST_FILE}"
        )
        if not manifest_paths:
            return None
        latest_path = manifest_paths[-1]
        return StoredModel(
            latest_path.removesuffix(f"/{MANIFEST_FILE}"),
            files.read_json(self.spark, latest_path),
        )

    def current(self, name: str) -> StoredModel:
        model = self.find(name)
        if model is None:
            raise FileNotFoundError(f"no model named {name!r} in {self.root}")
        return model

    def save_table(
        self,
        name: str,
        models: DataFrame,
        fingerprint: str | None = None,
        cutoff: datetime | None = None,
    ) -> None:
        """Save a table of per-zone models (one row per zone) trained on the hours before ``cutoff``."""
        manifest = {
            "schema": models.schema.jsonValue(),
            "fingerprint": fingerprint,
            "cutoff": cutoff and str(cutoff),
        }
        self.save(
            name,
            lambda version_dir: models.write.parquet(f"{version_dir}/zones"),
            manifest,
        )

    def load_table(self, name: str) -> DataFrame:
        model = self.current(name)
        return read_table(
            self.spark,
            f"{model.folder}/zones",
            StructType.fromJson(model.manifest["schema"]),
        )

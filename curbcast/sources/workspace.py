"""Storage for job tables and models, with fingerprint-based staleness checks."""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import SparkSession

from curbcast.session import get_application_dir, new_scratch_path
from curbcast.sources import files
from curbcast.sources.inputs import InputTable
from curbcast.sources.model_store import ModelStore
from curbcast.timeline import as_datetime

logger = logging.getLogger(__name__)

# Metadata subdirectory of each table. Overwriting the table deletes it along with the old data.
STATE_DIR = "_state"

Metadata = dict[str, Any]


@dataclass(frozen=True)
class Workspace:
    """The tables under ``root`` and the ``models`` derived from the inputs in ``data_dir``.

    ``is_lasting`` is True for a persistent, user-specified workspace that later jobs will reuse.
    """

    spark: SparkSession
    data_dir: str
    root: str
    models: ModelStore
    is_lasting: bool

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def fingerprint(self, tables: Sequence[InputTable], *settings: object) -> str:
        """Return a digest that changes whenever an input file or setting changes."""
        return _compute_digest(
            [
                files.get_file_signatures(self.spark, table.path(self.data_dir))
                for table in tables
            ],
            settings,
        )

    def state(self, name: str) -> Metadata:
        """Return the table's latest metadata, which is empty until its first write completes."""
        state_paths = self._records(name)
        return files.read_json(self.spark, state_paths[-1]) if state_paths else {}

    def record(self, name: str, **metadata: Any) -> None:
        """Update the table's metadata. ``build_id`` stays the same until the table is fully overwritten."""
        previous_state = self.state(name)
        new_state = {"build_id": uuid.uuid4().hex, **previous_state, **metadata}
        if new_state != previous_state:
            files.write_json_atomic(
                self.spark,
                f"{self.path(name)}/{STATE_DIR}/{len(self._records(name)):08d}.json",
                new_state,
            )

    def holds(self, name: str, fingerprint: str) -> bool:
        """Return whether the table is fully written and up to date with the fingerprinted inputs and settings."""
        return self.state(name).get("fingerprint") == fingerprint

    def build(
        self,
        name: str,
        fingerprint: str | None,
        replace: Callable[[str], object],
        reuse: bool = True,
        **metadata: Any,
    ) -> None:
        """Call ``replace`` to overwrite the table's directory, unless an up-to-date table can be reused."""
        if reuse and fingerprint and self.holds(name, fingerprint):
            logger.info("keeping %s", name)
            return
        logger.info("building %s", name)
        replace(self.path(name))
        self.record(name, fingerprint=fingerprint, **metadata)

    def has_current_model(self, name: str, fingerprint: str) -> bool:
        model = self.models.find(name)
        return model is not None and model.manifest["fingerprint"] == fingerprint

    def has_model(
        self, name: str, fingerprint: str, scoring_start: datetime | None = None
    ) -> bool:
        """Return whether a usable model exists under ``name``, so the caller can skip training.

        In a persistent workspace any stored model qualifies, as only a training job replaces it. Otherwise
        the store acts as a cache and the fingerprint must match. Raise ValueError if the model was trained
        on hours at or after ``scoring_start``.
        """
        model = self.models.find(name)
        if model is None:
            return False
        if model.manifest["fingerprint"] != fingerprint:
            if not self.is_lasting:
                return False
            logger.warning(
                "model %s stems from other inputs or another timeline, and stays in service",
                name,
            )
        if scoring_start and as_datetime(model.manifest["cutoff"]) > scoring_start:
            raise ValueError(
                f"model {name} learned until {model.manifest['cutoff']} and cannot score {scoring_start}"
            )
        return True

    def _records(self, name: str) -> list[str]:
        return files.glob_paths(self.spark, f"{self.path(name)}/{STATE_DIR}/*.json")


def open_workspace(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> Workspace:
    """Open the workspace in ``output_dir``, which is shared across jobs and reruns.

    Without ``output_dir``, tables go to a new scratch directory under the shared directory, and
    models go to a store scoped to this Spark application and ``data_dir``.
    """
    data_dir = str(data_dir).rstrip("/")
    if output_dir is not None:
        root = str(output_dir).rstrip("/")
        return Workspace(
            spark, data_dir, root, ModelStore(spark, f"{root}/models"), is_lasting=True
        )
    model_store = ModelStore(
        spark, f"{get_application_dir(spark)}/models-{_compute_digest(data_dir)}"
    )
    return Workspace(
        spark, data_dir, new_scratch_path(spark), model_store, is_lasting=False
    )


def _compute_digest(*parts: object) -> str:
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:20]

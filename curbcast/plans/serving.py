"""Train and load a workspace's named joint models, and publish their forecasts.

Training jobs overwrite the stored model. Consumers load it by name and train it only if it is missing.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcast.columns import FEATURES, HOUR, NAIVE_FORECAST, ZONE
from curbcast.functions.accuracy import rmse
from curbcast.functions.wallclock import in_span
from curbcast.models import joint
from curbcast.models.forest import TreeSettings
from curbcast.models.joint import JOINT_TREES, JointModel, forecast_rows
from curbcast.operators.refresh import (
    is_count_decreased,
    load_refresh_history,
    read_refreshed_rows,
)
from curbcast.operators.weather import (
    DEFAULT_STATION,
    WEATHER_FEATURES,
    aggregate_daily_weather,
    add_weather_features,
)
from curbcast.plans import steps
from curbcast.sources import layouts
from curbcast.sources.inputs import HOLIDAYS, TRIPS, WEATHER
from curbcast.sources.layouts import MONTH, scan_hours
from curbcast.sources.tables import PartitionedTable
from curbcast.sources.workspace import Metadata, Workspace
from curbcast.timeline import Span, Study

logger = logging.getLogger(__name__)

JOINT_MODEL = "joint_tree"
TUNED_MODEL = "joint_tree_tuned"
WEATHER_MODEL = "joint_tree_weather"

TUNING_DEPTHS = (3, 6)
TUNING_RATES = (0.1, 0.3)


class TuningResult(NamedTuple):
    """Grid search results: candidate settings, candidate and baseline validation RMSE, and the best model's index."""

    grid: list[TreeSettings]
    errors: list[float | None]
    naive_error: float | None
    n_rows: int
    best: int


def compute_model_fingerprint(
    workspace: Workspace, study: Study, name: str = JOINT_MODEL
) -> str:
    """Fingerprint a model's inputs. Hyperparameters are excluded, so the latest model fit on these inputs is served."""
    return workspace.fingerprint(
        [TRIPS, HOLIDAYS, WEATHER] if name == WEATHER_MODEL else [TRIPS, HOLIDAYS],
        study,
    )


def train_joint_model(
    workspace: Workspace,
    study: Study,
    features: DataFrame | None = None,
    settings: TreeSettings = JOINT_TREES,
    name: str = JOINT_MODEL,
) -> JointModel:
    """Fit and save a joint model, replacing any existing model with the same name."""
    logger.info("training %s", name)
    fingerprint = compute_model_fingerprint(workspace, study, name)
    features, demand = _load_training_data(workspace, study, features)
    model = joint.fit_boosted_joint(features, study, settings, demand=demand)
    joint.save_model(model, workspace.models, name, fingerprint)
    return model


def train_tuned_model(
    workspace: Workspace,
    study: Study,
    features: DataFrame | None = None,
    depths: Sequence[int] = TUNING_DEPTHS,
    learning_rates: Sequence[float] = TUNING_RATES,
) -> TuningResult:
    """Grid search tree depth and learning rate, and save the first model with the lowest validation RMSE."""
    logger.info("training %s", TUNED_MODEL)
    fingerprint = compute_model_fingerprint(workspace, study, TUNED_MODEL)
    grid = [
        JOINT_TREES._replace(max_depth=d, learning_rate=rate)
        for d, rate in product(depths, learning_rates)
    ]
    training_df, demand = _load_training_data(workspace, study, features)
    models = joint.fit_candidates(training_df, study, grid, demand=demand)

    if features is None:
        features = steps.study_features(workspace, study, study.validation)
    scored_df = features.filter(in_span(HOUR, study.validation))
    prediction_cols = [f"candidate_{index}" for index in range(len(grid))]
    for prediction_col, model in zip(prediction_cols, models):
        scored_df = model.predict(scored_df, prediction_col)
    n_rows, naive_error, *errors = scored_df.agg(
        F.count("*"), rmse(NAIVE_FORECAST), *map(rmse, prediction_cols)
    ).first()
    best_index = errors.index(min(errors)) if n_rows else 0
    joint.save_model(models[best_index], workspace.models, TUNED_MODEL, fingerprint)
    return TuningResult(grid, errors, naive_error, n_rows, best_index)


def train_weather_model(
    workspace: Workspace,
    study: Study,
    features: DataFrame | None = None,
    station: str = DEFAULT_STATION,
) -> None:
    """Fit and save a model that adds daily weather features, using the current standard model's hyperparameters."""
    logger.info("training %s", WEATHER_MODEL)
    fingerprint = compute_model_fingerprint(workspace, study, WEATHER_MODEL)
    settings = JOINT_TREES
    if workspace.has_model(JOINT_MODEL, compute_model_fingerprint(workspace, study)):
        settings = TreeSettings(
            **workspace.models.current(JOINT_MODEL).manifest["settings"]
        )
    features, demand = _load_training_data(workspace, study, features)
    training_df = _with_weather(
        workspace, features, study.span, station, study.training
    )
    model = joint.fit_boosted_joint(
        training_df, study, settings, (*FEATURES, *WEATHER_FEATURES), demand
    )
    joint.save_model(
        replace(model, station=station), workspace.models, WEATHER_MODEL, fingerprint
    )


TRAINERS = {
    JOINT_MODEL: train_joint_model,
    TUNED_MODEL: train_tuned_model,
    WEATHER_MODEL: train_weather_model,
}


def train_missing_models(workspace: Workspace, study: Study) -> None:
    """Train any missing standard models, computing their shared features only once."""
    features = None
    for name, train in TRAINERS.items():
        if not workspace.has_model(
            name, compute_model_fingerprint(workspace, study, name), study.cutoff
        ):
            if features is None:
                features = steps.study_features(
                    workspace, study, study.learning, reread=True
                )
            train(workspace, study, features)


def joint_model(
    workspace: Workspace,
    study: Study,
    name: str = JOINT_MODEL,
    features: DataFrame | None = None,
) -> JointModel:
    """Load a model to score the study's holdout. A missing standard model is trained first, on ``features`` if given.

    Raises if the name is unknown, or if the model was trained on holdout data or another region's holidays.
    """
    if not workspace.has_model(
        name, compute_model_fingerprint(workspace, study, name), study.cutoff
    ):
        if name not in TRAINERS:
            raise FileNotFoundError(
                f"no model named {name!r} in {workspace.models.root}"
            )
        TRAINERS[name](workspace, study, features)
    model = joint.load_model(workspace.models, name)
    if model.study.region != study.region:
        raise ValueError(
            f"model {name} learned the holidays of {model.study.region}, not of {study.region}"
        )
    return model


def build_model_inputs(
    workspace: Workspace, model: JointModel, features: DataFrame, period: Span
) -> DataFrame:
    """Return the period's features, adding weather features if the model was trained with them."""
    if model.station is None:
        return features
    return _with_weather(
        workspace, features, period, model.station, model.study.training
    )


def build_holdout_inputs(
    workspace: Workspace, model: JointModel, study: Study
) -> DataFrame:
    return build_model_inputs(
        workspace,
        model,
        steps.study_features(workspace, study, study.holdout),
        study.holdout,
    )


def score_holdout(
    workspace: Workspace, study: Study, name: str = JOINT_MODEL
) -> DataFrame:
    """Return the holdout features with a ``prediction`` column from the named model."""
    model = joint_model(workspace, study, name)
    return model.predict(build_holdout_inputs(workspace, model, study))


def get_forecast_table_name(name: str) -> str:
    """Return a model's forecast table name. ``forecasts`` also reads as one table partitioned by ``model_name``."""
    return f"forecasts/model_name={name}"


def get_forecast_table(workspace: Workspace, name: str) -> PartitionedTable:
    return layouts.forecast_table(
        workspace.spark, workspace.path(get_forecast_table_name(name))
    )


def build_forecast_metadata(
    workspace: Workspace, model_folder: str, study: Study
) -> Metadata:
    """Build metadata for up-to-date forecasts. The model folder is unique per training run and acts as its version."""
    fingerprint = workspace.fingerprint(
        [TRIPS, HOLIDAYS, WEATHER], model_folder, study.span, study.cutoff
    )
    return {
        "fingerprint": fingerprint,
        "model": model_folder,
        "period": study.holdout.bounds,
    }


def publish_forecasts(
    workspace: Workspace, study: Study, name: str = JOINT_MODEL, reuse: bool = True
) -> DataFrame:
    """Overwrite the named model's forecast table with the holdout forecasts, and return the stored rows."""
    model = joint_model(workspace, study, name)
    table = get_forecast_table(workspace, name)
    workspace.build(
        get_forecast_table_name(name),
        replace=lambda _: table.replace(
            forecast_rows(model, build_holdout_inputs(workspace, model, study))
        ),
        reuse=reuse,
        **build_forecast_metadata(workspace, model.folder, study),
    )
    return table.read().drop(MONTH)


def current_forecasts(
    workspace: Workspace, study: Study, name: str = JOINT_MODEL
) -> DataFrame:
    """Return the published forecasts if up to date, without loading the model. Otherwise, score the holdout."""
    saved_model = workspace.models.find(name)
    if saved_model and workspace.holds(
        get_forecast_table_name(name),
        build_forecast_metadata(workspace, saved_model.folder, study)["fingerprint"],
    ):
        return get_forecast_table(workspace, name).read()
    model = joint_model(workspace, study, name)
    return forecast_rows(model, build_holdout_inputs(workspace, model, study))


def update_forecasts(
    workspace: Workspace, study: Study, model: JointModel, name: str
) -> None:
    """Upsert forecasts for feature rows refreshed since the last update. The feature table must have the study's span.

    The full holdout is rescored if the model changed, the feature table was rebuilt, or any trip count
    decreased, since deleting trips may have removed a zone.
    """
    feature_table = steps.get_feature_table(workspace)
    table = get_forecast_table(workspace, name)
    state = workspace.state(get_forecast_table_name(name))
    refreshes = list(load_refresh_history(feature_table))
    lineage = [
        model.folder,
        str(study.cutoff),
        workspace.state(steps.FEATURE_TABLE)["build_id"],
    ]
    metadata = build_forecast_metadata(workspace, model.folder, study) | {
        "basis": lineage,
        "n_refreshes": len(refreshes),
    }
    if not workspace.holds(
        steps.FEATURE_TABLE,
        steps.compute_features_fingerprint(workspace, study.span, study.region),
    ):
        metadata["fingerprint"] = None

    def score_holdout_rows(df: DataFrame) -> DataFrame:
        holdout_df = df.filter(in_span(HOUR, study.holdout))
        return forecast_rows(
            model, build_model_inputs(workspace, model, holdout_df, study.holdout)
        )

    changes = [
        read_refreshed_rows(feature_table, refresh)
        for refresh in refreshes[state.get("n_refreshes", 0) :]
    ]
    if state.get("basis") != lineage or any(
        not df.filter(is_count_decreased()).isEmpty() for df in changes
    ):
        forecasts = score_holdout_rows(scan_hours(feature_table, study.holdout))
        workspace.build(
            get_forecast_table_name(name),
            replace=lambda _: table.replace(forecasts),
            reuse=False,
            **metadata,
        )
        return
    for df in changes:
        workspace.record(get_forecast_table_name(name), fingerprint=None)
        table.upsert(score_holdout_rows(df), [ZONE, HOUR])
    workspace.record(get_forecast_table_name(name), **metadata)


def _load_training_data(
    workspace: Workspace, study: Study, features: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Return features and demand for training. If no features are given, load them without materializing them."""
    if features is not None:
        return features, features
    return steps.study_features(
        workspace, study, study.learning
    ), steps.load_current_demand(workspace, study.span)


def _with_weather(
    workspace: Workspace, df: DataFrame, period: Span, station: str, norm_period: Span
) -> DataFrame:
    daily_weather = aggregate_daily_weather(
        WEATHER.read(workspace.spark, workspace.data_dir), station
    )
    return add_weather_features(df, daily_weather, period, norm_period)

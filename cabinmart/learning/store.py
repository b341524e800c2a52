"""Save and load fitted Spark ML models in the data lake."""

from __future__ import annotations

from pyspark.ml import PipelineModel

from cabinmart.sources.files import Location, unique_name
from cabinmart.sources.lake import Lake

_COMPLETION_MARKER = "_COMPLETE"


def save_model(lake: Lake, name: str, model: PipelineModel) -> None:
    """Save a new version of the named model. It becomes visible only after its completion marker is written."""
    version_dir = Location(lake.spark, lake.path("learned", name, unique_name()))
    model.write().save(version_dir.uri)
    (version_dir / _COMPLETION_MARKER).write_text("")


def load_model(lake: Lake, name: str) -> PipelineModel:
    """Load the latest complete version of the named model."""
    model_dir = Location(lake.spark, lake.path("learned", name))
    marker_paths = model_dir.glob(f"*/{_COMPLETION_MARKER}")
    if not marker_paths:
        raise FileNotFoundError(f"No model has been saved in {model_dir.uri}")
    return PipelineModel.load(
        (model_dir / marker_paths[-1].removesuffix(_COMPLETION_MARKER)).uri
    )

"""Load the latest version of a named model, regardless of its format or the job that saved it.

Every format commits the same metadata under the model's name (``format``, the ``training_trips``
count and ``options``), with any format-specific files alongside it. Each name therefore has a single
version history, and its latest commit is the model used for scoring.
"""

from __future__ import annotations

from dataclasses import replace

from tripclock.operators import forest, mllib, ridge
from tripclock.sources.store import Store

Model = ridge.DurationModel | forest.DurationForest


def model_format(store: Store, name: str) -> str:
    """Return the storage format of the current version of model ``name``."""
    return store.document(ridge.model_name(name))["format"]


def load_model(store: Store, name: str) -> Model:
    """Load the latest model saved as ``name`` (e.g. ``meter``) without modifying the store."""
    store_key = ridge.model_name(name)
    if not store.has(store_key):
        raise FileNotFoundError(
            f"{store.root} holds no saved {name} model; run a training job with that output first"
        )
    # Pin the version so the document and its files stay consistent during a concurrent save.
    version = store.current_version(store_key)
    document = store.document(store_key, version)
    model_dir = store.written_folder(store_key, version)
    match document["format"]:
        case ridge.FORMAT:
            return ridge.DurationModel.from_document(document)
        case mllib.FORMAT:
            linear_model = mllib.as_duration_model(mllib.read_pipeline(model_dir))
            return replace(linear_model, training_trips=document["training_trips"])
        case forest.FORMAT:
            return forest.DurationForest.from_document(document, model_dir)
    raise ValueError(
        f"the {name} model in {store.root} has the unknown format {document['format']!r}"
    )

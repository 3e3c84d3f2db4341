"""Model registry: each model's dependencies, transformation and storage location."""

from collections import ChainMap
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from bestiary.plans.models import marts, pivots
from bestiary.plans.models.descriptions import DESCRIPTIONS
from bestiary.plans.models.staging import STAGING_MODELS, build_staging_models
from bestiary.sources.inputs import LazyTables, Tables
from bestiary.sources.warehouse import DEFAULT, SCHEMAS, STAGING, Warehouse

LAYER_BY_PREFIX = {
    "raw": "source",
    "stg": "staging",
    "int": "intermediate",
    "dim": "marts",
}


def get_layer(relation: str) -> str:
    return LAYER_BY_PREFIX[relation.partition("_")[0]]


@dataclass(frozen=True)
class Model:
    """A model definition. ``inputs`` are the upstream-layer tables its validity depends on.

    If ``view`` is set, the model is not materialized; that function returns the view's SQL.
    """

    name: str
    inputs: tuple[str, ...]
    rows: Callable[[Tables], DataFrame]
    schema: str = DEFAULT
    view: Callable[[Warehouse, Tables], str] | None = None
    counted: Callable[[Tables, Sequence[str] | None], DataFrame] | None = None

    @property
    def layer(self) -> str:
        return get_layer(self.name)

    @property
    def stored_as(self) -> str:
        return "view" if self.view else "table"

    @property
    def upstream(self) -> set[str]:
        """The direct and transitive dependencies, including raw tables."""
        transitive = [MODELS[name].upstream for name in self.inputs if name in MODELS]
        return set(self.inputs).union(*transitive)

    def store(self, warehouse: Warehouse, tables: Tables) -> DataFrame:
        """Replace the model's table or view from its inputs in ``tables``, and return it."""
        if self.view:
            query = self.view(warehouse, tables)
            return warehouse.replace_view(self.schema, self.name, query, DESCRIPTIONS)
        return warehouse.replace(
            self.schema, self.name, self.rows(tables), DESCRIPTIONS
        )


_STAT_INPUTS = ("stg_creature_stats", "stg_stats")
_TYPE_INPUTS = ("stg_creature_types", "stg_types")
_PIVOT_MODEL = "int_creature_stats_pivoted"

MODELS = {
    model.name: model
    for model in (
        *(
            Model(name, (m.source,), m.rows, STAGING)
            for name, m in STAGING_MODELS.items()
        ),
        Model(
            _PIVOT_MODEL,
            _STAT_INPUTS,
            pivots.stats_pivoted,
            view=pivots.stats_pivoted_view,
        ),
        # The main mart exposes the pivot's values, so the pivot's checks gate it. It recomputes
        # them along with the total, because reading the view would shuffle the largest table twice.
        Model(
            "dim_creature",
            (*STAGING_MODELS, _PIVOT_MODEL),
            marts.dim_creature,
            counted=marts.counted_creatures,
        ),
        Model(
            "dim_effort_value",
            ("stg_creature", *_STAT_INPUTS),
            marts.dim_effort_value,
            counted=marts.counted_effort_values,
        ),
        Model(
            "dim_species",
            (
                "stg_creature",
                "stg_creature_species",
                "stg_creature_forms",
                *_STAT_INPUTS,
                *_TYPE_INPUTS,
            ),
            marts.dim_species,
        ),
    )
}

# Default build targets. Including their dependencies, these resolve to twelve models.
DEFAULT_TARGETS = ("dim_creature", "dim_effort_value")


def resolve_dependencies(targets: Sequence[str]) -> list[Model]:
    """Return the target models and all their dependencies in topological order."""
    unknown = [name for name in targets if name not in MODELS]
    if unknown:
        raise ValueError(f"Unknown models {unknown}; choose from {list(MODELS)}")
    required = set(targets).union(*(MODELS[name].upstream for name in targets))
    return [model for model in MODELS.values() if model.name in required]


def get_lazy_models(raw: Tables) -> Tables:
    """Return every model as a query over the raw tables, planned lazily on first access."""
    inputs = ChainMap(build_staging_models(raw), raw)
    return LazyTables(MODELS, lambda name: MODELS[name].rows(inputs))


def get_model_for_counting(
    raw: Tables, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Select ``columns`` (all by default) of an unmaterialized model, for count-only jobs.

    Marts avoid join fan-out by joining pre-aggregated counts of duplicate rows. They include a
    ``copies`` column with the number of mart rows that each returned row represents.
    """
    if MODELS[name].counted:
        return MODELS[name].counted(build_staging_models(raw), columns)
    return get_lazy_models(raw)[name].select(columns or "*")


def read_stored_models(warehouse: Warehouse) -> Tables:
    """Return the warehouse's materialized models and the views that can be derived from them."""
    stored = ChainMap(*(warehouse.tables(schema) for schema in (STAGING, DEFAULT)))
    return {
        name: model.rows(stored) if model.view else stored[name]
        for name, model in MODELS.items()
        if all(table in stored for table in (model.inputs if model.view else [name]))
    }


def attach_warehouse(warehouse: Warehouse) -> None:
    """Register all warehouse tables and views so that a new session can query them in SQL."""
    for schema in SCHEMAS:
        warehouse.attach(schema, DESCRIPTIONS)
    models = read_stored_models(warehouse)
    for name in models:
        if MODELS[name].view:
            MODELS[name].store(warehouse, models)

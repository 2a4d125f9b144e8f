"""Look up the jobs that can run on a snapshot by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from samplelake.plans.catalogue import queries as catalogue
from samplelake.plans.genomes import queries as genomes
from samplelake.plans.metadata import queries as metadata
from samplelake.plans.mlst import queries as mlst
from samplelake.plans.models import queries as models
from samplelake.plans.registry import queries as registry
from samplelake.streaming import queries as streams


def collect_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in ``modules``, keyed by name in definition order."""
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = collect_public_functions(
    catalogue, registry, metadata, genomes, mlst, models, streams
)

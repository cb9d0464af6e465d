"""Registry of all predefined queries, keyed by name."""

import inspect

from reelwise.queries import (
    activity,
    dashboards,
    evaluation,
    live,
    loading,
    recommending,
    scoring,
    training,
)

QUERIES = {
    name: query
    for module in (
        loading,
        activity,
        training,
        scoring,
        recommending,
        evaluation,
        dashboards,
        live,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}

"""Registry of all built-in queries, keyed by function name."""

import inspect

from swathbook.queries import analysis, index, ingest, publishing, store, streams

QUERIES = {
    name: function
    for module in (ingest, store, publishing, index, analysis, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

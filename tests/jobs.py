"""Find the job function of a query name in the library's plan modules."""

from mercato.plans import ingest, models, quality, reports, warehouse

MODULES = (models, quality, reports, warehouse, ingest)


def job(name: str):
    for module in MODULES:
        fn = getattr(module, f"{name}_job", None)
        if fn is not None:
            return fn
    raise KeyError(name)

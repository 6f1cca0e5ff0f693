"""Finding a job function by its name across the job modules."""

from recordflow.plans import aid, applications, directory, lasting_loads, learned, outcomes, pages, reports
from recordflow.streaming import jobs as streams

MODULES = [aid, applications, lasting_loads, reports, outcomes, directory, pages, learned, streams]


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)

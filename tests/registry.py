"""Find a job function by name across the job modules."""

from starmart import streaming
from starmart.plans import checks, jobs, loads, utilities

MODULES = [jobs, checks, loads, utilities, streaming]


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)

"""Discover jobs with reference SQL: the constant ``NAME`` in ``<module>_sql`` is the query for ``<module>.name``."""

import importlib
import inspect
import pkgutil

import fleet_telemetry


def find_jobs_with_sql() -> dict:
    jobs = {}
    for module in pkgutil.walk_packages(fleet_telemetry.__path__, "fleet_telemetry."):
        if module.name.endswith("_sql"):
            job_module = importlib.import_module(module.name.removesuffix("_sql"))
            for name, query in vars(importlib.import_module(module.name)).items():
                job = getattr(job_module, name.lower(), None)
                if (
                    name.isupper()
                    and callable(job)
                    and list(inspect.signature(job).parameters)[:2]
                    == ["spark", "data_dir"]
                ):
                    jobs[name.lower()] = (job, query)
    return jobs

"""batchflow: declarative batch pipelines on PySpark.

A job reads datasets in any format Spark supports, transforms them through a
chain of SQL and DataFrame steps that share results by name, and writes one or
more outputs.  Steps compose lazy DataFrames, so Spark optimizes across them.
"""

from batchflow.jobfile import job_from_dict, job_from_yaml, load_job
from batchflow.pipeline import engine_settings, run
from batchflow.spec import CodeStep, Job, JobError, Sink, Source, SqlStep, validate

__all__ = [
    "CodeStep",
    "Job",
    "JobError",
    "Sink",
    "Source",
    "SqlStep",
    "engine_settings",
    "job_from_dict",
    "job_from_yaml",
    "load_job",
    "run",
    "validate",
]

"""Transform raw tables into publication-ready datasets with Apache Spark."""

from siftline.operators.cleansing import cleanse
from siftline.operators.roles import Roles
from siftline.operators.validation import Counts, Validation, validate
from siftline.plans.compaction import Compaction
from siftline.plans.corrections import merge_into
from siftline.plans.flattening import MessageLayout, publish_flat
from siftline.plans.history import History
from siftline.plans.incremental import IncrementalLoad
from siftline.plans.job import Job
from siftline.plans.publishing import Run, publish, run_job
from siftline.plans.requests import Request, run_requests
from siftline.sources.connections import Connection, postgres, sql_server
from siftline.sources.database import DatabaseTable
from siftline.sources.files import FileTable
from siftline.streaming.publishing import PublishingStream
from siftline.streaming.runtime import Schedule

__all__ = [
    "Compaction",
    "Connection",
    "Counts",
    "DatabaseTable",
    "FileTable",
    "History",
    "IncrementalLoad",
    "Job",
    "MessageLayout",
    "PublishingStream",
    "Request",
    "Roles",
    "Run",
    "Schedule",
    "Validation",
    "cleanse",
    "merge_into",
    "postgres",
    "publish",
    "publish_flat",
    "run_job",
    "run_requests",
    "sql_server",
    "validate",
]

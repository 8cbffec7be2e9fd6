"""Load auditing: job, step and exception logs.

The three logs are folders of small records beside the warehouse.  A job takes the
next free number as its id, which no other process can take, writes a 'Started'
row under it, and its final status when it ends; a reader keeps the latest status
per job_id.  Step rows carry the rows each
step touched.  Failures append an exception row with Spark's error condition.
Audit rows are written as they happen, independent of the table being
loaded, so they survive a load that is rolled back (never published).
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass, field

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.records import RecordFolder

JOB_SCHEMA = (
    "job_id bigint, job_name string, log_date date, etl_start_time timestamp_ntz, "
    "etl_end_time timestamp_ntz, status string, event_seq bigint"
)
STEP_SCHEMA = (
    "step_id bigint, step_name string, step_index int, job_id bigint, job_name string, "
    "log_date date, step_start_time timestamp_ntz, step_end_time timestamp_ntz, status string, "
    "rows_affected bigint"
)
EXCEPTION_SCHEMA = (
    "exception_id bigint, error_code string, error_message string, job_id bigint, "
    "job_name string, step_id bigint, step_name string, log_date date"
)

STEPS = 100  # step ids of a job: its id times this, plus the step's index

STARTED = "Started"
COMPLETED = "Completed"
FAILED = "Failed - Rolling back changes"
SKIPPED = "Skipped"


class LoadFailed(Exception):
    """A load step found data it must not publish."""

    def __init__(self, condition: str, message: str):
        super().__init__(message)
        self.condition = condition


def error_condition(exc: BaseException) -> str:
    if isinstance(exc, LoadFailed):
        return exc.condition
    if isinstance(exc, PySparkException):
        cond = exc.getCondition()
        if cond:
            return cond
    return type(exc).__name__


def _now() -> dt.datetime:
    return dt.datetime.now().replace(tzinfo=None)


@dataclass
class StepRecord:
    step_id: int
    index: int
    name: str
    start: dt.datetime
    end: dt.datetime | None = None
    status: str = "Completed"
    rows: int | None = None


@dataclass
class JobRecord:
    job_id: int
    job_name: str
    log_date: dt.date
    start: dt.datetime
    end: dt.datetime | None = None
    status: str = STARTED
    steps: list[StepRecord] = field(default_factory=list)


class AuditLog:
    """Append-only audit tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.jobs = RecordFolder(spark, f"{self.root}/etl_process_log")
        self.steps = RecordFolder(spark, f"{self.root}/job_details_log")
        self.exceptions = RecordFolder(spark, f"{self.root}/etl_exceptions")

    # -- reading -------------------------------------------------------------
    def job_events(self) -> DataFrame:
        return self.jobs.rows(JOB_SCHEMA)

    def job_log(self) -> DataFrame:
        """Latest status of every job run."""
        latest = self.job_events().groupBy("job_id").agg(
            F.max_by(F.struct("job_name", "log_date", "etl_start_time", "etl_end_time", "status"),
                     "event_seq").alias("j")
        )
        return latest.select("job_id", "j.*")

    def step_log(self) -> DataFrame:
        return self.steps.rows(STEP_SCHEMA)

    def exception_log(self) -> DataFrame:
        return self.exceptions.rows(EXCEPTION_SCHEMA)

    def latest_runs(self) -> DataFrame:
        """For each job name, its most recent run and that run's status."""
        return self.job_log().groupBy("job_name").agg(
            F.max_by(F.struct("job_id", "status", "log_date"), "job_id").alias("r")
        ).select("job_name", F.col("r.job_id").alias("latest_job_id"), "r.status", "r.log_date")

    # -- writing -------------------------------------------------------------
    @staticmethod
    def _job_row(job: JobRecord) -> dict:
        return {
            "job_id": job.job_id, "job_name": job.job_name, "log_date": job.log_date, "etl_start_time": job.start,
            "etl_end_time": job.end, "status": job.status, "event_seq": time.time_ns(),
        }

    def start_job(self, job_name: str, log_date: dt.date) -> JobRecord:
        job = JobRecord(0, job_name, log_date, _now())

        def started(number: int) -> dict:
            job.job_id = number
            return self._job_row(job)

        self.jobs.append(started)
        return job

    def finish_job(self, job: JobRecord, status: str) -> None:
        job.end = _now()
        job.status = status
        self.steps.attach(job.job_id, [
            {
                "step_id": s.step_id, "step_name": s.name, "step_index": s.index, "job_id": job.job_id, "job_name": job.job_name,
                "log_date": job.log_date, "step_start_time": s.start, "step_end_time": s.end, "status": s.status, "rows_affected": s.rows,
            } for s in job.steps
        ])
        self.jobs.attach(job.job_id, [self._job_row(job)])

    def log_exception(self, job: JobRecord, step: StepRecord | None, exc: BaseException) -> None:
        """Record a failure; ``step`` is None when it happened between steps."""
        self.exceptions.append(lambda number: {
            "exception_id": number, "error_code": error_condition(exc), "error_message": str(exc).strip() or type(exc).__name__,
            "job_id": job.job_id, "job_name": job.job_name, "step_id": step and step.step_id, "step_name": step and step.name,
            "log_date": job.log_date,
        })


class StepRunner:
    """Times the steps of one job and records their row counts."""

    def __init__(self, audit: AuditLog, job: JobRecord):
        self.audit = audit
        self.job = job
        self.failed = False

    def run(self, index: int, name: str, fn, undoes: int | None = None):
        """Run ``fn() -> (value, rows_affected)``; a failure marks the step Failed.

        It also means that the earlier step ``undoes`` has changed no row after all.
        """
        step = StepRecord(self.job.job_id * STEPS + index, index, name, _now())
        self.job.steps.append(step)
        try:
            value, rows = fn()
        except Exception as exc:
            step.end = _now()
            step.status = "Failed"
            step.rows = None
            self.failed = True
            for earlier in self.job.steps:
                if earlier.index == undoes:
                    earlier.rows = 0
            self.audit.log_exception(self.job, step, exc)
            raise
        step.end = _now()
        step.rows = rows
        return value


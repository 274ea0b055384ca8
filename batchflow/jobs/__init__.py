"""Job files shipped with the library."""

from pathlib import Path

JOBS_DIR = Path(__file__).resolve().parent


def job_file(name: str) -> str:
    """Path of a shipped job file, such as ``roster_class_report.yml``."""
    return str(JOBS_DIR / name)

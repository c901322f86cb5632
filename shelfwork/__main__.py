"""Run a job with `python -m shelfwork JOB ...`, or by passing this file to spark-submit."""

from shelfwork.cli import main

if __name__ == "__main__":
    main()

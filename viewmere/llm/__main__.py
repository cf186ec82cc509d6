"""Run one corpus job from the command line: ``python -m viewmere.llm JOB CORPUS RESULT``."""

import argparse

from viewmere.catalog import discover_jobs
from viewmere.llm import queries
from viewmere.session import build_session


def main() -> None:
    """Run the selected job and write its full result as Parquet."""
    jobs = discover_jobs(queries)
    parser = argparse.ArgumentParser(prog="viewmere.llm", description=queries.__doc__)
    parser.add_argument("job", choices=list(jobs))
    parser.add_argument("corpus", help="a folder with the corpus tables")
    parser.add_argument("result", help="a new folder for the result")
    parser.add_argument(
        "--master", help="the Spark master; leave out under spark-submit"
    )
    args = parser.parse_args()
    jobs[args.job](build_session(args.master), args.corpus).write.parquet(args.result)


if __name__ == "__main__":
    main()

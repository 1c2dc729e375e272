"""Command line: ``python -m rolodisc.llm JOB DATA_DIR [--result-dir DIR] [--option NAME=VALUE]``"""

from rolodisc import llm
from rolodisc.__main__ import main
from rolodisc.jobs import all_jobs

if __name__ == "__main__":
    main(jobs=all_jobs(llm))

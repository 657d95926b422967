"""Entry point for ``python -m filmlake.llm`` and ``spark-submit``."""

from filmlake.cli import main
from filmlake.llm import jobs

JOBS = {name: getattr(jobs, name) for name in jobs.__all__}

if __name__ == "__main__":
    main(jobs=JOBS)

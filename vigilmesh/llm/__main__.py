"""CLI entry point for the corpus jobs: ``python -m vigilmesh.llm JOB --tables FOLDER``."""

from vigilmesh.cli import main
from vigilmesh.llm.queries import CORPUS_JOBS

if __name__ == "__main__":
    main(jobs=CORPUS_JOBS)

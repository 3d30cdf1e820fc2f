"""Run a job with ``python -m vigilmesh``, or pass this file to ``spark-submit``."""

from vigilmesh.cli import main

if __name__ == "__main__":
    main()

"""``python -m farestage.llm JOB DATA`` runs one of the corpus jobs."""

from farestage.cli import main
from farestage.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])

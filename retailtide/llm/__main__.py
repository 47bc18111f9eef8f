"""CLI for the corpus jobs: ``python -m retailtide.llm JOB --data FOLDER [options]``."""

from retailtide.cli import get_public_functions, main
from retailtide.llm import queries

if __name__ == "__main__":
    main(commands=get_public_functions(queries))

"""The command line of the corpus reports: ``python -m erario.llm JOB --source-dir DIR``."""

import sys

from erario.cli import main
from erario.llm import jobs

if __name__ == "__main__":
    sys.exit(main(modules=[jobs]))

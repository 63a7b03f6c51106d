import sys

from tillhouse.cli import main
from tillhouse.llm.commands import JOBS

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS))

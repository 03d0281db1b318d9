"""Run a corpus job from the command line: ``python -m reelward.llm --help``."""

from reelward.cli import main
from reelward.llm import queries

if __name__ == "__main__":
    main(modules=[queries])

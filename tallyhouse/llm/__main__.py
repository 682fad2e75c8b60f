"""``python -m tallyhouse.llm JOB [options]``"""

from tallyhouse import llm
from tallyhouse.cli import main

if __name__ == "__main__":
    main(subject=llm)

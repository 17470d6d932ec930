"""``python -m holdfast.llm``: the command line for the corpus jobs."""

from holdfast.cli import main

if __name__ == "__main__":
    main(packages=["holdfast.llm"])

"""Runs one corpus job from the command line."""

from caretally.cli import main

if __name__ == "__main__":
    main(packages=["llm"])

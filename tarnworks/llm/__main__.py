"""CLI entry point for the training data jobs: ``python -m tarnworks.llm JOB --source FOLDER ...``."""

from tarnworks import cli, llm

if __name__ == "__main__":
    cli.main(packages=[llm])

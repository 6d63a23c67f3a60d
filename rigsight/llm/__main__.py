"""Entry point for ``python -m rigsight.llm`` and ``spark-submit``."""

from collections.abc import Sequence

from rigsight import cli
from rigsight.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI with the corpus jobs."""
    cli.main(argv, [jobs], "rigsight.llm")


if __name__ == "__main__":
    main()

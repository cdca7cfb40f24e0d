"""Entry point for ``python -m rimeway.llm`` and ``spark-submit``."""

from rimeway.llm.cli import main

if __name__ == "__main__":
    main()

"""Entry point for ``python -m plantlake.llm`` and ``spark-submit``."""

from plantlake.llm.cli import main

if __name__ == "__main__":
    main()

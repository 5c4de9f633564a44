"""Entry point for the corpus CLI. Also usable as the `spark-submit` application file."""

from tripmill.llm.cli import main

if __name__ == "__main__":
    main()

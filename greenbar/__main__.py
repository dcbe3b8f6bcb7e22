"""Entry point for ``spark-submit``; accepts the same arguments as the ``greenbar`` command."""

from greenbar.cli import main

if __name__ == "__main__":
    main()

"""Entry point for `python -m tollgauge` and for spark-submit."""

from tollgauge.cli import main

if __name__ == "__main__":
    main()

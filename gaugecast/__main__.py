"""Entry point for `python -m gaugecast` and spark-submit."""

from gaugecast.cli import main

main()

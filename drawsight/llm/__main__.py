"""Entry point for ``python -m drawsight.llm``, which exposes each corpus query as a subcommand."""

from drawsight import cli
from drawsight.llm import queries

if __name__ == "__main__":
    cli.main(available=cli.discover_commands([queries]))

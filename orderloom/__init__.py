"""Extract related rows from several sources, build wide order tables and load them safely."""

__version__ = "0.1.0"

"""The three data products. In each, ``jobs`` reads and writes explicit paths and ``queries`` reads a data directory."""

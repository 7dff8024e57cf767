"""Infer the meaning of a data lake's columns and values by matching them to ontology terms."""

__version__ = "0.1.0"

"""Sinks: text reports, stored totals and tables."""

from custalyst.sinks.text import sink_ordered_text, sink_overwrite, sink_totals_tsv

__all__ = ["sink_ordered_text", "sink_overwrite", "sink_totals_tsv"]

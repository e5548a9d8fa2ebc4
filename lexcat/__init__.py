"""lexcat: a Spark engine for a catalogue of legal documents.

It turns tables of captured portal pages and of rows stored by earlier
harvest and refresh runs into a clean catalogue: one best record per law,
its cross-references and attachment links, a directive table, and the
ledgers and reports that keep the catalogue fresh.  Every job is a
DataFrame plan; Python runs only inside the one Arrow stage that parses HTML.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
